"""Dashboard and model views on a few hand-worked rows."""

from pyspark.sql import functions as F

from accountpulse.operators import churn, serving

SUMMARY = "accounts long, total_arr long, high_risk long, arr_at_risk long, avg_health_score double, inactive_accounts long, payment_issues long, _score10 long"


def narrative(spark, *values):
    return serving.exec_summary_narrative(spark.createDataFrame([values], SUMMARY)).first()[0].split("  \n")


def test_narrative_of_each_kind_of_view(spark):
    assert narrative(spark, 0, 0, 0, 0, 0.0, 0, 0, 0) == ["No accounts match the current filters."]
    calm = narrative(spark, 4, 1200, 0, 0, 80.0, 0, 0, 3200)
    assert calm == [
        "**4 accounts** with **$1,200** in ARR are in scope.", "Average health score is **80.0 / 100**.",
        "No accounts are currently flagged as High Risk in this view.",
    ]
    tense = narrative(spark, 8, 5000, 2, 1500, 50.0, 1, 3, 4000)
    assert tense[2:] == [
        "**2 accounts** (25%) are High Risk, representing **$1,500** in ARR exposure.",
        "**1 account** had zero product activity in the last 30 days.", "**3 accounts** have an overdue or failed payment.",
    ]


def test_detail_of_the_worst_or_the_named_account(spark):
    rows = [("A", "Alpha", 50.0), ("B", "Beta", 20.0), ("C", "Beta", 20.0), ("D", None, 90.0)]
    health = spark.createDataFrame(rows, "account_id string, account_name string, health_score double")
    others = [F.col("account_id").alias(c) if c == "csm_name" else F.lit(None).alias(c) for c in serving.DETAIL_COLUMNS if c not in health.columns]
    health = health.select("*", *others)
    assert [(r.account_name, r.csm_name) for r in serving.account_detail(health).collect()] == [("Beta", "B")]
    assert [r.csm_name for r in serving.account_detail(health, "Alpha").collect()] == ["A"]
    assert serving.account_detail(health, "Gamma").collect() == []


def test_labels_agreement_and_highest_probabilities(spark):
    rows = [("A", "High", 10.0), ("B", "Low", 90.0), ("C", "Medium", 20.0), ("D", "Low", 100.0)]
    health = spark.createDataFrame(rows, "account_id string, churn_risk_band string, health_score double")
    labels = churn.label_distribution(churn.churn_label(health)).collect()
    assert [tuple(r) for r in labels] == [(0, 3, 0.25), (1, 1, 0.25)]
    banded = churn.standin_probability(health)
    # Probabilities are 0.9, 0.1, 0.8 and exactly 0, which has no band and so agrees with none.
    assert tuple(churn.risk_agreement(banded).first()) == (4, 2, 0.5)
    others = [F.lit(None).cast("string").alias(c) for c in ("account_name", "segment", "plan_tier", "arr")]
    table = churn.prediction_table(banded.select("*", *others))
    assert [r.risk_agreement for r in table.orderBy("account_id").collect()] == [True, True, False, False]
    top = churn.top_churn_probability(table, 2).collect()
    assert [(r.ml_churn_probability, r.ml_risk_band) for r in top] == [(0.9, "High"), (0.8, "High")]


def test_band_limits_of_the_stand_in_probability(spark):
    scores = [100.0, 99.9, 67.0, 66.9, 34.0, 33.9, 0.0, None]
    health = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "account_id int, health_score double")
    bands = [r.ml_risk_band for r in churn.standin_probability(health).orderBy("account_id").collect()]
    assert bands == [None, "Low", "Low", "Medium", "Medium", "High", "High", None]


def test_most_active_accounts_need_both_signals(spark):
    accounts = spark.createDataFrame([(c, f"name {c}") for c in "ABCDE"], "account_id string, account_name string")
    accounts = accounts.withColumns({"segment": F.lit("SMB"), "plan_tier": F.lit("Starter")})
    activity = spark.createDataFrame([("A", 3, 1), ("B", 9, 2), ("C", 3, 3), ("D", 50, 0)], "account_id string, active_users_30d long, login_recency_days int")
    adoption = spark.createDataFrame([(c, 2, 5.0) for c in "ABCE"], "account_id string, adopted_features_30d long, avg_session_minutes_30d double")
    found = serving.top_active_accounts(accounts, activity, adoption, 2).collect()
    assert [tuple(r) for r in found] == [("name B", "SMB", "Starter", 9, 2, 2, 5.0), ("name A", "SMB", "Starter", 3, 1, 2, 5.0)]


def test_overview_is_sorted_and_written_for_readers(spark):
    rows = [("A", "Alpha", 1234567, 81.25, "Low"), ("B", None, None, 12.0, "High"), ("C", "Gamma", 0, 12.0, None)]
    health = spark.createDataFrame(rows, "account_id string, account_name string, arr long, health_score double, churn_risk_band string")
    health = health.withColumns({c: F.lit(None).cast("string") for c in ("segment", "plan_tier", "region", "active_users_30d", "days_to_renewal", "risk_reason")})
    found = serving.account_overview(health).collect()
    assert [(r.Account, r.ARR) for r in found] == [(None, None), ("Gamma", "$0"), ("Alpha", "$1,234,567")]
    assert [r[6].split(" ", 1)[1] for r in found] == ["High", "None", "Low"]


def test_picker_numbers_accounts_from_the_worst(spark):
    rows = [(50.0, "A", "Alpha"), (20.0, "C", "Gamma"), (20.0, "B", None), (90.0, "D", "Delta")]
    health = spark.createDataFrame(rows, "health_score double, account_id string, account_name string")
    assert [tuple(r) for r in serving.account_picker(health).collect()] == [(1, None), (2, "Gamma"), (3, "Alpha"), (4, "Delta")]
