"""Real churn outcomes, past health and the jobs built on them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from accountpulse import jobs
from accountpulse.config import ScoringConfig
from accountpulse.functions import leading_date
from accountpulse.operators import rollups, scoring
from accountpulse.operators.outcomes import month_starts, monthly_churn, outcomes, retention
from accountpulse.plans.history import health_at
from accountpulse.plans.pipeline import build_health
from accountpulse.plans.refresh import health_backfill, outcome_model_refresh
from accountpulse.sources import load_raw, read_raw
from accountpulse.sources.raw import RawTables
from tests.helpers import norm_rows

DAYS = [dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1)]
HISTORY = "account_id string, contract_status string, started_on string, ended_on string"
# Made-up contracts: A leaves on April 10 and comes back in May, B has overlapping contracts, C a gap, D only bad dates.
ROWS = [
    ("A", "Active", "2024-01-01", "2025-04-10"), ("A", "Churned", "2025-04-10", "2025-05-20"), ("A", "Active", "2025-05-20", None),
    ("B", "Active", "2024-01-01", "2025-04-15"), ("B", "At Risk", "2025-03-05", "soon"),
    ("C", "Active", "2025-03-01", "2025-03-20"), ("C", "Active", "2025-04-01", "2025-04-02"),
    ("D", "Active", None, None), ("D", "active", "2024-01-01", None), (None, "Active", "2024-01-01", None),
]


def test_month_starts_cross_the_year():
    assert month_starts("2024-11", "2025-01") == [dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1)]


def test_retention_tests_intervals_at_points_in_time(spark):
    history = spark.createDataFrame(ROWS + ROWS[:3], HISTORY)
    days = [dt.date(2025, 3, 1), dt.date(2025, 4, 1), dt.date(2025, 4, 10), dt.date(2025, 5, 20)]
    found = {r.account_id: r.retained for r in retention(history, days).collect()}
    assert found == {"A": [True, True, False, True], "B": [True] * 4, "C": [True, True, False, False]}
    lost = {(r.as_of, r.account_id): r.churned for r in outcomes(history, DAYS[:1]).collect()}
    assert lost == {(DAYS[0], "A"): 1, (DAYS[0], "B"): 0, (DAYS[0], "C"): 1}


def test_monthly_churn_of_a_few_accounts(spark):
    accounts = spark.createDataFrame([("A", 10), ("A", 30), ("B", None), ("C", 5), ("E", 7), (None, 9)], "account_id string, arr long")
    found = [tuple(r) for r in monthly_churn(accounts, spark.createDataFrame(ROWS, HISTORY), "2025-03", "2025-05").collect()]
    assert found == [
        (dt.date(2025, 3, 1), 3, 0, 0, 35, 0, 0.0, 0.0),
        (dt.date(2025, 4, 1), 3, 2, 0, 35, 35, 2 / 3, 1.0),
        (dt.date(2025, 5, 1), 1, 0, 1, 0, 0, 0.0, 0.0),
    ]
    none = monthly_churn(accounts.limit(0), spark.createDataFrame([], HISTORY), "2025-03", "2025-04").collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0, 0, 0, 0, 0.0, 0.0)] * 2


def as_known_on(raw: RawTables, day: dt.date) -> RawTables:
    """The raw tables without what happened after ``day``."""
    until = lambda rows, time: rows.where(leading_date(rows, time) <= F.lit(day))
    users = raw.account_users
    login = F.when(leading_date(users, "last_login_at") <= F.lit(day), F.col("last_login_at"))
    return RawTables(
        accounts=raw.accounts, account_users=users.withColumn("last_login_at", login), subscriptions=raw.subscriptions,
        product_events=until(raw.product_events, "event_time"), support_tickets=until(raw.support_tickets, "created_at"),
    )


def test_past_health_equals_scoring_each_date_alone(spark, data_root):
    raw = load_raw(spark, os.path.join(data_root, "odd"))
    found = health_at(raw, [DAYS[1], "2025-04-01", DAYS[2], DAYS[1]])
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "event_time" in line]
    assert len(scans) == 1 and "GreaterThanOrEqual(event_time,2025-03-02)" in scans[0] and "LessThan(event_time,2025-06-02)" in scans[0]
    for day in DAYS:
        alone = build_health(as_known_on(raw, day), day)
        at_day = found.where(F.col("as_of") == F.lit(day)).drop("as_of")
        assert at_day.columns == alone.columns and norm_rows(at_day.collect()) == norm_rows(alone.collect())


def test_backfill_replaces_each_date_alone(spark, data_root):
    raw = load_raw(spark, os.path.join(data_root, "sf0.001"))
    both = health_backfill(raw, ["2025-04-01", "2025-05-01"]).count()
    nobody = RawTables(**{**raw.as_dict(), "accounts": raw.accounts.limit(0)})
    assert both > 0 and health_backfill(nobody, ["2025-04-01"]).count() == 0
    assert jobs.health_backfill(spark, os.path.join(data_root, "sf0.001")).groupBy("as_of").count().count() == 3


def test_backtest_adds_up_and_ignores_what_comes_later(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    rows = jobs.risk_band_backtest(spark, d).collect()
    history = read_raw(spark, d, "subscription_history")
    expected = {}
    lost = {(r.as_of, r.account_id): r.churned for r in outcomes(history, DAYS[:2]).collect()}
    for r in health_at(load_raw(spark, d), DAYS[:2]).select("as_of", "account_id", "churn_risk_band", "arr").collect():
        if (r.as_of, r.account_id) in lost:
            churned = lost[r.as_of, r.account_id]
            total = expected.setdefault((r.as_of, r.churn_risk_band), [0, 0, 0, 0])
            for i, n in enumerate((1, churned, r.arr or 0, churned * (r.arr or 0))):
                total[i] += n
    assert {(r.as_of, r.churn_risk_band): [r.accounts, r.churned_accounts, r.arr, r.churned_arr] for r in rows} == expected
    assert all(r.churn_rate == r.churned_accounts / r.accounts for r in rows) and sum(r.churned_accounts for r in rows) > 0


def test_outcome_model_forgets_nothing_and_foresees_nothing(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    raw, history = load_raw(spark, d), read_raw(spark, d, "subscription_history")
    first = outcome_model_refresh(raw, history, *DAYS).collect()
    assert {r.as_of for r in first} == set(DAYS[1:])
    assert all((r.churned_30d is None) == (r.as_of == DAYS[2]) and 0 <= r.churn_probability <= 1 for r in first)
    # Whoever left after the test date is put back: labels change, probabilities don't.
    start, end = leading_date(history, "started_on"), leading_date(history, "ended_on")
    known = history.where(start <= F.lit(DAYS[1])).withColumn("ended_on", F.when(end <= F.lit(DAYS[1]), F.col("ended_on")))
    second = outcome_model_refresh(raw, known, *DAYS).collect()
    scores = lambda rows: sorted((r.account_id, r.churn_probability) for r in rows if r.as_of == DAYS[1])
    assert scores(first) == scores(second) and all(r.churned_30d == 0 for r in second if r.as_of == DAYS[1])


@pytest.mark.parametrize("gone", [True, False])
def test_outcome_model_of_one_label(spark, data_root, gone):
    raw = load_raw(spark, os.path.join(data_root, "sf0.001"))
    ids = raw.accounts.select("account_id", F.lit("Active").alias("contract_status"), F.lit("2020-01-01").alias("started_on"))
    history = ids.withColumn("ended_on", F.lit("2025-04-02" if gone else None).cast("string"))
    found = outcome_model_refresh(raw, history, *DAYS)
    assert found.count() == (0 if gone else 2 * health_at(raw, DAYS[:1]).count())
    assert found.where("churn_probability <> 0").count() == 0


def test_trend_of_worst_rows(spark):
    rows = [("A", 0, 70.0, "Low"), ("A", 1, 50.3, "High"), ("A", 1, 40.1, "Medium"), ("A", 2, 60.0, "Medium"), ("B", 0, 10.0, "High"), ("B", 1, 10.0, "High"), ("B", 2, 9.9, "High")]
    history = spark.createDataFrame([(a, DAYS[i], score, band) for a, i, score, band in rows], "account_id string, as_of date, health_score double, churn_risk_band string")
    found = [tuple(r) for r in rollups.health_trend(history).orderBy("account_id", "as_of").collect()]
    assert found == [
        ("A", DAYS[1], DAYS[0], 40.1, 70.0, -29.9, "High", "Low", True), ("A", DAYS[2], DAYS[1], 60.0, 40.1, 19.9, "Medium", "High", False),
        ("B", DAYS[1], DAYS[0], 10.0, 10.0, 0.0, "High", "High", False), ("B", DAYS[2], DAYS[1], 9.9, 10.0, -0.1, "High", "High", False),
    ]


def test_weight_changes_move_accounts_between_bands(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    same = scoring.weight_change_impact(jobs.account_features(spark, d), ScoringConfig()).collect()
    moved = jobs.weight_change_impact(spark, d).collect()
    profile = {r.churn_risk_band: r.accounts for r in jobs.band_profile(spark, d).collect()}
    assert all(r.current_band == r.proposed_band and r.avg_current_score == r.avg_proposed_score for r in same)
    for rows in (same, moved):
        assert {band: sum(r.accounts for r in rows if r.current_band == band) for band in profile} == profile
    assert any(r.avg_current_score != r.avg_proposed_score for r in moved)
