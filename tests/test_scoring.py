"""Scoring rules on hand-built feature rows at their boundaries, and exact rounding."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from accountpulse.functions import round_half_up_ratio
from accountpulse.operators import scoring

BASE = dict(
    account_id="A", account_name="n", segment="SMB", region="AMER", industry="x", arr=1000, plan_tier="Growth",
    csm_name="c", days_to_renewal=200, tenure_days=730, total_users=10, active_users_30d=10, login_recency_days=0,
    adopted_features_30d=8, total_sessions_30d=200, avg_session_minutes_30d=5.0, ticket_count_30d=0,
    critical_tickets_30d=0, avg_resolution_hours_30d=0.0, avg_csat_30d=4.5, open_tickets_30d=0,
    contract_status="Active", payment_status="Current", mrr=10,
)
SCHEMA = (
    "account_id string, account_name string, segment string, region string, industry string, arr bigint, "
    "plan_tier string, csm_name string, days_to_renewal int, tenure_days int, total_users bigint, "
    "active_users_30d bigint, login_recency_days int, adopted_features_30d bigint, total_sessions_30d bigint, "
    "avg_session_minutes_30d double, ticket_count_30d bigint, critical_tickets_30d bigint, "
    "avg_resolution_hours_30d double, avg_csat_30d double, open_tickets_30d bigint, contract_status string, "
    "payment_status string, mrr bigint"
)

# (case, differences, U, S, G, R, H, score, band, reason rule, action rule); rule 0 means the default.
CASES = [
    ("ceiling", {}, 90, 100, 100, 100, "96", 96.0, "Low", 0, 0),
    ("no signals", dict(total_users=0, active_users_30d=0, login_recency_days=90, adopted_features_30d=0,
                        total_sessions_30d=0, avg_csat_30d=3.0, contract_status=None, payment_status=None,
                        tenure_days=365), 0, 70, 70, 35, "36.75", 36.8, "High", 2, 2),
    ("payment override", dict(payment_status="Overdue"), 90, 100, 80, 100, "93", 93.0, "High", 1, 1),
    ("renewal edge", dict(days_to_renewal=60), 90, 100, 97, 100, "95.55", 95.6, "Medium", 0, 7),
    ("churned but Low", dict(contract_status="Churned"), 90, 100, 30, 70, "81", 81.0, "Low", 0, 0),
    ("flagged contract", dict(contract_status="At Risk", days_to_renewal=90), 90, 100, 70, 80, "88.5", 88.5, "Medium", 8, 0),
    ("idle near renewal", dict(active_users_30d=0, login_recency_days=31, days_to_renewal=30), 40, 100, 92, 100, "74.8", 74.8, "High", 2, 2),
    ("rule 3 forced", dict(login_recency_days=31), 80, 100, 100, 100, "92", 92.0, "Low", 3, 3),
    ("narrow use", dict(total_users=4, active_users_30d=2, login_recency_days=9, adopted_features_30d=1,
                        total_sessions_30d=50), "27.75", 100, 100, 100, "71.1", 71.1, "Low", 4, 4),
    ("support load", dict(ticket_count_30d=8, critical_tickets_30d=3, avg_resolution_hours_30d=44.0,
                          avg_csat_30d=4.0), 90, 55, 100, 100, "82.5", 82.5, "Low", 5, 5),
    ("unhappy", dict(ticket_count_30d=2, avg_resolution_hours_30d=24.0, avg_csat_30d=2.5), 90, 60, 100, 100, "84", 84.0, "Low", 6, 6),
    ("weak renewal", dict(total_users=4, active_users_30d=1, login_recency_days=17, adopted_features_30d=4,
                          total_sessions_30d=20, ticket_count_30d=6, critical_tickets_30d=1,
                          avg_resolution_hours_30d=34.0, avg_csat_30d=3.5, days_to_renewal=29, tenure_days=365),
     22, 68, 85, 65, "51.7", 51.7, "Medium", 7, 7),
    ("just under 40", dict(total_users=4, active_users_30d=1, login_recency_days=27, adopted_features_30d=2,
                           total_sessions_30d=25, ticket_count_30d=14, critical_tickets_30d=2,
                           avg_resolution_hours_30d=95.0, avg_csat_30d=3.0), 10, "19.9", 100, 100, "39.97", 40.0, "High", 0, 0),
    ("exactly 40", dict(total_users=4, active_users_30d=1, login_recency_days=27, adopted_features_30d=2,
                        total_sessions_30d=25, ticket_count_30d=14, critical_tickets_30d=2,
                        avg_resolution_hours_30d=94.0, avg_csat_30d=3.0), 10, 20, 100, 100, "40", 40.0, "Medium", 0, 0),
]


def _label(labels, rule):
    return labels[-1] if rule == 0 else labels[rule - 1]


def test_boundary_rows(spark):
    from accountpulse.config import NEXT_ACTIONS, RISK_REASONS

    rows = []
    for i, case in enumerate(CASES):
        row = dict(BASE, **case[1])
        row["account_id"] = f"A{i:02d}"
        rows.append(tuple(row[k] for k in BASE))
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r["account_id"]: r for r in scoring.with_verdict(scoring.with_scores(df)).collect()}
    for i, (name, _, u, s, g, rel, h, score, band, reason, action) in enumerate(CASES):
        r = out[f"A{i:02d}"]
        assert r["usage_score"] == pytest.approx(float(Fraction(str(u)))), name
        assert r["support_score"] == pytest.approx(float(Fraction(str(s)))), name
        assert r["growth_score"] == g, name
        assert r["relationship_score"] == pytest.approx(float(rel)), name
        assert Fraction(r["_hn"], r["_hd"]) == Fraction(h), name
        assert r["health_score"] == score, name
        assert r["churn_risk_band"] == band, name
        assert r["risk_reason"] == _label(RISK_REASONS, {0: 0, 7: 7, 8: 8}.get(reason, reason)), name
        assert r["next_best_action"] == _label(NEXT_ACTIONS, action), name


def test_null_tenure_earns_full_tenure_points(spark):
    row = dict(BASE, tenure_days=None)
    df = spark.createDataFrame([tuple(row[k] for k in BASE)], SCHEMA)
    assert scoring.relationship_score(df).first()["relationship_score"] == 100.0


@pytest.mark.parametrize(
    "num, den, digits, want",
    [(3, 20, 1, 0.2), (9, 4, 1, 2.3), (41, 40, 2, 1.03), (1, 3, 1, 0.3), (5, 2, 0, 3.0), (0, 7, 2, 0.0), (47, 20, 1, 2.4)],
)
def test_round_half_up_ratio_is_exact(spark, num, den, digits, want):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(round_half_up_ratio(F.col("n"), F.col("d"), digits)).first()[0] == want


def test_round_half_up_ratio_null_without_rows(spark):
    df = spark.createDataFrame([(0, 0)], "n long, d long")
    assert df.select(round_half_up_ratio(F.col("n"), F.col("d"), 1)).first()[0] is None


def test_features_join_signals_and_fill_what_is_missing(spark):
    profile = "account_name string, segment string, region string, industry string, arr long, plan_tier string, csm_name string"
    dates = "start_date date, renewal_date date, days_to_renewal int, tenure_days int"
    told = ("n", "SMB", "AMER", "x", 10, "Growth", "c", None, None, 5, 6)
    accounts = spark.createDataFrame([("A", *told), ("B", *told)], f"account_id string, {profile}, {dates}")
    activity = spark.createDataFrame([("A", 4, 3, 2)], "account_id string, total_users long, active_users_30d long, login_recency_days int")
    adoption = spark.createDataFrame(
        [("A", 7, 70, 1.5)],
        "account_id string, adopted_features_30d long, total_sessions_30d long, avg_session_minutes_30d double",
    )
    support = spark.createDataFrame(
        [("A", 9, 1, 8.5, 4.25, 2)],
        "account_id string, ticket_count_30d long, critical_tickets_30d long, avg_resolution_hours_30d double, "
        "avg_csat_30d double, open_tickets_30d long",
    )
    contract = "account_id string, contract_status string, payment_status string, mrr long"
    subscriptions = spark.createDataFrame([("A", "Active", "Current", 1), ("A", "At Risk", "Failed", 2)], contract)
    found = scoring.account_features(accounts, activity, adoption, support, subscriptions)
    rows = sorted((tuple(row)[10:] for row in found.collect()), key=str)
    signals = (4, 3, 2, 7, 70, 1.5, 9, 1, 8.5, 4.25, 2)
    defaults = (0, 0, 90, 0, 0, 0.0, 0, 0, 0.0, 3.0, 0)
    assert rows == [(*defaults, None, None, None), (*signals, "Active", "Current", 1), (*signals, "At Risk", "Failed", 2)]
