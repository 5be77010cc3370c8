"""Gold layer: one feature row per account, four sub-scores, composite health, band, reason and action.

Exactness. Sub-scores mix ratios (active share, tenure share) with already
rounded one- and two-decimal means, and the band rules compare the unrounded
composite against thresholds such as 40. Doubles would misplace scores that sit
exactly on a threshold or on a rounding tie, so each sub-score is carried as an
exact integer numerator over a known denominator:

* usage ``U = U_n / (100 t)`` with ``t = max(total_users, 1)``,
* support ``S = S_n / 100`` (its means are one- and two-decimal values),
* growth ``G`` (an integer),
* relationship ``R = R_n / 73`` (tenure share ``70 * days / 730 = 7 * days / 73``),

and the composite ``H = H_n / (L t)`` with ``L`` the common denominator of the
weights. Rounding and threshold tests are then integer comparisons. Everything
is a row-local expression inside whole-stage codegen; no shuffle is added.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.config import DEFAULT_CONFIG, PAYMENT_ISSUES, ScoringConfig
from accountpulse.functions import floor_div, scaled_int

FEATURE_DEFAULTS = {
    "total_users": 0,
    "active_users_30d": 0,
    "login_recency_days": 90,
    "adopted_features_30d": 0,
    "total_sessions_30d": 0,
    "avg_session_minutes_30d": 0.0,
    "ticket_count_30d": 0,
    "critical_tickets_30d": 0,
    "avg_resolution_hours_30d": 0.0,
    "avg_csat_30d": 3.0,
    "open_tickets_30d": 0,
}

FEATURE_COLUMNS = (
    "account_id", "account_name", "segment", "region", "industry", "arr", "plan_tier", "csm_name",
    "days_to_renewal", "tenure_days", "total_users", "active_users_30d", "login_recency_days",
    "adopted_features_30d", "total_sessions_30d", "avg_session_minutes_30d", "ticket_count_30d",
    "critical_tickets_30d", "avg_resolution_hours_30d", "avg_csat_30d", "open_tickets_30d",
    "contract_status", "payment_status", "mrr",
)

HEALTH_COLUMNS = (
    "account_id", "account_name", "segment", "region", "industry", "arr", "plan_tier", "csm_name",
    "days_to_renewal", "tenure_days", "active_users_30d", "login_recency_days", "adopted_features_30d",
    "total_sessions_30d", "avg_session_minutes_30d", "ticket_count_30d", "avg_resolution_hours_30d",
    "avg_csat_30d", "contract_status", "payment_status", "health_score", "churn_risk_band",
    "risk_reason", "next_best_action",
)


def account_features(
    accounts: DataFrame,
    activity: DataFrame,
    adoption: DataFrame,
    support: DataFrame,
    subscriptions: DataFrame,
) -> DataFrame:
    """Left-join the signal tables to the clean account list and fill defaults for missing signals.

    Every input is keyed by account id, so the joins run as co-partitioned
    sort-merge joins (or broadcast joins, when adaptive execution finds a side
    small at run time). An account with k subscription rows yields k rows.
    """
    subs = subscriptions.select("account_id", "contract_status", "payment_status", "mrr")
    joined = (
        accounts.drop("start_date", "renewal_date")
        .join(activity, "account_id", "left")
        .join(adoption, "account_id", "left")
        .join(support, "account_id", "left")
        .join(subs, "account_id", "left")
    )
    filled = joined.select(
        *[
            F.coalesce(F.col(c), F.lit(FEATURE_DEFAULTS[c])).cast(joined.schema[c].dataType).alias(c)
            if c in FEATURE_DEFAULTS
            else F.col(c)
            for c in FEATURE_COLUMNS
        ]
    )
    return filled


# --- exact sub-score numerators ------------------------------------------------

def _clamp(x: Column, lo: Column | int, hi: Column | int) -> Column:
    lo = lo if isinstance(lo, Column) else F.lit(lo)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    return F.least(F.greatest(x, lo), hi)


def _users_den() -> Column:
    return F.greatest(F.col("total_users").cast(T.LongType()), F.lit(1))


def _usage_num() -> Column:
    """``U * 100 * t`` as an exact integer."""
    t = _users_den()
    active = F.col("active_users_30d").cast(T.LongType())
    breadth = F.least(F.lit(3000), F.col("adopted_features_30d") * 375)
    volume = F.least(F.lit(200), F.col("total_sessions_30d"))
    stale = F.least(F.lit(20), F.greatest(F.lit(0), F.col("login_recency_days") - 7))
    raw = active * 4000 + t * breadth + t * volume * 10 - t * stale * 50
    return _clamp(raw, 0, t * 10000)


def _support_num() -> Column:
    """``S * 100`` as an exact integer, from the rounded resolution and CSAT means."""
    res10 = scaled_int(F.col("avg_resolution_hours_30d"), 1)
    csat100 = scaled_int(F.col("avg_csat_30d"), 2)
    raw = (
        F.lit(10000)
        - F.greatest(F.lit(0), F.col("ticket_count_30d") - 5) * 300
        - F.col("critical_tickets_30d") * 800
        - F.greatest(F.lit(0), res10 - 240)
        - F.greatest(F.lit(0), 450 - csat100) * 20
    )
    return _clamp(raw, 0, 10000)


def _points(col: str, table: dict, other: int) -> Column:
    expr = None
    for value, pts in table.items():
        expr = (F.when(F.col(col) == value, pts)) if expr is None else expr.when(F.col(col) == value, pts)
    return expr.otherwise(other) if expr is not None else F.lit(other)


def _growth(cfg: ScoringConfig) -> Column:
    dtr = F.col("days_to_renewal")
    penalty = F.when(dtr < 30, 15).when(dtr < 60, 8).when(dtr < 90, 3).otherwise(0)
    raw = (
        _points("contract_status", cfg.contract_points, cfg.contract_points_other)
        + _points("payment_status", cfg.payment_points, cfg.payment_points_other)
        - penalty
    )
    return _clamp(raw, 0, 100).cast(T.IntegerType())


def _relationship_num(cfg: ScoringConfig) -> Column:
    """``R * 73`` as an exact integer. A null tenure earns the full 70 tenure points."""
    tenure = F.least(F.lit(5110), F.col("tenure_days").cast(T.LongType()) * 7)
    contract = _points("contract_status", cfg.relationship_contract_points, 0) * 73
    return _clamp(tenure + contract, 0, 7300)


def _weights(cfg: ScoringConfig) -> tuple[int, int, int, int, int]:
    """Integer coefficients ``(cu, cs, cg, cr, L)`` with ``H * L * t = cu*U_n + t*(cs*S_n + cg*G + cr*R_n)``."""
    parts = [
        Fraction(cfg.usage_weight) / 100,
        Fraction(cfg.support_weight) / 100,
        Fraction(cfg.growth_weight),
        Fraction(cfg.relationship_weight) / 73,
    ]
    lcm = 1
    for p in parts:
        lcm = lcm * p.denominator // math.gcd(lcm, p.denominator)
    cu, cs, cg, cr = (int(p * lcm) for p in parts)
    return cu, cs, cg, cr, lcm


def with_scores(features: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the sub-scores, the exact composite and the published one-decimal health score.

    Adds ``usage_score``, ``support_score``, ``growth_score``, ``relationship_score``,
    ``health_raw`` (the unrounded composite) and ``health_score``, plus the
    exact internals ``_hn`` and ``_hd`` (composite = ``_hn / _hd``) used by the
    band and reason rules.
    """
    cu, cs, cg, cr, lcm = _weights(cfg)
    t = _users_den()
    scored = features.withColumns(
        {
            "_t": t,
            "_un": _usage_num(),
            "_sn": _support_num(),
            "growth_score": _growth(cfg),
            "_rn": _relationship_num(cfg),
        }
    )
    hn = F.col("_un") * cu + F.col("_t") * (F.col("_sn") * cs + F.col("growth_score") * cg + F.col("_rn") * cr)
    hd = F.col("_t") * lcm
    return scored.withColumns(
        {
            "usage_score": F.col("_un").cast(T.DoubleType()) / (F.col("_t") * 100).cast(T.DoubleType()),
            "support_score": F.col("_sn").cast(T.DoubleType()) / 100.0,
            "relationship_score": F.col("_rn").cast(T.DoubleType()) / 73.0,
            "_hn": hn,
            "_hd": hd,
        }
    ).withColumns(
        {
            "health_raw": F.col("_hn").cast(T.DoubleType()) / F.col("_hd").cast(T.DoubleType()),
            "health_score": floor_div(F.col("_hn") * 20 + F.col("_hd"), F.col("_hd") * 2).cast(T.DoubleType()) / 10.0,
        }
    )


def _health_below(threshold: int) -> Column:
    return F.col("_hn") < F.col("_hd") * threshold


def _payment_issue() -> Column:
    return F.col("payment_status").isin(*PAYMENT_ISSUES)


def churn_risk_band_expr(cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """High, Medium or Low from the exact composite and the override rules (first match wins)."""
    dtr = F.col("days_to_renewal")
    high = (
        _health_below(cfg.high_below)
        | _payment_issue()
        | ((dtr <= cfg.high_renewal_days) & (F.col("active_users_30d") == 0))
    )
    medium = _health_below(cfg.medium_below) | (dtr <= cfg.medium_renewal_days) | (F.col("contract_status") == "At Risk")
    return F.when(high, "High").when(medium, "Medium").otherwise("Low")


def _shared_rules(cfg: ScoringConfig) -> list[Column]:
    return [
        _payment_issue(),
        F.col("active_users_30d") == 0,
        F.col("login_recency_days") > cfg.inactive_login_days,
        F.col("adopted_features_30d") <= cfg.low_adoption_features,
        F.col("critical_tickets_30d") >= cfg.critical_ticket_burden,
        F.col("avg_csat_30d") < cfg.low_csat,
    ]


def _first_match(rules: list[Column], labels: tuple) -> Column:
    expr = F.when(rules[0], labels[0])
    for rule, label in zip(rules[1:], labels[1 : len(rules)]):
        expr = expr.when(rule, label)
    return expr.otherwise(labels[-1])


def risk_reason_expr(cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Primary risk reason: the first of eight ordered rules that holds, else the healthy default."""
    rules = _shared_rules(cfg) + [
        (F.col("days_to_renewal") <= cfg.renewal_reason_days) & _health_below(cfg.renewal_reason_below),
        F.col("contract_status") == "At Risk",
    ]
    return _first_match(rules, cfg.reasons)


def next_best_action_expr(cfg: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Recommended action: the first of seven ordered rules that holds, else the default cadence."""
    rules = _shared_rules(cfg) + [F.col("days_to_renewal") <= cfg.action_renewal_days]
    return _first_match(rules, cfg.actions)


def with_verdict(scored: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add churn_risk_band, risk_reason and next_best_action to a frame from :func:`with_scores`."""
    return scored.withColumns(
        {
            "churn_risk_band": churn_risk_band_expr(cfg),
            "risk_reason": risk_reason_expr(cfg),
            "next_best_action": next_best_action_expr(cfg),
        }
    )


def account_health(features: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The gold health table: profile, signals, score, band, reason and action, one row per feature row."""
    return with_verdict(with_scores(features, cfg), cfg).select(*HEALTH_COLUMNS)


def weight_change_impact(features: DataFrame, proposed: ScoringConfig, current: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accounts and ARR that each pair of risk bands, under the ``current`` and the ``proposed`` rules, holds.

    Both scores come from the same feature rows in one pass; the means are of the
    unrounded composite.
    """
    now = with_verdict(with_scores(features, current), current)
    now = now.select(*features.columns, F.col("churn_risk_band").alias("current_band"), F.col("health_raw").alias("current_score"))
    both = with_verdict(with_scores(now, proposed), proposed)
    return both.groupBy("current_band", F.col("churn_risk_band").alias("proposed_band")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("arr"), F.lit(0).cast("long")).alias("arr"),
        F.avg("current_score").alias("avg_current_score"),
        F.avg("health_raw").alias("avg_proposed_score"),
    )


def usage_score(features: DataFrame) -> DataFrame:
    return with_scores(features).select("account_id", "usage_score")


def support_score(features: DataFrame) -> DataFrame:
    return with_scores(features).select("account_id", "support_score")


def growth_score(features: DataFrame) -> DataFrame:
    return with_scores(features).select("account_id", "growth_score")


def relationship_score(features: DataFrame) -> DataFrame:
    return with_scores(features).select("account_id", "relationship_score")


def health_score(features: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return with_scores(features, cfg).select("account_id", "health_raw", "health_score")


def churn_risk_band(features: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return with_verdict(with_scores(features, cfg), cfg).select("account_id", "health_score", "churn_risk_band")


def risk_reason(features: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return with_verdict(with_scores(features, cfg), cfg).select("account_id", "risk_reason")


def next_best_action(features: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return with_verdict(with_scores(features, cfg), cfg).select("account_id", "next_best_action")
