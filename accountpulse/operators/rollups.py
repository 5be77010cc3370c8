"""Portfolio rollups over the account health table.

All are grouped aggregations over a handful of low-cardinality keys (segment,
plan, region, band, manager, reason, month): Spark aggregates each partition
first and shuffles only one partial row per key per task, so the work scales
with the health table while the shuffle stays tiny. Means are exact means
rounded half up, computed from integer sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.config import AT_RISK_BANDS, BANDS, PLAN_ORDER
from accountpulse.functions import round_half_up_ratio


def _band_is(*bands: str) -> Column:
    return F.col("churn_risk_band").isin(*bands)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def mean_score(col: str = "health_score", digits: int = 1) -> Column:
    """Exact mean of a one-decimal score column, rounded half up."""
    return round_half_up_ratio(F.sum(F.col(col).cast(T.DecimalType(20, 1))), F.count(col), digits, scale=1)


def mean_csat(col: str = "avg_csat_30d") -> Column:
    """Exact mean of a two-decimal satisfaction column, rounded half up to 2 decimals."""
    return round_half_up_ratio(F.sum(F.col(col).cast(T.DecimalType(20, 2))), F.count(col), 2, scale=2)


def _arr_at_risk() -> Column:
    return F.sum(F.when(_band_is(*AT_RISK_BANDS), F.col("arr")).otherwise(F.lit(0)))


def exec_kpis(health: DataFrame) -> DataFrame:
    """One KPI row: accounts, ARR, mean health, percent High, revenue at risk, mean CSAT, mean active users."""
    return health.agg(
        F.count(F.lit(1)).alias("total_accounts"),
        F.sum("arr").alias("total_arr"),
        mean_score().alias("avg_health_score"),
        round_half_up_ratio(_count_if(_band_is("High")) * 100, F.count(F.lit(1)), 1).alias("pct_high_risk"),
        _arr_at_risk().alias("net_revenue_at_risk"),
        mean_csat().alias("avg_csat"),
        round_half_up_ratio(F.sum("active_users_30d"), F.count("active_users_30d"), 1).alias("avg_active_users_30d"),
    )


def risk_segments(health: DataFrame) -> DataFrame:
    """Per segment, plan and region: accounts, ARR, mean health, count per band and ARR at risk."""
    return health.groupBy("segment", "plan_tier", "region").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("arr").alias("total_arr"),
        mean_score().alias("avg_health_score"),
        _count_if(_band_is("High")).alias("high_risk_count"),
        _count_if(_band_is("Medium")).alias("medium_risk_count"),
        _count_if(_band_is("Low")).alias("low_risk_count"),
        _arr_at_risk().alias("arr_at_risk"),
    )


def band_profile(health: DataFrame) -> DataFrame:
    """Per band: accounts, mean score, ARR and mean CSAT; lowest mean score first."""
    return (
        health.groupBy("churn_risk_band")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            mean_score().alias("avg_score"),
            F.sum("arr").alias("total_arr"),
            mean_csat().alias("avg_csat"),
        )
        .orderBy(F.col("avg_score").asc(), F.col("churn_risk_band").asc())
    )


def csm_portfolio(health: DataFrame) -> DataFrame:
    """Per customer success manager: accounts, ARR, ARR at risk, High count and mean health."""
    return (
        health.groupBy("csm_name")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("arr").alias("total_arr"),
            F.coalesce(F.sum(F.when(_band_is(*AT_RISK_BANDS), F.col("arr"))), F.lit(0).cast(T.LongType())).alias("arr_at_risk"),
            _count_if(_band_is("High")).alias("high_risk_count"),
            mean_score().alias("avg_health_score"),
        )
        .orderBy(F.col("arr_at_risk").desc(), F.col("csm_name").asc_nulls_last())
    )


def renewal_risk_calendar(health: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Accounts and ARR renewing per calendar month and band (lapsed renewals in past months)."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    renewal = F.date_add(F.lit(as_of), F.col("days_to_renewal"))
    return (
        health.filter(F.col("days_to_renewal").isNotNull())
        .groupBy(F.trunc(renewal, "month").alias("renewal_month"), "churn_risk_band")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.coalesce(F.sum("arr"), F.lit(0).cast(T.LongType())).alias("renewal_arr"),
        )
        .orderBy("renewal_month", "churn_risk_band")
    )


def reason_breakdown(health: DataFrame) -> DataFrame:
    """Per primary risk reason: accounts, ARR and High count; most common first."""
    return (
        health.groupBy("risk_reason")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.coalesce(F.sum("arr"), F.lit(0).cast(T.LongType())).alias("total_arr"),
            _count_if(_band_is("High")).alias("high_risk_count"),
        )
        .orderBy(F.col("accounts").desc(), F.col("risk_reason").asc())
    )


def arr_at_risk_by_segment(health: DataFrame) -> DataFrame:
    """Per segment: High ARR and Medium ARR (null when none) and mean health; largest High exposure first."""
    return (
        health.groupBy("segment")
        .agg(
            F.sum(F.when(_band_is("High"), F.col("arr"))).alias("high_risk_arr"),
            F.sum(F.when(_band_is("Medium"), F.col("arr"))).alias("medium_risk_arr"),
            mean_score().alias("avg_health_score"),
        )
        .orderBy(F.col("high_risk_arr").desc_nulls_last(), F.col("segment").asc())
    )


def arr_at_risk_by_plan(health: DataFrame) -> DataFrame:
    """Per plan, over High and Medium accounts: ARR at risk and account count; largest first."""
    return (
        health.filter(_band_is(*AT_RISK_BANDS))
        .groupBy("plan_tier")
        .agg(F.sum("arr").alias("arr_at_risk"), F.count(F.lit(1)).alias("accounts"))
        .orderBy(F.col("arr_at_risk").desc(), F.col("plan_tier").asc())
    )


def health_trend(history: DataFrame) -> DataFrame:
    """Per account and date of ``history`` but the first: score and band, those of the date before, and whether the band got worse.

    ``history`` has health rows with ``as_of``. An account with several rows on a date
    counts once, with its lowest score and its worst band.
    """
    worst_to_best = F.array(*[F.lit(band) for band in BANDS])
    rank = F.min(F.array_position(worst_to_best, F.col("churn_risk_band")).cast("int")).alias("rank")
    daily = history.groupBy("account_id", "as_of").agg(F.min("health_score").alias("health_score"), rank)
    before = lambda name: F.lag(name).over(Window.partitionBy("account_id").orderBy("as_of"))
    known = daily.withColumns({
        "previous_as_of": before("as_of"), "previous_health_score": before("health_score"), "previous_rank": before("rank"),
    }).where("previous_as_of is not null")
    band = lambda name: F.element_at(worst_to_best, F.col(name))
    return known.select(
        "account_id", "as_of", "previous_as_of", "health_score", "previous_health_score",
        F.round(F.col("health_score") - F.col("previous_health_score"), 1).alias("score_change"),
        band("rank").alias("churn_risk_band"), band("previous_rank").alias("previous_risk_band"),
        (F.col("rank") < F.col("previous_rank")).alias("is_deteriorating"),
    )


def _plan_rank() -> Column:
    pos = F.array_position(F.array(*[F.lit(p) for p in PLAN_ORDER]), F.col("plan_tier"))
    return F.when(pos > 0, pos).otherwise(F.lit(len(PLAN_ORDER) + 1))


def arr_at_risk_by_plan_band(health: DataFrame) -> DataFrame:
    """ARR of High and Medium accounts per plan and band, in plan order Starter to Enterprise."""
    return (
        health.filter(_band_is(*AT_RISK_BANDS))
        .groupBy("plan_tier", "churn_risk_band")
        .agg(F.coalesce(F.sum("arr"), F.lit(0).cast(T.LongType())).alias("arr"))
        .orderBy(_plan_rank(), F.col("plan_tier"), F.col("churn_risk_band"))
    )


def risk_by_segment(health: DataFrame) -> DataFrame:
    """Account count per segment and band; segments with most accounts first, bands High to Low."""
    counts = health.groupBy("segment", "churn_risk_band").agg(F.count(F.lit(1)).alias("count"))
    band_rank = F.array_position(F.array(F.lit("High"), F.lit("Medium"), F.lit("Low")), F.col("churn_risk_band"))
    seg_total = F.sum("count").over(Window.partitionBy("segment"))
    return (
        counts.withColumn("_seg_total", seg_total)
        .orderBy(F.col("_seg_total").desc(), F.col("segment").asc(), F.when(band_rank > 0, band_rank).otherwise(4), "churn_risk_band")
        .drop("_seg_total")
    )


# ---------------------------------------------------------------------------
# What the rollups return, as DuckDB SQL over a view ``health`` of the account health table.
# ---------------------------------------------------------------------------

def _r1(expr: str) -> str:
    return f"FLOOR(({expr}) * 10 + 0.5 + 1e-9) / 10"


EXEC_KPIS_SQL = f"""
SELECT COUNT(*) AS total_accounts, CAST(SUM(arr) AS BIGINT) AS total_arr,
       {_r1('AVG(health_score)')} AS avg_health_score,
       {_r1("100.0 * COUNT(*) FILTER (WHERE churn_risk_band = 'High') / COUNT(*)")} AS pct_high_risk,
       CAST(SUM(CASE WHEN churn_risk_band IN ('High', 'Medium') THEN arr ELSE 0 END) AS BIGINT) AS net_revenue_at_risk,
       FLOOR(AVG(avg_csat_30d) * 100 + 0.5 + 1e-9) / 100 AS avg_csat,
       {_r1('AVG(active_users_30d)')} AS avg_active_users_30d
FROM health
"""

RISK_SEGMENTS_SQL = f"""
SELECT segment, plan_tier, region, COUNT(*) AS account_count, CAST(SUM(arr) AS BIGINT) AS total_arr,
       {_r1('AVG(health_score)')} AS avg_health_score,
       COUNT(*) FILTER (WHERE churn_risk_band = 'High') AS high_risk_count,
       COUNT(*) FILTER (WHERE churn_risk_band = 'Medium') AS medium_risk_count,
       COUNT(*) FILTER (WHERE churn_risk_band = 'Low') AS low_risk_count,
       CAST(SUM(CASE WHEN churn_risk_band IN ('High', 'Medium') THEN arr ELSE 0 END) AS BIGINT) AS arr_at_risk
FROM health GROUP BY segment, plan_tier, region
"""

BAND_PROFILE_SQL = f"""
SELECT churn_risk_band, COUNT(*) AS accounts, {_r1('AVG(health_score)')} AS avg_score,
       CAST(SUM(arr) AS BIGINT) AS total_arr, FLOOR(AVG(avg_csat_30d) * 100 + 0.5 + 1e-9) / 100 AS avg_csat
FROM health GROUP BY churn_risk_band ORDER BY avg_score, churn_risk_band
"""

CSM_PORTFOLIO_SQL = f"""
SELECT csm_name, COUNT(*) AS accounts, CAST(SUM(arr) AS BIGINT) AS total_arr,
       CAST(COALESCE(SUM(arr) FILTER (WHERE churn_risk_band IN ('High', 'Medium')), 0) AS BIGINT) AS arr_at_risk,
       COUNT(*) FILTER (WHERE churn_risk_band = 'High') AS high_risk_count,
       {_r1('AVG(health_score)')} AS avg_health_score
FROM health GROUP BY csm_name ORDER BY arr_at_risk DESC, csm_name ASC NULLS LAST
"""

RENEWAL_RISK_CALENDAR_SQL = """
SELECT CAST(date_trunc('month', DATE '2025-06-01' + days_to_renewal) AS DATE) AS renewal_month, churn_risk_band,
       COUNT(*) AS accounts, CAST(COALESCE(SUM(arr), 0) AS BIGINT) AS renewal_arr
FROM health WHERE days_to_renewal IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

REASON_BREAKDOWN_SQL = """
SELECT risk_reason, COUNT(*) AS accounts, CAST(COALESCE(SUM(arr), 0) AS BIGINT) AS total_arr,
       COUNT(*) FILTER (WHERE churn_risk_band = 'High') AS high_risk_count
FROM health GROUP BY risk_reason ORDER BY accounts DESC, risk_reason
"""

ARR_AT_RISK_BY_SEGMENT_SQL = f"""
SELECT segment,
       CAST(SUM(CASE WHEN churn_risk_band = 'High' THEN arr END) AS BIGINT) AS high_risk_arr,
       CAST(SUM(CASE WHEN churn_risk_band = 'Medium' THEN arr END) AS BIGINT) AS medium_risk_arr,
       {_r1('AVG(health_score)')} AS avg_health_score
FROM health GROUP BY segment ORDER BY high_risk_arr DESC NULLS LAST, segment
"""

ARR_AT_RISK_BY_PLAN_SQL = """
SELECT plan_tier, CAST(SUM(arr) AS BIGINT) AS arr_at_risk, COUNT(*) AS accounts
FROM health WHERE churn_risk_band IN ('High', 'Medium') GROUP BY plan_tier ORDER BY arr_at_risk DESC, plan_tier
"""

ARR_AT_RISK_BY_PLAN_BAND_SQL = """
SELECT plan_tier, churn_risk_band, CAST(COALESCE(SUM(arr), 0) AS BIGINT) AS arr
FROM health WHERE churn_risk_band IN ('High', 'Medium') GROUP BY 1, 2
ORDER BY CASE plan_tier WHEN 'Starter' THEN 1 WHEN 'Growth' THEN 2 WHEN 'Professional' THEN 3
                        WHEN 'Enterprise' THEN 4 ELSE 5 END, plan_tier, churn_risk_band
"""

RISK_BY_SEGMENT_SQL = """
SELECT segment, churn_risk_band, COUNT(*) AS count
FROM health GROUP BY 1, 2
ORDER BY SUM(COUNT(*)) OVER (PARTITION BY segment) DESC, segment,
         CASE churn_risk_band WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 3 ELSE 4 END
"""
