"""Dashboard queries over the account health table.

Filtering and aggregation run in Spark; only result rows leave the cluster.
Top-k queries plan as a distributed ``TakeOrderedAndProject`` (each task keeps
its own k best rows), and ordered listings as a range-partitioned sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.config import AT_RISK_BANDS, BANDS, PAYMENT_ISSUES
from accountpulse.functions import floor_div
from accountpulse.functions.ranking import with_position
from accountpulse.operators.scoring import HEALTH_COLUMNS


def worst_first() -> list[Column]:
    """Sort order of the dashboard listings: lowest health score first, then account id."""
    return [F.col("health_score").asc(), F.col("account_id").asc()]


BADGES = {"High": "\U0001F534", "Medium": "\U0001F7E1", "Low": "\U0001F7E2"}  # red, yellow, green circles
OTHER_BADGE = "⚪"  # white circle

DETAIL_COLUMNS = (
    "account_name", "segment", "plan_tier", "region", "industry", "arr", "csm_name", "days_to_renewal",
    "contract_status", "payment_status", "active_users_30d", "login_recency_days", "adopted_features_30d",
    "total_sessions_30d", "avg_session_minutes_30d", "ticket_count_30d", "avg_resolution_hours_30d",
    "avg_csat_30d", "health_score", "churn_risk_band", "risk_reason", "next_best_action",
)


def accounts_worst_first(health: DataFrame) -> DataFrame:
    """Every health row except tenure, worst score first."""
    return health.select(*[c for c in HEALTH_COLUMNS if c != "tenure_days"]).orderBy(*worst_first())


def kpi_snapshot(kpis: DataFrame) -> DataFrame:
    """The stored KPI row."""
    return kpis.limit(1)


def filter_accounts(
    health: DataFrame,
    segments: list[str] | None = None,
    plans: list[str] | None = None,
    regions: list[str] | None = None,
    bands: list[str] | None = None,
) -> DataFrame:
    """Rows whose segment, plan, region and band are in the chosen lists; an empty list restricts nothing."""
    out = health
    for col, values in (("segment", segments), ("plan_tier", plans), ("region", regions), ("churn_risk_band", bands)):
        if values:
            out = out.filter(F.col(col).isin(*values))
    return out


def filter_options(health: DataFrame) -> DataFrame:
    """Filter choices: sorted distinct segments, plans and regions, then the fixed band list."""
    pairs = health.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("filter"), F.col(c).alias("value")) for c in ("segment", "plan_tier", "region")]
            )
        ).alias("p")
    ).select("p.filter", "p.value")
    distinct = pairs.filter(F.col("value").isNotNull()).distinct()
    # After distinct there is one row per (filter, value): a small table, so a per-filter window is cheap.
    from pyspark.sql import Window

    numbered = distinct.withColumn("position", F.row_number().over(Window.partitionBy("filter").orderBy("value")))
    bands = health.sparkSession.createDataFrame(
        [("churn_risk_band", band, i + 1) for i, band in enumerate(BANDS)], "filter string, value string, position int"
    )
    return numbered.unionByName(bands).orderBy("filter", "position")


def _at_risk() -> Column:
    return F.col("churn_risk_band").isin(*AT_RISK_BANDS)


def filtered_kpis(filtered: DataFrame) -> DataFrame:
    """ARR, mean health, percent High and ARR at risk of the filtered rows; zeros when none match."""
    n = F.count(F.lit(1))
    return filtered.agg(
        F.coalesce(F.sum("arr"), F.lit(0).cast(T.LongType())).alias("total_arr"),
        F.coalesce(F.avg("health_score"), F.lit(0.0)).alias("avg_health_score"),
        F.coalesce(F.try_divide(F.count(F.when(F.col("churn_risk_band") == "High", 1)) * 100.0, n), F.lit(0.0))
        .cast(T.DoubleType())
        .alias("pct_high_risk"),
        F.coalesce(F.sum(F.when(_at_risk(), F.col("arr"))), F.lit(0).cast(T.LongType())).alias("arr_at_risk"),
    )


def exec_summary(filtered: DataFrame) -> DataFrame:
    """The seven measures behind the executive summary; all zero when no row matches."""
    zero = F.lit(0).cast(T.LongType())
    return filtered.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("arr"), zero).alias("total_arr"),
        F.count(F.when(F.col("churn_risk_band") == "High", 1)).alias("high_risk"),
        F.coalesce(F.sum(F.when(_at_risk(), F.col("arr"))), zero).alias("arr_at_risk"),
        F.coalesce(F.avg("health_score"), F.lit(0.0)).alias("avg_health_score"),
        F.count(F.when(F.col("active_users_30d") == 0, 1)).alias("inactive_accounts"),
        F.count(F.when(F.col("payment_status").isin(*PAYMENT_ISSUES), 1)).alias("payment_issues"),
        # Exact tenths of the mean score, for display rounding.
        F.coalesce(F.sum(F.col("health_score").cast(T.DecimalType(20, 1)) * 10), F.lit(0)).cast(T.LongType()).alias("_score10"),
    )


def dashboard_figures(filtered: DataFrame) -> DataFrame:
    """Every figure of the dashboard page as ``panel``, ``item``, ``churn_risk_band`` and ``value``, from one pass over the rows.

    Headline numbers and portfolio measures have the band ``All``, and are 0 if no row
    matches. The charts have one value per segment or plan and band that occurs.
    """
    at_risk = F.sum(F.when(_at_risk(), F.col("arr")))
    grouped = filtered.groupingSets(
        [[], ["segment", "churn_risk_band"], ["plan_tier", "churn_risk_band"]], "segment", "plan_tier", "churn_risk_band"
    ).agg(
        F.grouping_id().alias("set"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("arr").alias("total_arr"),
        at_risk.alias("arr_at_risk"),
        F.avg("health_score").alias("avg_health_score"),
        F.count(F.when(F.col("churn_risk_band") == "High", 1)).alias("high_risk"),
        F.count(F.when(F.col("active_users_30d") == 0, 1)).alias("inactive_accounts"),
        F.count(F.when(F.col("payment_status").isin(*PAYMENT_ISSUES), 1)).alias("payment_issues"),
    )
    pct = (100.0 * F.col("high_risk") / F.col("accounts")).alias("pct_high_risk")
    figure = lambda panel, item, band, value: F.struct(
        F.lit(panel).alias("panel"), item.alias("item"), band.alias("churn_risk_band"), F.coalesce(value.cast("double"), F.lit(0.0)).alias("value")
    )
    band = F.col("churn_risk_band")
    measures = {
        "kpi": {"total_arr": F.col("total_arr"), "avg_health_score": F.col("avg_health_score"), "pct_high_risk": pct, "arr_at_risk": F.col("arr_at_risk")},
        "summary": {name: F.col(name) for name in ("accounts", "high_risk", "inactive_accounts", "payment_issues")},
    }
    overall = [figure(panel, F.lit(item), F.lit("All"), value) for panel, items in measures.items() for item, value in items.items()]
    # Bits of the set: 4 without segment, 2 without plan, 1 without band.
    charts = F.when(F.col("set") == 7, F.array(*overall)).when(
        F.col("set") == 2, F.array(figure("risk_by_segment", F.col("segment"), band, F.col("accounts")))
    ).when((F.col("set") == 4) & _at_risk(), F.array(figure("arr_at_risk_by_plan", F.col("plan_tier"), band, F.col("total_arr"))))
    found = grouped.select(F.inline(charts))
    # No row at all has no overall group either.
    names = filtered.sparkSession.createDataFrame([(p, i, "All", 0.0) for p, items in measures.items() for i in items], found.schema)
    keys = ["panel", "item", "churn_risk_band"]
    missing = names.join(found.where("churn_risk_band = 'All'").select(*keys), keys, "left_anti")
    return found.union(missing)


def _half_even_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even, for integers with ``den > 0``."""
    q = floor_div(num, den)
    twice_rem = (num - q * den) * 2
    up = (twice_rem > den) | ((twice_rem == den) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(up, q + 1).otherwise(q)


def _plural(n: Column, one: str, many: str) -> Column:
    return F.when(n > 1, F.lit(many)).otherwise(F.lit(one))


def exec_summary_narrative(summary: DataFrame) -> DataFrame:
    """Plain-language summary lines joined by two spaces and a newline, from :func:`exec_summary`."""
    a, r, h, x = F.col("accounts"), F.col("total_arr"), F.col("high_risk"), F.col("arr_at_risk")
    i, y = F.col("inactive_accounts"), F.col("payment_issues")
    score_tenths = _half_even_div(F.col("_score10"), F.greatest(a, F.lit(1)))
    pct = _half_even_div(h * 100, F.greatest(a, F.lit(1)))
    lines = [
        F.format_string("**%d accounts** with **$%s** in ARR are in scope.", a, F.format_number(r, 0)),
        F.format_string("Average health score is **%s / 100**.", F.format_number(score_tenths / 10.0, 1)),
        F.when(h > 0, F.format_string(
            "**%d accounts** (%d%%) are High Risk, representing **$%s** in ARR exposure.", h, pct, F.format_number(x, 0)
        )),
        F.when(i > 0, F.concat(
            F.format_string("**%d account", i), _plural(i, "", "s"), F.lit("** had zero product activity in the last 30 days.")
        )),
        F.when(y > 0, F.concat(
            F.format_string("**%d account", y), _plural(y, "", "s"), F.lit("** "), _plural(y, "has", "have"),
            F.lit(" an overdue or failed payment."),
        )),
        F.when(h == 0, F.lit("No accounts are currently flagged as High Risk in this view.")),
    ]
    text = F.when(a == 0, F.lit("No accounts match the current filters.")).otherwise(F.concat_ws("  \n", *lines))
    return summary.select(text.alias("narrative"))


def account_overview(health: DataFrame) -> DataFrame:
    """The dashboard's account table: relabelled columns, money as currency, band as a badge."""
    return health.orderBy(*worst_first()).select(
        F.col("account_name").alias("Account"),
        F.col("segment").alias("Segment"),
        F.col("plan_tier").alias("Plan"),
        F.col("region").alias("Region"),
        F.concat(F.lit("$"), F.format_number("arr", 0)).alias("ARR"),
        F.format_number("health_score", 1).alias("Health Score"),
        _badge().alias("Churn Risk"),
        F.col("active_users_30d").alias("Active Users (30d)"),
        F.col("days_to_renewal").alias("Days to Renewal"),
        F.col("risk_reason").alias("Primary Risk Reason"),
    )


def _badge() -> Column:
    band = F.col("churn_risk_band")
    circle = F.lit(OTHER_BADGE)
    for name, symbol in reversed(list(BADGES.items())):
        circle = F.when(band == name, F.lit(symbol)).otherwise(circle)
    return F.concat(circle, F.lit(" "), F.coalesce(band, F.lit("None")))


def risk_badge(health: DataFrame) -> DataFrame:
    """Each band prefixed with a coloured circle (white for any other value, including null)."""
    return health.select("account_id", "churn_risk_band", _badge().alias("risk_badge"))


def account_picker(health: DataFrame) -> DataFrame:
    """Account names for the detail picker, worst score first, numbered from 1."""
    named = health.select("health_score", "account_id", "account_name")
    ranked = with_position(named, worst_first() + [F.col("account_name").asc_nulls_first()])
    return ranked.select("position", "account_name")


def account_detail(health: DataFrame, name: str | None = None) -> DataFrame:
    """The named account's profile, usage, support and verdict; the worst-scored account by default."""
    rows = health if name is None else health.filter(F.col("account_name") == name)
    return rows.orderBy(*worst_first()).limit(1).select(*DETAIL_COLUMNS)


def score_vs_arr(health: DataFrame) -> DataFrame:
    """Chart points: name, score, ARR, band and segment per health row."""
    return health.select("account_name", "health_score", "arr", "churn_risk_band", "segment")


def top_high_risk_accounts(health: DataFrame, k: int = 20) -> DataFrame:
    """The k High-risk accounts holding the most ARR, with reason and action."""
    return (
        health.filter(F.col("churn_risk_band") == "High")
        .orderBy(F.col("arr").desc_nulls_last(), F.col("account_id").asc())
        .limit(k)
        .select("account_name", "segment", "arr", "health_score", "churn_risk_band", "risk_reason", "next_best_action")
    )


def top_active_accounts(accounts: DataFrame, activity: DataFrame, adoption: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with most active users among those present in both signal tables."""
    joined = accounts.join(activity, "account_id", "inner").join(adoption, "account_id", "inner")
    return (
        joined.orderBy(F.col("active_users_30d").desc(), F.col("account_id").asc())
        .limit(k)
        .select(
            "account_name", "segment", "plan_tier", "active_users_30d", "login_recency_days",
            "adopted_features_30d", "avg_session_minutes_30d",
        )
    )


# ---------------------------------------------------------------------------
# What the serving queries return, as DuckDB SQL over a view ``health`` of the account health table.
# ---------------------------------------------------------------------------

_FILTER_WHERE = (
    "segment IN ('Enterprise', 'Mid-Market') AND region IN ('AMER', 'EMEA') AND churn_risk_band IN ('High', 'Medium')"
)

ACCOUNTS_WORST_FIRST_SQL = (
    "SELECT " + ", ".join(c for c in HEALTH_COLUMNS if c != "tenure_days") + " FROM health ORDER BY health_score, account_id"
)
FILTER_ACCOUNTS_SQL = f"SELECT * FROM health WHERE {_FILTER_WHERE}"
FILTERED_KPIS_SQL = f"""
SELECT CAST(COALESCE(SUM(arr), 0) AS BIGINT) AS total_arr, COALESCE(AVG(health_score), 0.0) AS avg_health_score,
       COALESCE(100.0 * COUNT(*) FILTER (WHERE churn_risk_band = 'High') / NULLIF(COUNT(*), 0), 0.0) AS pct_high_risk,
       CAST(COALESCE(SUM(arr) FILTER (WHERE churn_risk_band IN ('High', 'Medium')), 0) AS BIGINT) AS arr_at_risk
FROM health WHERE {_FILTER_WHERE}
"""
EXEC_SUMMARY_SQL = f"""
SELECT COUNT(*) AS accounts, CAST(COALESCE(SUM(arr), 0) AS BIGINT) AS total_arr,
       COUNT(*) FILTER (WHERE churn_risk_band = 'High') AS high_risk,
       CAST(COALESCE(SUM(arr) FILTER (WHERE churn_risk_band IN ('High', 'Medium')), 0) AS BIGINT) AS arr_at_risk,
       COALESCE(AVG(health_score), 0.0) AS avg_health_score,
       COUNT(*) FILTER (WHERE active_users_30d = 0) AS inactive_accounts,
       COUNT(*) FILTER (WHERE payment_status IN ('Overdue', 'Failed')) AS payment_issues
FROM health WHERE {_FILTER_WHERE}
"""
FILTER_OPTIONS_SQL = """
SELECT filter, value, CAST(ROW_NUMBER() OVER (PARTITION BY filter ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT 'segment' AS filter, segment AS value FROM health WHERE segment IS NOT NULL
      UNION SELECT DISTINCT 'plan_tier', plan_tier FROM health WHERE plan_tier IS NOT NULL
      UNION SELECT DISTINCT 'region', region FROM health WHERE region IS NOT NULL)
UNION ALL SELECT 'churn_risk_band', 'High', 1 UNION ALL SELECT 'churn_risk_band', 'Medium', 2
UNION ALL SELECT 'churn_risk_band', 'Low', 3
"""
RISK_BADGE_SQL = """
SELECT account_id, churn_risk_band,
       (CASE churn_risk_band WHEN 'High' THEN '🔴' WHEN 'Medium' THEN '🟡' WHEN 'Low' THEN '🟢' ELSE '⚪' END)
       || ' ' || COALESCE(churn_risk_band, 'None') AS risk_badge
FROM health
"""
SCORE_VS_ARR_SQL = "SELECT account_name, health_score, arr, churn_risk_band, segment FROM health"
TOP_HIGH_RISK_ACCOUNTS_SQL = """
SELECT account_name, segment, arr, health_score, churn_risk_band, risk_reason, next_best_action
FROM health WHERE churn_risk_band = 'High' ORDER BY arr DESC NULLS LAST, account_id LIMIT 20
"""

DASHBOARD_FIGURES_SQL = """
WITH measures AS (
    SELECT COUNT(*) AS accounts, COALESCE(SUM(arr), 0) AS total_arr, COALESCE(AVG(health_score), 0) AS avg_health_score,
           COUNT(*) FILTER (churn_risk_band = 'High') AS high_risk,
           COALESCE(SUM(arr) FILTER (churn_risk_band IN ('High', 'Medium')), 0) AS arr_at_risk,
           COUNT(*) FILTER (active_users_30d = 0) AS inactive_accounts,
           COUNT(*) FILTER (payment_status IN ('Overdue', 'Failed')) AS payment_issues
    FROM health
)
SELECT 'kpi' AS panel, 'total_arr' AS item, 'All' AS churn_risk_band, CAST(total_arr AS DOUBLE) AS value FROM measures
UNION ALL SELECT 'kpi', 'avg_health_score', 'All', avg_health_score FROM measures
UNION ALL SELECT 'kpi', 'pct_high_risk', 'All', CASE WHEN accounts = 0 THEN 0 ELSE 100.0 * high_risk / accounts END FROM measures
UNION ALL SELECT 'kpi', 'arr_at_risk', 'All', arr_at_risk FROM measures
UNION ALL SELECT 'summary', 'accounts', 'All', accounts FROM measures
UNION ALL SELECT 'summary', 'high_risk', 'All', high_risk FROM measures
UNION ALL SELECT 'summary', 'inactive_accounts', 'All', inactive_accounts FROM measures
UNION ALL SELECT 'summary', 'payment_issues', 'All', payment_issues FROM measures
UNION ALL SELECT 'risk_by_segment', segment, churn_risk_band, COUNT(*) FROM health GROUP BY 2, 3
UNION ALL SELECT 'arr_at_risk_by_plan', plan_tier, churn_risk_band, COALESCE(SUM(arr), 0) FROM health
          WHERE churn_risk_band IN ('High', 'Medium') GROUP BY 2, 3
"""
