"""Silver layer: typed tables and trailing-window signals per account.

Every window is "age at most N days" with age = as_of minus the row's date, so
an N-day window spans N + 1 dates and has no upper bound (rows dated after
as_of count). Windows are expressed as a date range, and for text columns also
as a pushed-down text range, so Parquet skips row groups that end before it.

Grouping keys are account ids exactly as stored: a null id forms its own group
and never joins to an account. Aggregations run map-side first (partial
aggregation), so an account holding a large share of events does not overload
one task: the hot key is reduced to one row per map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.functions import (
    age_days,
    leading_date,
    round_half_up_ratio,
    text_at_or_after,
    window_start,
)

DateLike = str | dt.date


def _in_window(df: DataFrame, time_col: str, as_of: DateLike, days: int):
    """Rows of ``df`` whose date (leading date of ``time_col``) is at most ``days`` days before ``as_of``."""
    first = window_start(as_of, days)
    day = leading_date(df, time_col)
    kept = df.filter(text_at_or_after(df, time_col, first)).withColumn("_day", day)
    return kept.filter(F.col("_day") >= F.lit(dt.date.fromisoformat(first)))


def clean_accounts(accounts: DataFrame, as_of: DateLike) -> DataFrame:
    """Typed account list: rows with an id, dates parsed, days to renewal and tenure in days."""
    start = leading_date(accounts, "start_date")
    renewal = leading_date(accounts, "renewal_date")
    return (
        accounts.filter(F.col("account_id").isNotNull())
        .select(
            "account_id", "account_name", "segment", "region", "industry",
            F.col("arr").cast(T.LongType()).alias("arr"),
            "plan_tier", "csm_name",
            start.alias("start_date"),
            renewal.alias("renewal_date"),
        )
        .withColumn("days_to_renewal", (-age_days(as_of, F.col("renewal_date"))).cast(T.IntegerType()))
        .withColumn("tenure_days", age_days(as_of, F.col("start_date")).cast(T.IntegerType()))
    )


def user_activity(users: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Per account: distinct users, users with a login at most ``days`` old, and the latest login's age.

    Seats are first reduced to one row per (account, user) holding the user's
    freshest login; both distinct counts then become plain counts over that
    reduced table, instead of a row-multiplying two-distinct aggregate.
    """
    login_age = age_days(as_of, leading_date(users, "last_login_at"))
    per_user = users.groupBy("account_id", "user_id").agg(F.min(login_age).alias("_age"))
    return per_user.groupBy("account_id").agg(
        F.count("user_id").alias("total_users"),
        F.count(F.when(F.col("user_id").isNotNull() & (F.col("_age") <= days), 1)).alias("active_users_30d"),
        F.min("_age").cast(T.IntegerType()).alias("login_recency_days"),
    )


def feature_adoption(events: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Per account over events at most ``days`` old: distinct features, event rows and mean session minutes."""
    kept = _in_window(events.select("event_time", "account_id", "feature_name", "session_minutes"), "event_time", as_of, days)
    return kept.groupBy("account_id").agg(
        F.countDistinct("feature_name").alias("adopted_features_30d"),
        F.count(F.lit(1)).alias("total_sessions_30d"),
        round_half_up_ratio(F.sum("session_minutes"), F.count("session_minutes"), 1).alias("avg_session_minutes_30d"),
    )


def support_summary(tickets: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Per account over tickets opened at most ``days`` ago: volume, critical, resolution, satisfaction, open."""
    kept = _in_window(
        tickets.select("account_id", "created_at", "severity", "resolution_hours", "csat_score", "status"),
        "created_at", as_of, days,
    )
    csat = F.when(~F.isnan("csat_score"), F.col("csat_score"))
    return kept.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("ticket_count_30d"),
        F.count(F.when(F.col("severity").isin("P1", "P2"), 1)).alias("critical_tickets_30d"),
        round_half_up_ratio(F.sum("resolution_hours"), F.count("resolution_hours"), 1).alias("avg_resolution_hours_30d"),
        round_half_up_ratio(F.sum(csat.cast(T.DecimalType(20, 6))), F.count(csat), 2, scale=6).alias("avg_csat_30d"),
        F.count(F.when(F.col("status").isin("Open", "In Progress"), 1)).alias("open_tickets_30d"),
    )


def clean_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Typed subscriptions keyed by account; every row with an account id is kept."""
    return subscriptions.filter(F.col("account_id").isNotNull()).select(
        "account_id", "plan_tier",
        F.col("mrr").cast(T.LongType()).alias("mrr"),
        "contract_status",
        leading_date(subscriptions, "renewal_date").alias("renewal_date"),
        "payment_status",
    )


def account_usage_daily(events: DataFrame, as_of: DateLike | None = None, days: int | None = 90) -> DataFrame:
    """Per account and active day: events, distinct users and session minutes.

    With ``as_of`` and ``days`` the table covers the trailing window; with
    ``days=None`` it covers every dated event.
    """
    cols = events.select("event_time", "account_id", "user_id", "session_minutes")
    if days is None:
        kept = cols.withColumn("_day", leading_date(cols, "event_time")).filter(F.col("_day").isNotNull())
    else:
        kept = _in_window(cols, "event_time", as_of, days)
    return kept.groupBy("account_id", F.col("_day").alias("event_date")).agg(
        F.count(F.lit(1)).alias("daily_events"),
        F.countDistinct("user_id").alias("daily_active_users"),
        F.sum("session_minutes").alias("daily_session_minutes"),
    )


# ---------------------------------------------------------------------------
# DuckDB check SQL for the silver queries, over views named as the raw
# tables, written independently of the operators above and used by the tests.
# ---------------------------------------------------------------------------

def duck_date(col: str) -> str:
    """DuckDB expression: leading yyyy-MM-dd of ``col`` as a date, or null."""
    return (
        f"(CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime(substr({col}, 1, 10), '%Y-%m-%d')::DATE END)"
    )


AS_OF_SQL = "DATE '2025-06-01'"

CLEAN_ACCOUNTS_SQL = f"""
SELECT account_id, account_name, segment, region, industry, CAST(arr AS BIGINT) AS arr, plan_tier, csm_name,
       {duck_date('start_date')} AS start_date, {duck_date('renewal_date')} AS renewal_date,
       CAST({duck_date('renewal_date')} - {AS_OF_SQL} AS INTEGER) AS days_to_renewal,
       CAST({AS_OF_SQL} - {duck_date('start_date')} AS INTEGER) AS tenure_days
FROM accounts WHERE account_id IS NOT NULL
"""

USER_ACTIVITY_SQL = f"""
SELECT account_id,
       COUNT(DISTINCT user_id) AS total_users,
       COUNT(DISTINCT CASE WHEN {AS_OF_SQL} - {duck_date('last_login_at')} <= 30 THEN user_id END) AS active_users_30d,
       CAST(MIN({AS_OF_SQL} - {duck_date('last_login_at')}) AS INTEGER) AS login_recency_days
FROM account_users GROUP BY account_id
"""

FEATURE_ADOPTION_SQL = f"""
SELECT account_id,
       COUNT(DISTINCT feature_name) AS adopted_features_30d,
       COUNT(*) AS total_sessions_30d,
       CASE WHEN COUNT(session_minutes) > 0 THEN
         CAST((20 * SUM(session_minutes) + COUNT(session_minutes)) // (2 * COUNT(session_minutes)) AS DOUBLE) / 10
       END AS avg_session_minutes_30d
FROM product_events WHERE {AS_OF_SQL} - {duck_date('event_time')} <= 30
GROUP BY account_id
"""

SUPPORT_SUMMARY_SQL = f"""
SELECT account_id,
       COUNT(*) AS ticket_count_30d,
       COUNT(*) FILTER (WHERE severity IN ('P1', 'P2')) AS critical_tickets_30d,
       CASE WHEN COUNT(resolution_hours) > 0 THEN
         CAST((20 * SUM(resolution_hours) + COUNT(resolution_hours)) // (2 * COUNT(resolution_hours)) AS DOUBLE) / 10
       END AS avg_resolution_hours_30d,
       CASE WHEN COUNT(csat_score) FILTER (WHERE NOT isnan(csat_score)) > 0 THEN
         CAST((200 * SUM(CAST(csat_score AS BIGINT)) FILTER (WHERE NOT isnan(csat_score))
               + COUNT(csat_score) FILTER (WHERE NOT isnan(csat_score)))
              // (2 * COUNT(csat_score) FILTER (WHERE NOT isnan(csat_score))) AS DOUBLE) / 100
       END AS avg_csat_30d,
       COUNT(*) FILTER (WHERE status IN ('Open', 'In Progress')) AS open_tickets_30d
FROM support_tickets WHERE {AS_OF_SQL} - {duck_date('created_at')} <= 30
GROUP BY account_id
"""

CLEAN_SUBSCRIPTIONS_SQL = f"""
SELECT account_id, plan_tier, CAST(mrr AS BIGINT) AS mrr, contract_status,
       {duck_date('renewal_date')} AS renewal_date, payment_status
FROM subscriptions WHERE account_id IS NOT NULL
"""

ACCOUNT_USAGE_DAILY_SQL = f"""
SELECT account_id, {duck_date('event_time')} AS event_date,
       COUNT(*) AS daily_events, COUNT(DISTINCT user_id) AS daily_active_users,
       CAST(SUM(session_minutes) AS BIGINT) AS daily_session_minutes
FROM product_events WHERE {AS_OF_SQL} - {duck_date('event_time')} <= 90
GROUP BY 1, 2
"""
