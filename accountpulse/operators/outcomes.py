"""What became of accounts: who was a customer on which day, monthly churn, and how well risk bands foretold it.

The status history holds intervals that may repeat, overlap and leave gaps. An
account is retained on a day if any interval of an active status holds that day.
Days are tested inside one aggregation over the history, so no table of accounts by
days is built, and repeated rows change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.functions import leading_date

RETAINED_STATUSES = ("Active", "At Risk")
OUTCOME_DAYS = 30


def retention(history: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per account that was ever active: ``retained``, an array that says for each of ``days`` whether it was a customer."""
    rows = history.where(F.col("account_id").isNotNull() & F.col("contract_status").isin(*RETAINED_STATUSES))
    rows = rows.select("account_id", leading_date(rows, "started_on").alias("start"), leading_date(rows, "ended_on").alias("end"))
    holds = lambda day: (F.col("start") <= F.lit(day)) & (F.col("end").isNull() | (F.col("end") > F.lit(day)))
    return rows.where("start is not null").groupBy("account_id").agg(F.array(*[F.max(holds(day)) for day in days]).alias("retained"))


def outcomes(history: DataFrame, days: list[dt.date], after: int = OUTCOME_DAYS) -> DataFrame:
    """For each of ``days`` the accounts retained on it, and in ``churned`` (0 or 1) whether they no longer are ``after`` days later."""
    later = [day + dt.timedelta(days=after) for day in days]
    pairs = [
        F.struct(F.lit(day).alias("as_of"), F.get("retained", F.lit(i)).alias("before"), F.get("retained", F.lit(i + len(days))).alias("still"))
        for i, day in enumerate(days)
    ]
    flat = retention(history, days + later).select("account_id", F.inline(F.array(*pairs)))
    return flat.where("before").select("as_of", "account_id", (~F.col("still")).cast("int").alias("churned"))


def month_starts(first: str, last: str) -> list[dt.date]:
    """First days of the months from ``first`` to ``last`` (``yyyy-MM``) and of the month after."""
    year, month = map(int, first.split("-"))
    months = []
    while not months or f"{months[-1]:%Y-%m}" <= last:
        months.append(dt.date(year, month, 1))
        year, month = year + month // 12, month % 12 + 1
    return months


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole == 0, 0.0).otherwise(part / whole).cast("double")


def monthly_churn(accounts: DataFrame, history: DataFrame, first: str, last: str) -> DataFrame:
    """Accounts and ARR held at the start of each month, lost during it, and accounts gained, from ``first`` to ``last``.

    An account counts once, with the largest ARR among its rows. Every month has a row,
    also without accounts, and the opening, lost and gained accounts of a month add up
    to the opening accounts of the next.
    """
    starts = month_starts(first, last)
    held = accounts.where("account_id is not null").groupBy("account_id").agg(F.coalesce(F.max("arr"), F.lit(0)).alias("arr"))
    known = held.join(retention(history, starts), "account_id", "left")
    on = lambda i: F.coalesce(F.get("retained", F.lit(i)), F.lit(False))
    count = lambda condition: F.count(F.when(condition, 1))
    arr = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("arr"))), F.lit(0).cast("long"))
    months = [
        F.struct(
            F.lit(month).alias("month"),
            count(on(i)).alias("opening_accounts"),
            count(on(i) & ~on(i + 1)).alias("lost_accounts"),
            count(~on(i) & on(i + 1)).alias("gained_accounts"),
            arr(on(i)).alias("opening_arr"),
            arr(on(i) & ~on(i + 1)).alias("lost_arr"),
        )
        for i, month in enumerate(starts[:-1])
    ]
    found = known.agg(F.array(*months).alias("months")).select(F.inline("months"))
    return found.withColumns({
        "churn_rate": _ratio(F.col("lost_accounts"), F.col("opening_accounts")),
        "arr_churn_rate": _ratio(F.col("lost_arr"), F.col("opening_arr")),
    })


def band_backtest(health: DataFrame, found: DataFrame) -> DataFrame:
    """Accounts and ARR per date and risk band, and the part of them that churned.

    ``health`` has the health rows of past dates with ``as_of``, ``found`` what
    :func:`outcomes` says of these dates. Only accounts that were customers on the date
    count.
    """
    rows = health.select("as_of", "account_id", "churn_risk_band", "arr").join(found, ["as_of", "account_id"])
    zero = F.lit(0).cast(T.LongType())
    return rows.groupBy("as_of", "churn_risk_band").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("churned").alias("churned_accounts"),
        (F.sum("churned") / F.count(F.lit(1))).alias("churn_rate"),
        F.coalesce(F.sum("arr"), zero).alias("arr"),
        F.coalesce(F.sum(F.when(F.col("churned") == 1, F.col("arr"))), zero).alias("churned_arr"),
    )


# Monthly churn of March to May 2025 for DuckDB, by testing each account on each first of a month.
MONTHLY_CHURN_SQL = """
WITH firsts AS (SELECT unnest([DATE '2025-03-01', DATE '2025-04-01', DATE '2025-05-01', DATE '2025-06-01']) AS day),
held AS (SELECT account_id, COALESCE(MAX(arr), 0) AS arr FROM accounts WHERE account_id IS NOT NULL GROUP BY 1),
state AS (
    SELECT account_id, arr, day, EXISTS (
        SELECT 1 FROM subscription_history h
        WHERE h.account_id = held.account_id AND contract_status IN ('Active', 'At Risk')
          AND TRY_CAST(started_on AS DATE) <= day AND COALESCE(TRY_CAST(ended_on AS DATE), DATE '9999-01-01') > day
    ) AS here
    FROM held, firsts
),
moves AS (SELECT *, LEAD(here) OVER (PARTITION BY account_id ORDER BY day) AS stays FROM state),
sums AS (
    SELECT day AS month, COUNT(*) FILTER (here) AS opening_accounts, COUNT(*) FILTER (here AND NOT stays) AS lost_accounts,
           COUNT(*) FILTER (NOT here AND stays) AS gained_accounts,
           CAST(COALESCE(SUM(arr) FILTER (here), 0) AS BIGINT) AS opening_arr,
           CAST(COALESCE(SUM(arr) FILTER (here AND NOT stays), 0) AS BIGINT) AS lost_arr
    FROM moves WHERE day < DATE '2025-06-01' GROUP BY 1
)
SELECT *, CASE WHEN opening_accounts = 0 THEN 0 ELSE lost_accounts / opening_accounts END AS churn_rate,
       CASE WHEN opening_arr = 0 THEN 0 ELSE lost_arr / opening_arr END AS arr_churn_rate
FROM sums
"""
