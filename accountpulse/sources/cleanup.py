"""Corrected copies of the raw exports: account references repaired, repeated rows removed.

References are judged by distinct value, not row by row: each table's account ids are
counted first, so only ids that no account has take part in the repair, however often
one account is referred to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountpulse.sources.storage import deal_by_value, new_location, read_table, write_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = " \t\r\n"


def _loose(account_id: Column) -> Column:
    """The id without the case of A-Z and without white space around it."""
    return F.btrim(F.translate(account_id, _UPPER, _LOWER), F.lit(_BLANKS))


def unknown_references(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account ids in ``rows`` that no account has: how many ``rows`` hold each, and the id meant (``repaired``), if only one fits."""
    ids = accounts.select("account_id").where("account_id is not null").distinct()
    fitting = ids.groupBy(_loose(F.col("account_id")).alias("loose")).agg(F.min("account_id").alias("repaired"), F.count(F.lit(1)).alias("fits"))
    used = rows.where("account_id is not null").groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))
    unknown = used.join(ids, "account_id", "left_anti").withColumn("loose", _loose(F.col("account_id")))
    return unknown.join(fitting.where("fits = 1"), "loose", "left").select("account_id", "rows", "repaired")


def repair_references(rows: DataFrame, unknown: DataFrame) -> DataFrame:
    """Put the ids that were meant in place of the misspelt ones; all rows stay."""
    fixes = unknown.where("repaired is not null").select("account_id", "repaired")
    repaired = rows.join(fixes, "account_id", "left")
    return repaired.withColumn("account_id", F.coalesce("repaired", "account_id")).select(*rows.columns)


def conform_tables(tables: dict[str, DataFrame], layer: str = "bronze", prefix: str = "conformed_") -> DataFrame:
    """Write a corrected copy of each raw table as ``layer.<prefix><name>``; return one row of counts for each.

    A reference to an account that doesn't exist is repaired if exactly one account id
    fits but for the case of A-Z and white space around it. Then one of each set of rows
    equal in all columns stays. Repaired and dangling references are counted before
    that. The tables read stay as they are, and a run over the written tables finds
    nothing to do.
    """
    accounts = tables["accounts"]
    spark = accounts.sparkSession
    reports = []
    zero = F.lit(0).cast("long")
    for name, rows in tables.items():
        if name == "accounts":
            counts = rows.agg(F.count(F.lit(1)).alias("rows_read"), zero.alias("references_repaired"), zero.alias("references_dangling"))
            written = rows
        else:
            path = new_location(spark, f"unknown-references-{name}")
            unknown_references(rows, accounts).write.parquet(path)
            unknown = spark.read.parquet(path)  # its size is known now, so a small one spares the rows a shuffle by account
            is_repaired = F.col("repaired").isNotNull()
            total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), zero)
            found = unknown.agg(total(is_repaired).alias("references_repaired"), total(~is_repaired).alias("references_dangling"))
            counts = rows.agg(F.count(F.lit(1)).alias("rows_read")).join(found)  # one row each
            written = repair_references(rows, unknown)
        write_table(deal_by_value(written, rows.count(), written.columns).dropDuplicates(), layer, prefix + name)
        stored = read_table(spark, layer, prefix + name).agg(F.count(F.lit(1)).alias("rows_written"))
        reports.append(counts.join(stored).select(
            F.lit(name).alias("table_name"), "rows_read", "references_repaired", "references_dangling",
            (F.col("rows_read") - F.col("rows_written")).alias("repeats_removed"), "rows_written",
        ))
    report = reports[0]
    for other in reports[1:]:
        report = report.union(other)
    return report


def _report_sql(name: str, columns: str) -> str:
    """Counts of one table that refers to accounts; ``columns`` are those besides ``account_id``."""
    loose = "trim(translate(account_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), E' \\t\\r\\n')"
    return f"""
SELECT '{name}' AS table_name, COUNT(*) AS rows_read, COUNT(meant) AS references_repaired,
       COUNT(*) FILTER (account_id IS NOT NULL AND known IS NULL AND meant IS NULL) AS references_dangling,
       COUNT(*) - COUNT(DISTINCT ({columns}, COALESCE(meant, account_id))) AS repeats_removed,
       COUNT(DISTINCT ({columns}, COALESCE(meant, account_id))) AS rows_written
FROM (SELECT *, {loose} AS loose FROM {name})
LEFT JOIN (SELECT DISTINCT account_id AS known FROM accounts) ON account_id = known
LEFT JOIN (
    SELECT {loose} AS fitting, MIN(account_id) AS meant FROM accounts GROUP BY 1 HAVING COUNT(DISTINCT account_id) = 1
) ON known IS NULL AND loose = fitting"""


# The counts for DuckDB, by looking up each row's account.
RAW_CONFORM_SQL = "\nUNION ALL\n".join([
    """
SELECT 'accounts' AS table_name, COUNT(*) AS rows_read, 0 AS references_repaired, 0 AS references_dangling,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM accounts)) AS repeats_removed,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM accounts)) AS rows_written
FROM accounts""",
    _report_sql("account_users", "user_id, user_role, created_at, last_login_at, is_admin"),
    _report_sql("product_events", "event_id, event_time, user_id, event_type, feature_name, session_minutes, device_type"),
    _report_sql("subscriptions", "subscription_id, plan_tier, mrr, contract_status, renewal_date, payment_status"),
    _report_sql("support_tickets", "ticket_id, created_at, severity, category, resolution_hours, csat_score, status"),
])
