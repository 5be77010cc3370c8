"""Bronze load and data-quality checks of the raw exports.

A row is set aside (quarantined, with its table and reason) when its id is
missing or blank, when a date column holds text that is not a real
``yyyy-MM-dd`` date, when a time column holds text that is not a real
``yyyy-MM-ddTHH:mm:ss`` time, or when an event has no time. Everything else is
loaded as it comes, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.functions import valid_timestamp
from accountpulse.sources.schemas import DATE_COLUMNS, RAW_SCHEMAS, TIME_COLUMNS
from accountpulse.sources.storage import deal_by_value, ensure_layers, read_table, row_counts, write_table

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _id_column(name: str) -> str:
    return RAW_SCHEMAS[name].fields[0].name


def _bad_date(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    if not isinstance(df.schema[col].dataType, T.StringType):
        return F.lit(False)
    valid = c.rlike(_DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    return c.isNotNull() & ~F.coalesce(valid, F.lit(False))


def _bad_time(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    return c.isNotNull() & valid_timestamp(df, col).isNull()


def reject_reason(df: DataFrame, name: str) -> Column:
    """Why a row of raw table ``name`` is rejected, or null when it loads."""
    ident = F.col(_id_column(name))
    rules: list[tuple[Column, str]] = [(ident.isNull() | ident.rlike(r"^\s*$"), f"missing {_id_column(name)}")]
    rules += [(_bad_date(df, c), f"unreadable {c}") for c in DATE_COLUMNS[name]]
    if name == "product_events":
        rules.append((F.col("event_time").isNull(), "missing event_time"))
    rules += [(_bad_time(df, c), f"unreadable {c}") for c in TIME_COLUMNS[name]]
    expr = F.when(rules[0][0], rules[0][1])
    for cond, label in rules[1:]:
        expr = expr.when(cond, label)
    return expr


def split_loadable(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(rows to load, rejected rows with table_name, reason and the row as JSON text)."""
    tagged = df.withColumn("_reason", reject_reason(df, name))
    loaded = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.filter(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"),
        F.col("_reason").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
    )
    return loaded, rejected


def bronze_ingest(tables: dict[str, DataFrame]) -> DataFrame:
    """Load each raw table into ``bronze.<name>`` and its rejects into ``bronze.quarantine``; report counts.

    Creates the bronze, silver and gold layers if missing. Each table is
    replaced in full, so a rerun on the same inputs leaves identical tables.
    Returns (table_name, rows_read, rows_loaded, rows_rejected): rows read are
    counted on the inputs, the others on the tables as written.
    """
    spark = next(iter(tables.values())).sparkSession
    ensure_layers(spark)
    rejects = None
    for name, df in tables.items():
        loaded, rejected = split_loadable(df, name)
        write_table(loaded, "bronze", name)
        rejects = rejected if rejects is None else rejects.unionByName(rejected)
    write_table(rejects, "bronze", "quarantine")
    quarantine = read_table(spark, "bronze", "quarantine").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_rejected")
    )
    loaded_counts = None
    for name in tables:
        part = read_table(spark, "bronze", name).agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(name).alias("table_name"), "rows_loaded"
        )
        loaded_counts = part if loaded_counts is None else loaded_counts.unionByName(part)
    zero = F.lit(0).cast(T.LongType())
    report = loaded_counts.join(quarantine, "table_name", "left").select(
        "table_name", "rows_loaded", F.coalesce("rows_rejected", zero).alias("rows_rejected")
    )
    read = row_counts(tables).withColumnRenamed("row_count", "rows_read")
    return read.join(report, "table_name").select("table_name", "rows_read", "rows_loaded", "rows_rejected")


def _long_form(row: DataFrame, table: str, names: list[str]) -> DataFrame:
    """One (table_name, check, failing_rows) row per named column of a one-row frame."""
    pairs = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast(T.LongType()).alias("failing_rows")) for n in names])
    return row.select(F.explode(pairs).alias("c")).select(F.lit(table).alias("table_name"), "c.check", "c.failing_rows")


def quality_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Data-quality failure counts per (table_name, check), zero counts included.

    Checks for every table: null_id, repeated_row, repeated_id and bad_time; for
    tables referring to accounts also null_account and orphan_account (a
    non-null account id that names no account exactly).
    """
    account_ids = tables["accounts"].select("account_id").filter(F.col("account_id").isNotNull()).distinct()
    parts = []
    for name, df in tables.items():
        ident = _id_column(name)
        bad = F.lit(False)
        for c in DATE_COLUMNS[name]:
            bad = bad | _bad_date(df, c)
        for c in TIME_COLUMNS[name]:
            bad = bad | _bad_time(df, c)
        checks = {
            "null_id": F.count(F.when(F.col(ident).isNull(), 1)),
            "bad_time": F.count(F.when(bad, 1)),
        }
        if "account_id" in df.columns and name != "accounts":
            checks["null_account"] = F.count(F.when(F.col("account_id").isNull(), 1))
        stats = df.agg(*[v.cast(T.LongType()).alias(k) for k, v in checks.items()])
        parts.append(_long_form(stats, name, list(checks)))
        # Repeats = rows - distinct rows, from one grouping over all columns, and one over the ids.
        rows = df.count()
        for check, held in (("repeated_row", df), ("repeated_id", df.select(ident).where(F.col(ident).isNotNull()))):
            repeats = deal_by_value(held, rows, held.columns).groupBy(*held.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
                (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast(T.LongType()).alias(check)
            )
            parts.append(_long_form(repeats, name, [check]))
        if "null_account" in checks:
            orphans = (
                df.select("account_id").filter(F.col("account_id").isNotNull())
                .join(account_ids, "account_id", "left_anti")
                .agg(F.count(F.lit(1)).alias("orphan_account"))
            )
            parts.append(_long_form(orphans, name, ["orphan_account"]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# DuckDB check SQL.
# ---------------------------------------------------------------------------

def _duck_bad_date(col: str) -> str:
    return (
        f"({col} IS NOT NULL AND NOT COALESCE(regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL, FALSE))"
    )


def _duck_bad_time(col: str) -> str:
    return (
        f"({col} IS NOT NULL AND NOT COALESCE(regexp_full_match({col}, "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"AND try_strptime({col}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL, FALSE))"
    )


def _quality_sql() -> str:
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        ident = schema.fields[0].name
        bad = " OR ".join([_duck_bad_date(c) for c in DATE_COLUMNS[name]] + [_duck_bad_time(c) for c in TIME_COLUMNS[name]]) or "FALSE"
        checks = {
            "null_id": f"(SELECT COUNT(*) FROM {name} WHERE {ident} IS NULL)",
            "repeated_id": f"(SELECT COUNT({ident}) - COUNT(DISTINCT {ident}) FROM {name})",
            "bad_time": f"(SELECT COUNT(*) FROM {name} WHERE {bad})",
            "repeated_row": f"(SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}))",
        }
        if name != "accounts":
            checks["null_account"] = f"(SELECT COUNT(*) FROM {name} WHERE account_id IS NULL)"
            checks["orphan_account"] = (
                f"(SELECT COUNT(*) FROM {name} t WHERE t.account_id IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM accounts a WHERE a.account_id = t.account_id))"
            )
        for check, expr in checks.items():
            parts.append(f"SELECT '{name}' AS table_name, '{check}' AS \"check\", CAST({expr} AS BIGINT) AS failing_rows")
    return "\nUNION ALL\n".join(parts)


BRONZE_QUALITY_REPORT_SQL = _quality_sql()


def _ingest_sql() -> str:
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        ident = schema.fields[0].name
        rejected = [f"{ident} IS NULL", f"trim({ident}) = ''"]
        rejected += [_duck_bad_date(c) for c in DATE_COLUMNS[name]]
        rejected += [_duck_bad_time(c) for c in TIME_COLUMNS[name]]
        if name == "product_events":
            rejected.append("event_time IS NULL")
        cond = " OR ".join(f"COALESCE({r}, FALSE)" for r in rejected)
        parts.append(
            f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT ({cond})) AS rows_loaded, "
            f"COUNT(*) FILTER (WHERE {cond}) AS rows_rejected FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


BRONZE_INGEST_SQL = _ingest_sql()
