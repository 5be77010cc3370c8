"""Scans of the raw exports under their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from accountpulse.sources.schemas import EXPORT_SCHEMAS, RAW_SCHEMAS

RAW_TABLES = tuple(RAW_SCHEMAS)

_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)
_INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or holds it under an incompatible type."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of raw table ``name`` and project it to that schema.

    Integral columns are widened to 64 bits. Date and time columns may also be
    typed dates or timestamps. Extra columns are dropped; a missing column or
    an incompatible type raises :class:`SchemaMismatch`.
    """
    declared = EXPORT_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        have = actual[field.name]
        if have == field.dataType:
            cols.append(df[field.name])
        elif isinstance(field.dataType, T.StringType) and isinstance(have, _TEMPORAL):
            cols.append(df[field.name])
        elif isinstance(field.dataType, T.LongType) and isinstance(have, _INTEGRAL):
            cols.append(df[field.name].cast(T.LongType()).alias(field.name))
        elif isinstance(field.dataType, T.DoubleType) and isinstance(have, (T.FloatType, *_INTEGRAL)):
            cols.append(df[field.name].cast(T.DoubleType()).alias(field.name))
        else:
            raise SchemaMismatch(f"{name}.{field.name}: expected {field.dataType.simpleString()}, got {have.simpleString()}")
    return df.select(*cols)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan raw table ``name`` stored as ``<data_dir>/<name>.parquet`` under its declared schema."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return conform(spark.read.parquet(path), name)


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs of the pipeline, as lazy scans."""

    accounts: DataFrame
    account_users: DataFrame
    product_events: DataFrame
    subscriptions: DataFrame
    support_tickets: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def load_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """Lazy scans of all five raw tables in ``data_dir``."""
    return RawTables(**{name: read_raw(spark, data_dir, name) for name in RAW_TABLES})


def with_arrival_order(df: DataFrame, name: str = "_arrival") -> DataFrame:
    """Add each row's 0-based position in arrival order: file path order, then row order inside the file.

    ``df`` must be a direct Parquet scan. Row positions come from the scan's
    ``_metadata`` columns; per-file offsets come from a table with one row per
    file, so no step gathers the rows themselves into one task.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_idx"))
    sizes = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_file", (F.sum("_n").over(Window.orderBy("_file")) - F.col("_n")).alias("_off"))
    return tagged.join(F.broadcast(offsets), "_file").withColumn(name, F.col("_off") + F.col("_idx")).drop(
        "_file", "_idx", "_off"
    )
