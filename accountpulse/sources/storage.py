"""Layered tables (bronze, silver, gold) under the cluster's shared storage folder.

The shared folder is the one the session names in ``spark.checkpoint.dir``; it is
also where ``DataFrame.checkpoint()`` cuts lineage. A local session without that
setting gets a fresh temporary folder; a cluster session without it is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = {
    "bronze": "Raw exports as loaded, under declared schemas",
    "silver": "Typed, cleaned tables and trailing-window signals per account",
    "gold": "Business-ready health scores, rollups and predictions",
}
_ROOT_KEY = "spark.checkpoint.dir"
_SOURCE_KEY = "accountpulse.source"
ROWS_PER_TASK = 250_000
_local_roots: dict[str, str] = {}  # by application, where the session names no folder


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, from ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    root = spark.conf.get(_ROOT_KEY, None) or _local_roots.get(context.applicationId)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {_ROOT_KEY} to a shared folder before writing tables")
        root = _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="accountpulse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses, for files called ``name``."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex}"


def layer_location(spark: SparkSession, layer: str) -> str:
    return f"{storage_root(spark)}/warehouse/{layer}.db"


def table_location(spark: SparkSession, layer: str, name: str) -> str:
    return f"{layer_location(spark, layer)}/{name}"


def ensure_layers(spark: SparkSession, layers: tuple[str, ...] = tuple(LAYERS)) -> None:
    """Create the commented layer schemas if they are missing."""
    for layer in layers:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {layer} COMMENT '{LAYERS[layer]}' "
            f"LOCATION '{layer_location(spark, layer)}'"
        )


def write_table(df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace table ``layer.name`` in full with ``df`` (reruns are idempotent)."""
    spark = df.sparkSession
    ensure_layers(spark, (layer,))
    writer = df.write.mode("overwrite").format("parquet").option("path", table_location(spark, layer, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"{layer}.{name}")


def read_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Scan table ``layer.name``; falls back to its folder when this session has not registered it."""
    if spark.catalog.tableExists(f"{layer}.{name}"):
        return spark.table(f"{layer}.{name}")
    return spark.read.parquet(table_location(spark, layer, name))


def set_source(spark: SparkSession, layer: str, name: str, source: str) -> None:
    """Note in table ``layer.name`` what it was built from."""
    text = source.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {layer}.{name} SET TBLPROPERTIES ('{_SOURCE_KEY}' = '{text}')")


def source_of(spark: SparkSession, layer: str, name: str) -> str | None:
    """What table ``layer.name`` was built from, if this session knows it."""
    if not spark.catalog.tableExists(f"{layer}.{name}"):
        return None
    return dict(map(tuple, spark.sql(f"SHOW TBLPROPERTIES {layer}.{name}").collect())).get(_SOURCE_KEY)


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Parquet files under ``path``, or no rows if the path doesn't exist yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def deal_by_value(df: DataFrame, rows: int, columns: list[str]) -> DataFrame:
    """Bring equal values of ``columns`` together, in tasks that stay as small when the ``rows`` of ``df`` get more.

    Floating-point columns are left out, as equal ones may differ in their bits.
    """
    kinds = dict(df.dtypes)
    keys = [name for name in columns if kinds[name] not in ("double", "float")]
    return df.repartition(rows // ROWS_PER_TASK + 1, *keys)


def drop_table(spark: SparkSession, layer: str, name: str) -> None:
    """Drop table ``layer.name`` if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")


def layer_row_counts(spark: SparkSession, layer: str) -> DataFrame:
    """Each table of ``layer`` with its row count (table_name, row_count)."""
    names = sorted(t.name for t in spark.catalog.listTables(layer))
    return row_counts({name: read_table(spark, layer, name) for name in names})


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per named DataFrame, computed as one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# DuckDB check SQL: row count of each raw table.
LAYER_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in ("accounts", "account_users", "product_events", "subscriptions", "support_tickets")
)
