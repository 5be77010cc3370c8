"""Distributed global ranks and prefix offsets.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Instead, the rows are range-partitioned by the sort, each row is tagged with
its partition and its index inside it, and the partition sizes (one small row
per partition) are turned into offsets. The sorted, tagged rows are
checkpointed first so that both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountpulse.sources.storage import storage_root

_LOW_BITS = (1 << 33) - 1  # monotonically_increasing_id: partition index << 33 | row index


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` (ties in an arbitrary but fixed order), sorted by it."""
    storage_root(df.sparkSession)  # names the checkpoint folder where the session doesn't
    tagged = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the prefix sum runs over a table bounded by the partition count.
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    ranked = tagged.join(F.broadcast(offsets), "_part")
    pos = (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("int")
    return ranked.withColumn(name, pos).drop("_mid", "_part", "_offset").orderBy(name)
