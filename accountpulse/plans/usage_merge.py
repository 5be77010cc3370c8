"""Incremental maintenance of the per-account daily usage table.

New slices of events are merged by key instead of rebuilding the table. The
store keeps, per slice, a contribution table at (account, day, user) grain,
partitioned by (event_date, slice_id). Merging a slice overwrites that slice's
own contribution partitions and then recomputes only the days the slice
touched, from all contributions of those days, overwriting just those
partitions of the daily table. Both writes are pure functions of their inputs,
so a replayed or half-finished merge converges to the same table; the slice
log additionally lets a replayed slice be skipped outright. Distinct users are
counted across slices because contributions keep the user id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.functions import leading_date, text_at_or_after, window_start
from accountpulse.sources.storage import ensure_layers, read_or_empty, table_location

CONTRIB_SCHEMA = (
    "account_id string, user_id string, events bigint, minutes_sum bigint, minutes_cnt bigint, "
    "event_date date, slice_id bigint"
)
DAILY_SCHEMA = (
    "account_id string, daily_events bigint, daily_active_users bigint, daily_session_minutes bigint, event_date date"
)
LOG_SCHEMA = "slice_id bigint, rows bigint"


class DailyUsageStore:
    """Location of a stored daily-usage table and its merge bookkeeping."""

    def __init__(self, spark: SparkSession, name: str = "account_usage_daily_incremental", layer: str = "silver"):
        ensure_layers(spark, (layer,))
        self.spark = spark
        base = table_location(spark, layer, name)
        self.daily_path = f"{base}/daily"
        self.contrib_path = f"{base}/_contributions"
        self.log_path = f"{base}/_slices"

    def _read(self, path: str, schema: str) -> DataFrame:
        return read_or_empty(self.spark, path, schema)

    def is_merged(self, slice_id: int) -> bool:
        return not self._read(self.log_path, LOG_SCHEMA).filter(F.col("slice_id") == slice_id).isEmpty()

    def daily(self) -> DataFrame:
        """The stored table, columns as in account_usage_daily."""
        return self._read(self.daily_path, DAILY_SCHEMA).select(
            "account_id", "event_date", "daily_events", "daily_active_users", "daily_session_minutes"
        )

    def merge(self, events: DataFrame, slice_id: int, as_of: str | dt.date | None = None, days: int | None = None) -> bool:
        """Upsert one slice of raw events; returns False when the slice was already merged."""
        if self.is_merged(slice_id):
            return False
        cols = events.select("event_time", "account_id", "user_id", "session_minutes")
        if days is not None:
            first = window_start(as_of, days)
            cols = cols.filter(text_at_or_after(cols, "event_time", first))
        dated = cols.withColumn("event_date", leading_date(cols, "event_time")).filter(F.col("event_date").isNotNull())
        if days is not None:
            dated = dated.filter(F.col("event_date") >= F.lit(dt.date.fromisoformat(window_start(as_of, days))))
        contrib = dated.groupBy("account_id", "event_date", "user_id").agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("session_minutes").alias("minutes_sum"),
            F.count("session_minutes").alias("minutes_cnt"),
        ).withColumn("slice_id", F.lit(slice_id).cast(T.LongType()))
        (
            contrib.select("account_id", "user_id", "events", "minutes_sum", "minutes_cnt", "event_date", "slice_id")
            .hint("rebalance", "event_date")  # few files per touched day; a large day is split over tasks
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "slice_id").parquet(self.contrib_path)
        )
        stored = self._read(self.contrib_path, CONTRIB_SCHEMA)
        # The days one slice touches are bounded by the calendar, not by the data volume.
        merged = stored.filter(F.col("slice_id") == slice_id).groupBy("event_date").agg(F.sum("events").alias("events")).collect()
        touched = [r["event_date"] for r in merged]
        if touched:
            recomputed = (
                stored.filter(F.col("event_date").isin(*touched))
                .groupBy("account_id", "event_date")
                .agg(
                    F.sum("events").alias("daily_events"),
                    F.countDistinct("user_id").alias("daily_active_users"),
                    F.when(F.sum("minutes_cnt") > 0, F.sum("minutes_sum")).alias("daily_session_minutes"),
                )
            )
            (
                recomputed.select("account_id", "daily_events", "daily_active_users", "daily_session_minutes", "event_date")
                .hint("rebalance", "event_date")
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("event_date").parquet(self.daily_path)
            )
        rows = sum(r["events"] for r in merged)
        self.spark.createDataFrame([(slice_id, rows)], LOG_SCHEMA).write.mode("append").parquet(self.log_path)
        return True
