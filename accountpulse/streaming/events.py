"""Structured Streaming over arriving event and ticket files.

Each job reads a landing folder of Parquet files as a stream (file order is
arrival order), processes every micro-batch with ``foreachBatch``, and keeps
its progress in a checkpoint under the shared storage folder, so a stopped job
resumes where it left off. Every batch's writes are idempotent (a batch
overwrites only the partitions it owns), so a batch replayed after a failure
cannot duplicate or lose rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from accountpulse.config import DEFAULT_CONFIG, ScoringConfig
from accountpulse.functions import leading_date, round_half_up_ratio, valid_timestamp, window_start
from accountpulse.operators import scoring, signals
from accountpulse.plans.usage_merge import DailyUsageStore
from accountpulse.sources.schemas import PRODUCT_EVENTS, SUPPORT_TICKETS
from accountpulse.sources.storage import ensure_layers, new_location, read_or_empty, storage_root, table_location, write_table

EVENT_COLUMNS = [f.name for f in PRODUCT_EVENTS.fields]
# State is kept on disk by RocksDB, and a batch saves only what it changed.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing_dir``, with each row's arrival position."""
    stream = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    )
    return _with_place(stream)


def _with_place(rows: DataFrame) -> DataFrame:
    """Rows of landed files with their arrival position."""
    return rows.select(
        "*",
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def _checkpoint(spark: SparkSession, name: str) -> str:
    return f"{storage_root(spark)}/streaming-checkpoints/{name}"


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast(T.LongType()))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(path)
    )


class EventIngest:
    """Continuous bronze load of product events: first delivery of each event id wins, bad times quarantined.

    Which ids were delivered before is keyed state of the stream, kept on disk by RocksDB,
    so a batch looks up its own ids only, however many were accepted before. The state holds
    no events: those of a batch are read from its files once it is known which ids are new.
    The paths of files are keyed like ids, which tells each batch its files.
    """

    def __init__(self, spark: SparkSession, name: str = "stream_product_events"):
        ensure_layers(spark, ("bronze",))
        self.spark = spark
        self.name = name
        self.accepted_path = table_location(spark, "bronze", name)
        self.quarantine_path = table_location(spark, "bronze", f"{name}_quarantine")

    @staticmethod
    def first_seen(stream: DataFrame) -> DataFrame:
        """Each ``key`` that a batch is the first to hold: ids of events with readable times, and (``is_file``) paths of files."""
        event = F.when(valid_timestamp(stream, "event_time").isNotNull(), F.struct(F.lit(False).alias("is_file"), F.col("event_id").alias("key")))
        file = F.when(F.col("_row") == 0, F.struct(F.lit(True).alias("is_file"), F.col("_file").alias("key")))
        now = F.current_timestamp()  # the same for all rows of a batch, also when it is run again
        keys = stream.select(F.inline(F.array_compact(F.array(event, file))), now.alias("_time"))
        return keys.groupBy("is_file", "key").agg(F.min("_time").alias("_first")).where(F.col("_first") == now).select("is_file", "key")

    def process(self, landing_dir: str, seen: DataFrame, batch_id: int) -> None:
        seen = seen.persist()
        files = [row.key for row in seen.where("is_file").collect()]
        rows = _with_place(self.spark.read.schema(PRODUCT_EVENTS).parquet(landing_dir)).where(F.col("_file").isin(files))
        time = valid_timestamp(rows, "event_time")
        _overwrite_batch(rows.where(time.isNull()).select(*EVENT_COLUMNS), self.quarantine_path, batch_id)
        event, place = F.struct(*EVENT_COLUMNS).alias("event"), F.struct("_file_time", "_file", "_row").alias("place")
        deliveries = rows.where(time.isNotNull()).select("event_id", event, place)
        new_ids = seen.where("not is_file").select(F.col("key").alias("event_id"))
        first = deliveries.unionByName(new_ids, allowMissingColumns=True).groupBy("event_id").agg(
            F.min_by("event", "place").alias("event"), F.count_if(F.col("place").isNull()).alias("new")
        )
        events = first.where("new > 0").select("event.*")
        _overwrite_batch(events.withColumn("event_time", valid_timestamp(events, "event_time")), self.accepted_path, batch_id)
        seen.unpersist()

    def start(self, landing_dir: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
        fresh = self.first_seen(file_stream(self.spark, landing_dir, PRODUCT_EVENTS, files_per_batch))
        writer = fresh.writeStream.outputMode("update").foreachBatch(lambda seen, batch_id: self.process(landing_dir, seen, batch_id))
        writer = writer.option("checkpointLocation", _checkpoint(self.spark, self.name))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        before = {key: self.spark.conf.get(key, None) for key in _STATE_SETTINGS}
        for key, value in _STATE_SETTINGS.items():
            self.spark.conf.set(key, value)  # a query keeps the settings that it starts with
        try:
            return writer.start()
        finally:
            for key, value in before.items():
                self.spark.conf.unset(key) if value is None else self.spark.conf.set(key, value)

    def accepted(self) -> DataFrame:
        schema = T.StructType(
            [T.StructField(c, T.TimestampType() if c == "event_time" else f.dataType) for c, f in zip(EVENT_COLUMNS, PRODUCT_EVENTS.fields)]
        )
        return read_or_empty(self.spark, self.accepted_path, schema).select(*EVENT_COLUMNS)

    def quarantined(self) -> DataFrame:
        return read_or_empty(self.spark, self.quarantine_path, PRODUCT_EVENTS)


class UsageDailyStream:
    """Per-account daily usage kept current from the event stream; late rows count, no age window."""

    def __init__(self, spark: SparkSession, name: str = "stream_account_usage_daily"):
        self.spark = spark
        self.name = name
        self.store = DailyUsageStore(spark, name)

    def start(self, landing_dir: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
        stream = file_stream(self.spark, landing_dir, PRODUCT_EVENTS, files_per_batch)
        writer = stream.writeStream.foreachBatch(lambda df, bid: self.store.merge(df, bid)).option(
            "checkpointLocation", _checkpoint(self.spark, self.name)
        )
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def daily(self) -> DataFrame:
        return self.store.daily()


class HealthStream:
    """Account health refreshed as events and tickets stream in; static tables are read as they are.

    Events are reduced per batch to (account, day, feature) contributions and
    tickets are stored as they arrive, each in a partition owned by its batch.
    After each batch the health table is recomputed from those compact tables
    and the static accounts, seats and subscriptions, so the final table does
    not depend on arrival order, batch sizes or restarts. Signals that a batch
    cannot change are computed once and stored, so a batch costs no scan of the
    static tables; each start reads these anew.
    """

    def __init__(self, spark: SparkSession, accounts: DataFrame, users: DataFrame, subscriptions: DataFrame,
                 as_of: str | dt.date, name: str = "stream_account_health", cfg: ScoringConfig = DEFAULT_CONFIG):
        ensure_layers(spark, ("silver", "gold"))
        self.spark, self.name, self.cfg = spark, name, cfg
        self.as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
        self.accounts, self.users, self.subscriptions = accounts, users, subscriptions
        self.events_path = table_location(spark, "silver", f"{name}_event_days")
        self.tickets_path = table_location(spark, "silver", f"{name}_tickets")
        self._kept: dict[str, DataFrame] = {}

    def _event_batch(self, batch: DataFrame, batch_id: int) -> None:
        day = leading_date(batch, "event_time")
        contrib = (
            batch.withColumn("event_date", day).filter(F.col("event_date").isNotNull())
            .groupBy("account_id", "event_date", "feature_name")
            .agg(
                F.count(F.lit(1)).alias("events"),
                F.sum("session_minutes").alias("minutes_sum"),
                F.count("session_minutes").alias("minutes_cnt"),
            )
        )
        _overwrite_batch(contrib, self.events_path, batch_id)
        self.refresh("adoption")

    def _ticket_batch(self, batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch.select(*[f.name for f in SUPPORT_TICKETS.fields]), self.tickets_path, batch_id)
        self.refresh("support")

    def _adoption(self) -> DataFrame:
        schema = "account_id string, event_date date, feature_name string, events bigint, minutes_sum bigint, minutes_cnt bigint"
        days = read_or_empty(self.spark, self.events_path, schema)
        first = dt.date.fromisoformat(window_start(self.as_of, 30))
        return days.filter(F.col("event_date") >= F.lit(first)).groupBy("account_id").agg(
            F.countDistinct("feature_name").alias("adopted_features_30d"),
            F.sum("events").alias("total_sessions_30d"),
            round_half_up_ratio(F.sum("minutes_sum"), F.sum("minutes_cnt"), 1).alias("avg_session_minutes_30d"),
        )

    def _tickets(self) -> DataFrame:
        return read_or_empty(self.spark, self.tickets_path, SUPPORT_TICKETS)

    def refresh(self, changed: str | None = None) -> None:
        """Recompute the health table after new rows for the signals ``changed``; all others are as they were."""
        signals_of = {
            "accounts": lambda: signals.clean_accounts(self.accounts, self.as_of),
            "activity": lambda: signals.user_activity(self.users, self.as_of),
            "adoption": self._adoption,
            "support": lambda: signals.support_summary(self._tickets(), self.as_of),
            "subscriptions": lambda: signals.clean_subscriptions(self.subscriptions),
        }
        self._kept.pop(changed, None)
        for name in signals_of.keys() - self._kept.keys() - {changed}:
            path = new_location(self.spark, f"{self.name}-{name}")
            signals_of[name]().write.parquet(path)
            self._kept[name] = self.spark.read.parquet(path)
        features = scoring.account_features(**{name: self._kept[name] if name in self._kept else signals_of[name]() for name in signals_of})
        write_table(scoring.account_health(features, self.cfg), "gold", self.name)

    def start(self, event_landing: str, ticket_landing: str, event_files: int = 1, ticket_files: int = 1) -> list[StreamingQuery]:
        """Run both streams to the end of their available input (events first, then tickets), so many files a batch."""
        queries = []
        self._kept.clear()
        for landing, files, schema, handler, tag in (
            (event_landing, event_files, PRODUCT_EVENTS, self._event_batch, "events"),
            (ticket_landing, ticket_files, SUPPORT_TICKETS, self._ticket_batch, "tickets"),
        ):
            stream = file_stream(self.spark, landing, schema, files)
            q = (
                stream.writeStream.foreachBatch(handler)
                .option("checkpointLocation", _checkpoint(self.spark, f"{self.name}_{tag}"))
                .trigger(availableNow=True)
                .start()
            )
            q.awaitTermination()
            queries.append(q)
        self.refresh()
        return queries

    def health(self) -> DataFrame:
        from accountpulse.sources.storage import read_table

        return read_table(self.spark, "gold", self.name).select(
            "account_id", "health_score", "churn_risk_band", "risk_reason", "next_best_action"
        )
