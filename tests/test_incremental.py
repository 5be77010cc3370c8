"""Incremental merges and streaming jobs end equal to the batch tables, and tolerate replays and restarts."""

import os
import tempfile
import uuid
from dataclasses import replace

from pyspark.sql import functions as F

from accountpulse.operators import signals
from accountpulse.plans.pipeline import build_health
from accountpulse.plans.usage_merge import DailyUsageStore
from accountpulse.sources import read_raw
from accountpulse.sources.raw import RawTables
from accountpulse.sources.schemas import RAW_SCHEMAS
from accountpulse.sources.storage import storage_root
from accountpulse.streaming.events import EventIngest, HealthStream, UsageDailyStream
from tests.helpers import norm_rows

# Made-up events for the test: a repeated id with different content, bad and missing times, a null account.
EVENTS = [
    ("e1", "2025-05-01T10:00:00", "A", "u1", "login", "Analytics", 5, "Desktop"),
    ("e2", "2025-05-01T11:00:00", "A", "u2", "export", "Reporting", None, "Mobile"),
    ("e1", "2025-05-02T10:00:00", "A", "u9", "login", "Alerts", 7, "Desktop"),
    ("e3", "05/13/2025 15:43", "B", "u3", "search", "Alerts", 3, "Tablet"),
    ("e4", None, "B", "u3", "search", "Alerts", 3, "Tablet"),
    ("e5", "2025-05-03T09:00:00", None, "u4", "search", "Alerts", 2, "Desktop"),
    ("e6", "2025-05-03T09:30:00", "B", None, "search", "Alerts", 1, "Desktop"),
    ("e2", "2025-05-01T11:00:00", "A", "u2", "export", "Reporting", None, "Mobile"),
]
COLS = "event_id string, event_time string, account_id string, user_id string, event_type string, feature_name string, session_minutes bigint, device_type string"


def _land(spark, rows, slices, landing=None, start=0):
    landing = landing or tempfile.mkdtemp(prefix="landing-")
    per = max(1, len(rows) // slices)
    for k in range(slices):
        part = rows[k * per:(k + 1) * per] if k < slices - 1 else rows[k * per:]
        df = spark.createDataFrame(part, COLS).coalesce(1)
        out = os.path.join(landing, f"_tmp{k + start}")
        df.write.parquet(out)
        (name,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        k += start
        dst = os.path.join(landing, f"slice-{k:03d}.parquet")
        os.rename(os.path.join(out, name), dst)
        os.utime(dst, (1_700_000_000 + k, 1_700_000_000 + k))
    return landing


def test_merge_slices_equals_batch_and_skips_replays(spark, data_root):
    d = os.path.join(data_root, "odd")
    events = read_raw(spark, d, "product_events")
    store = DailyUsageStore(spark, f"merge_test_{uuid.uuid4().hex[:6]}")
    parts = events.randomSplit([1.0, 1.0, 1.0], seed=3)
    for k, part in enumerate(parts):
        assert store.merge(part, k, "2025-06-01", 90)
    assert not store.merge(parts[0], 0, "2025-06-01", 90)
    want = signals.account_usage_daily(events, "2025-06-01")
    assert norm_rows(store.daily().collect()) == norm_rows(want.collect())


def test_stream_ingest_keeps_first_delivery_and_quarantines(spark):
    landing = _land(spark, EVENTS, 3)
    job = EventIngest(spark, f"ingest_test_{uuid.uuid4().hex[:6]}")
    job.start(landing).awaitTermination()
    got = {r["event_id"]: r for r in job.accepted().collect()}
    assert sorted(got) == ["e1", "e2", "e5", "e6"]
    assert got["e1"]["user_id"] == "u1"
    assert job.quarantined().count() == 2
    # A restart with no new files changes nothing.
    job.start(landing).awaitTermination()
    assert job.accepted().count() == 4 and job.quarantined().count() == 2
    # After a restart the first delivery still wins, and a repeated bad row is set aside once more.
    later = [("e1", "2025-05-09T10:00:00", "A", "u8", "login", "Alerts", 7, "Desktop"), EVENTS[3], ("e7", *EVENTS[0][1:]), ("e7", *EVENTS[1][1:])]
    _land(spark, later, 1, landing, start=3)
    EventIngest(spark, job.name).start(landing).awaitTermination()
    got = {r["event_id"]: r["user_id"] for r in job.accepted().collect()}
    assert job.accepted().count() == 5 and got["e1"] == "u1" and got["e7"] == "u1" and job.quarantined().count() == 3


def test_stream_ingest_remembers_ids_only(spark):
    # Made-up events with very long user ids, which do not compress.
    rows = [(f"e{i}", "2025-05-01T10:00:00", "A", os.urandom(50_000).hex(), "login", "Alerts", 1, "Desktop") for i in range(20)]
    job = EventIngest(spark, f"ingest_test_{uuid.uuid4().hex[:6]}")
    job.start(_land(spark, rows, 2)).awaitTermination()
    assert sorted(r.user_id for r in job.accepted().collect()) == sorted(r[3] for r in rows)
    saved = os.walk(f"{storage_root(spark)}/streaming-checkpoints/{job.name}")
    assert sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in saved for name in names) < 500_000


def test_merge_reads_a_slice_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    events = spark.createDataFrame(EVENTS, COLS).mapInArrow(count, COLS)
    assert DailyUsageStore(spark, f"merge_test_{uuid.uuid4().hex[:6]}").merge(events, 0)
    assert reads.value == len(EVENTS)


def test_stream_usage_daily_counts_everything(spark):
    landing = _land(spark, EVENTS, 4)
    job = UsageDailyStream(spark, f"usage_stream_test_{uuid.uuid4().hex[:6]}")
    job.start(landing).awaitTermination()
    batch = signals.account_usage_daily(spark.createDataFrame(EVENTS, COLS), days=None)
    assert norm_rows(job.daily().collect()) == norm_rows(batch.collect())


def test_stream_health_reads_static_tables_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    # Made-up accounts, users, subscriptions and tickets.
    rows = {
        "accounts": [(x, f"Account {x}", "SMB", "EMEA", "Retail", 1000, "Starter", "2024-01-01", "2025-07-01", "Kim") for x in "AB"],
        "account_users": [(f"u{i}", "AB"[i % 2], "member", "2024-01-01T00:00:00", f"2025-05-{10 + i}T08:00:00", False) for i in range(6)],
        "product_events": [],
        "subscriptions": [(f"s{x}", x, "Starter", 90, "active", "2025-07-01", "paid") for x in "AB"],
        "support_tickets": [(f"t{i}", "AAB"[i % 3], "2025-05-20T08:00:00", "critical", "bug", 70 + i, 2.0, "open") for i in range(9)],
    }
    raw = RawTables(**{name: spark.createDataFrame(rows[name], schema) for name, schema in RAW_SCHEMAS.items()})
    tickets = f"{storage_root(spark)}/landing/{uuid.uuid4().hex}"
    raw.support_tickets.repartition(2).write.parquet(tickets)
    users = raw.account_users.mapInArrow(count, raw.account_users.schema)
    job = HealthStream(spark, raw.accounts, users, raw.subscriptions, "2025-06-01", f"health_test_{uuid.uuid4().hex[:6]}")
    job.start(_land(spark, EVENTS, 3), tickets)
    assert reads.value == 6
    want = build_health(replace(raw, product_events=spark.createDataFrame(EVENTS, COLS)), "2025-06-01").select(*job.health().columns)
    assert norm_rows(job.health().collect()) == norm_rows(want.collect())
