"""Work that brings equal rows together is spread over more tasks as tables grow."""

import os

import pytest

from accountpulse.sources import cleanup, ingest, storage
from accountpulse.sources.raw import RAW_TABLES
from accountpulse.sources.schemas import EXPORT_SCHEMAS


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 10)
    empty = {name: spark.createDataFrame([], EXPORT_SCHEMAS[name]) for name in RAW_TABLES}
    # Made-up events, each delivered twice.
    events = [(f"e{i // 2}", "2025-05-01T10:00:00", None, f"u{i // 2}", "login", "Alerts", 1, "Desktop") for i in range(400)]
    return empty | {"product_events": spark.createDataFrame(events, EXPORT_SCHEMAS["product_events"])}


def test_corrected_copies(spark, tables):
    found = {r.table_name: r for r in cleanup.conform_tables(tables, prefix="task_size_").collect()}["product_events"]
    assert (found.rows_read, found.repeats_removed, found.rows_written) == (400, 200, 200)
    files = os.listdir(storage.table_location(spark, "bronze", "task_size_product_events"))
    assert sum(name.endswith(".parquet") for name in files) > 20


def test_quality_report(tables, capsys):
    report = ingest.quality_checks(tables)
    found = {r.check: r.failing_rows for r in report.where("table_name = 'product_events'").collect()}
    assert found["repeated_row"] == found["repeated_id"] == 200
    report.explain()
    assert capsys.readouterr().out.count(", 41), REPARTITION_BY_NUM") >= 2
