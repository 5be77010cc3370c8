"""Jobs that write tables or read published ones."""

import os
import subprocess
import sys

from accountpulse import jobs
from accountpulse.operators import serving
from accountpulse.sources import load_raw, storage
from accountpulse.sources.cleanup import conform_tables, repair_references, unknown_references


def test_only_unique_fits_are_repaired(spark):
    accounts = spark.createDataFrame([(i,) for i in ("ACC-1", "ACC-2", "acc-2", "ÄCC", " ACC-3", None, "ACC-1")], "account_id string")
    ids = ["ACC-1", "acc-1", "ACC-1 ", "\tAcc-1\n", "Acc-2", "acc-2", "äCC", "acc-3", "ACC-9", None, "acc-1"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "n long, account_id string")
    unknown = unknown_references(rows, accounts)
    assert {r.account_id: (r.rows, r.repaired) for r in unknown.collect()} == {
        "acc-1": (2, "ACC-1"), "ACC-1 ": (1, "ACC-1"), "\tAcc-1\n": (1, "ACC-1"), "Acc-2": (1, None), "äCC": (1, None),
        "acc-3": (1, " ACC-3"), "ACC-9": (1, None),
    }
    repaired = [r.account_id for r in repair_references(rows, unknown).orderBy("n").collect()]
    assert repaired == ["ACC-1"] * 4 + ["Acc-2", "acc-2", "äCC", " ACC-3", "ACC-9", None, "ACC-1"]


def test_a_second_run_finds_nothing_to_correct(spark, data_root):
    raw = load_raw(spark, os.path.join(data_root, "odd")).as_dict()
    first = {r.table_name: r for r in conform_tables(raw, prefix="once_").collect()}
    assert sum(r.references_repaired for r in first.values()) > 0 and all(r.repeats_removed > 0 for r in first.values())
    second = conform_tables({name: storage.read_table(spark, "bronze", f"once_{name}") for name in raw}, prefix="twice_").collect()
    assert len(second) == 5
    for r in second:
        assert (r.references_repaired, r.repeats_removed, r.rows_read) == (0, 0, first[r.table_name].rows_written)


def test_dashboard_jobs_read_the_published_tables(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    jobs.gold_refresh(spark, data_dir)
    monkeypatch.setattr(jobs, "load_raw", None)  # nothing below may read raw tables
    assert jobs.kpi_snapshot(spark, data_dir).count() == 1
    assert jobs.segment_snapshot(spark, data_dir).count() > 0
    figures = {(r.panel, r.item, r.churn_risk_band): r.value for r in jobs.dashboard_refresh(spark, data_dir).collect()}
    stored = storage.read_table(spark, "gold", "gold_account_health")
    assert figures["summary", "accounts", "All"] == stored.count() == storage.read_table(spark, "gold", "dashboard_points").count()
    assert sum(v for (panel, *_), v in figures.items() if panel == "risk_by_segment") == stored.count()
    assert sum(v for (panel, *_), v in figures.items() if panel == "arr_at_risk_by_plan") == figures["kpi", "arr_at_risk", "All"]
    scores = [r.health_score for r in storage.read_table(spark, "gold", "dashboard_accounts").collect()]
    assert scores == sorted(scores)


def test_dashboard_without_matches_shows_eight_zeros(spark, data_root):
    health = jobs.account_health(spark, os.path.join(data_root, "sf0.001")).limit(0)
    found = serving.dashboard_figures(health).collect()
    assert sorted(r.panel for r in found) == ["kpi"] * 4 + ["summary"] * 4 and {r.value for r in found} == {0.0}


def test_dropped_tables_are_gone(spark):
    storage.write_table(spark.range(3), "bronze", "short_lived")
    storage.drop_table(spark, "bronze", "short_lived")
    storage.drop_table(spark, "bronze", "short_lived")
    assert not spark.catalog.tableExists("bronze.short_lived")


def test_ranked_lists_need_no_checkpoint_setting(data_root, tmp_path):
    """With Spark's own defaults, no session names a folder for checkpoints."""
    code = f"""
from pyspark.sql import SparkSession
from accountpulse import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.sparkContext.getCheckpointDir() is None
assert jobs.account_picker(spark, {os.path.join(data_root, "sf0.001")!r}).count() > 0
"""
    settings = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", code], env=settings, check=True, timeout=300)
