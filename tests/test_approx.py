"""Approximate aggregates stay within their stated error against exact values."""

import os

from accountpulse import jobs


def test_approx_daily_active_users_close_to_exact(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    exact = {(r[0], r[1]): r[3] for r in jobs.account_usage_daily(spark, d).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_daily_active_users(spark, d).collect()}
    assert set(exact) == set(approx)
    errs = [abs(approx[k] - v) / v if v else float(approx[k] != 0) for k, v in exact.items()]
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.15


def test_quantiles_rank_error(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    from pyspark.sql import functions as F

    from accountpulse.functions import leading_date
    from accountpulse.sources import load_raw

    ev = load_raw(spark, d).product_events
    kept = ev.withColumn("d", leading_date(ev, "event_time")).filter(F.col("d") >= F.lit("2025-05-02").cast("date"))
    values = {}
    for r in kept.filter("feature_name is not null and session_minutes is not null").select("feature_name", "session_minutes").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_session_minutes_quantiles(spark, d).collect():
        xs = sorted(values[r["feature_name"]])
        n = len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k / n - q) for k in ranks) <= 0.01 + 1.0 / n
