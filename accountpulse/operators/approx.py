"""Approximate aggregates for very large event volumes.

HyperLogLog++ distinct counts and Greenwald-Khanna quantile sketches are
mergeable partial aggregates: each task sketches its own rows and only the
fixed-size sketches are shuffled, so memory per group stays bounded no matter
how many events a hot account or a popular feature holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.functions import leading_date, text_at_or_after, window_start


def _windowed(events: DataFrame, as_of: str | dt.date, days: int, cols: list[str]) -> DataFrame:
    first = window_start(as_of, days)
    ev = events.select("event_time", *cols)
    return (
        ev.filter(text_at_or_after(ev, "event_time", first))
        .withColumn("event_date", leading_date(ev, "event_time"))
        .filter(F.col("event_date") >= F.lit(dt.date.fromisoformat(first)))
    )


def approx_daily_active_users(events: DataFrame, as_of: str | dt.date, days: int = 90, bits: int = 12) -> DataFrame:
    """Estimated distinct users per account and day over the trailing window.

    The sketch has ``2**bits`` buckets: with 12, 95% of estimates fall within about 3%. Small daily counts
    are exact, since the sketch then still lists the distinct hashes.
    """
    kept = _windowed(events, as_of, days, ["account_id", "user_id"])
    return kept.groupBy("account_id", "event_date").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)), F.lit(0)).cast(T.LongType()).alias("approx_active_users")
    )


def approx_session_minutes_quantiles(
    events: DataFrame, as_of: str | dt.date, days: int = 30, accuracy: int = 10000
) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of session minutes per feature (rank error ``1/accuracy``)."""
    kept = _windowed(events, as_of, days, ["feature_name", "session_minutes"]).filter(
        F.col("feature_name").isNotNull() & F.col("session_minutes").isNotNull()
    )
    q = F.percentile_approx("session_minutes", [0.5, 0.9, 0.99], accuracy)
    return kept.groupBy("feature_name").agg(q.alias("_q")).select(
        "feature_name",
        F.col("_q")[0].cast(T.LongType()).alias("p50"),
        F.col("_q")[1].cast(T.LongType()).alias("p90"),
        F.col("_q")[2].cast(T.LongType()).alias("p99"),
    )
