"""A SparkSession configured for the library's jobs.

On a cluster the session comes from the platform; these settings are the ones
the jobs rely on or benefit from: adaptive execution (runtime coalescing of
shuffle partitions, skew-join splitting, broadcast conversion from measured
sizes), UTC session time, and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "accountpulse") -> SparkSession:
    """A local session for development, tests and timing runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
