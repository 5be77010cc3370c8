"""Binary files through Spark's own writer, on any file system that Spark can reach.

Spark's text source writes the bytes of each row followed by a separator. With a
separator that the format itself asks for, the result is a plain binary file,
and Spark's commit protocol keeps retried and lost tasks from leaving parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def write_records(record: Column, rows: DataFrame, path: str, end: bytes, per_file: int, compression: str = "none") -> None:
    """Write ``record`` of each row followed by the bytes ``end``, at most ``per_file`` records to a file."""
    (
        rows.select(record.cast("string").alias("value"))
        .write.option("lineSep", end.decode("latin-1"))
        .option("encoding", "ISO-8859-1")
        .option("maxRecordsPerFile", per_file)
        .option("compression", compression)
        .text(path)
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``, with its ``path`` and ``content``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
