"""Log files: one raw line per row, with the file it came from and its arrival time.

Input tables have columns seq bigint, arrival_ts timestamp, source string, line string.
Rows equal in seq are copies of one record (a replayed chunk).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_COLUMNS = ("seq", "arrival_ts", "source", "line")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a log-line table (Parquet)."""
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def scan_text_logs(lines: DataFrame, sources: Iterable[str] | None = None) -> DataFrame:
    """Lines of the chosen files (all when `sources` is None), each record once.

    The file filter is a plain IN predicate on `source`, so it reaches the Parquet scan
    (and prunes partitions when the table is laid out by source).
    """
    df = lines
    if sources is not None:
        df = df.filter(F.col("source").isin(list(sources)))
    return df.dropDuplicates(["seq"]).select("seq", "source", "arrival_ts", "line")


def read_text_logs(spark: SparkSession, paths: list[str], arrival_ts_from_file: bool = True) -> DataFrame:
    """Read raw text log files as lines with their file and modification time.

    `paths` is a list: Spark takes several paths at once, while one comma-joined string
    would name a single file.  The file's modification time stands in for arrival time.
    """
    df = spark.read.format("text").load(paths)
    df = df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
    )
    return df.withColumn("seq", F.monotonically_increasing_id()).select(*LOG_COLUMNS)


def with_log_order(lines: DataFrame) -> DataFrame:
    """Add `ord`, the order of a line among log lines: (arrival_ts, seq)."""
    return lines.withColumn("ord", F.struct(F.col("arrival_ts"), F.col("seq")))
