"""Attribution of raw text logs hour by hour, where any hour can be run again by itself.

Collectors write plain text files into a tree such as click/dt=20251103/hr=09/002.log. All files of one
date and hour are one set, whatever family of logs they belong to, and only clicks of the same hour
match. An hour's detail lines go to a folder of their own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators import attribution as A
from adtrail.operators import decode as D
from adtrail.streaming.runner import new_run_dir

HOUR = ("dt", "hr")


def read_hours(spark: SparkSession, logs: str, hours: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Lines (dt, hr, line) of the text files below `logs`; of `hours`, pairs of dt and hr, no others' files are read.

    dt and hr are the texts after "dt=" and "hr=" in a file's path. Files without both give no lines.
    """
    path = F.col("_metadata.file_path")
    part = {name: F.regexp_extract(path, f"/{name}=([^/]*)/", 1) for name in HOUR}
    files = spark.read.option("recursiveFileLookup", "true").text(logs)
    files = files.where(path.rlike("/dt=[^/]*/") & path.rlike("/hr=[^/]*/"))
    if hours is not None:
        files = files.where(F.concat_ws("/", *part.values()).isin(["/".join(h) for h in hours]))
    return files.select(*(c.alias(name) for name, c in part.items()), F.col("value").alias("line"))


def attribute_hours(lines: DataFrame) -> DataFrame:
    """Slot attribution within each hour of lines (dt, hr, line); lines that are no valid record are left out.

    Files keep no order, so the texts decide: the smallest line gives the impression, the greatest the click.
    """
    records = D.keyed_records(D.decode(lines.withColumn("ord", F.struct("line"))), keep=(*HOUR, "ord"))
    return A.attribute(records, A.SLOT_KEY, group_extra=HOUR).select(*HOUR, *A.SLOT_KEY, "infoid", "click_a_1", "click_a_2", "detail")


def run_hours(spark: SparkSession, logs: str, out: str, hours: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Attribute the logs of `hours` (by default all) and write each one's detail lines to <out>/dt=<dt>/hr=<hr>.

    The folders of the hours that were run are replaced, others are not touched. An hour without any
    impression writes no folder. Returns the rows.
    """
    stored = new_run_dir(spark, "hours")
    attribute_hours(read_hours(spark, logs, hours)).write.option("compression", "zstd").parquet(stored)
    rows = spark.read.parquet(stored)
    writer = rows.select(*HOUR, "detail").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*HOUR).text(out)
    return rows
