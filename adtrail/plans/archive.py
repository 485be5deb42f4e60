"""An archive of detail lines with one text folder per window, kept current while late records change old windows.

Each run merges newly received records into the stored winners of their windows and writes only windows whose
lines are new or changed. A run first writes its folders to a place that readers of the archive don't see, then
notes what each is to replace, and only then puts them in place by renaming. So a run that fails before the note
leaves the archive as it was, and one that fails after it is finished by the next. Replaced folders are moved out
of sight to `_replaced`, not deleted: how long to keep old versions is for the owner of the archive to decide.

    label=<window end>_<lines>/        the archive's text folders
    _runs/batch=<n>/                   what each run wrote and replaced
    _replaced/batch=<n>/               folders that the run replaced
    _staged/batch=<n>/                 folders not yet in place
    _winners/, _lines/                 winning records by hour of their window, and detail lines of a run
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.fields import batch_label, floor_time
from adtrail.operators import attribution as A
from adtrail.operators import decode as D
from adtrail.plans.logs import spread, table_path
from adtrail.sources import messages as M
from adtrail.streaming.live import RECEIVED_SQL
from adtrail.streaming.runner import new_run_dir, read_parquet_or_none
from adtrail.streaming.sinks import write_window_folders

WINDOW_KEY = ("window_start", *A.SLOT_KEY)
RUN = "window_start timestamp, folder string, replaces string, n_rows long"


class Folders:
    """Folders below `base`, on any file system that the session can write to."""

    def __init__(self, spark: SparkSession, base: str):
        self.base, self.path = base, spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.path(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        return self.fs.exists(self.path(f"{self.base}/{name}"))

    def move(self, name: str, to: str) -> None:
        target = self.path(f"{self.base}/{to}")
        self.fs.mkdirs(target.getParent())
        if not self.fs.rename(self.path(f"{self.base}/{name}"), target):
            raise OSError(f"can't move {name} to {to} in {self.base}")


class WindowArchive:
    """The archive under `folder`, of slot attribution in windows of `size_s` seconds."""

    def __init__(self, spark: SparkSession, folder: str, size_s: int = 100):
        self.spark, self.folder, self.size_s = spark, folder, size_s
        self.folders = Folders(spark, folder)

    def add(self, batch: int, records: DataFrame) -> None:
        """Merge impressions and clicks, as from decode.keyed_records with `arrival_ts` and `ord`, as run number `batch`.

        Runs are added in the order of their numbers. A run that failed is added again; one that is already
        in the archive is left as it is.
        """
        runs = self.runs()
        earlier = [] if runs is None else [r["batch"] for r in runs.select("batch").distinct().collect()]
        for done in sorted(earlier)[-1:]:
            self._put_in_place(done)  # does nothing unless that run was interrupted
        if self.folders.exists(f"_runs/batch={batch}/_SUCCESS"):
            return
        lines = self._changed_lines(batch, records)
        wrote = lines.groupBy("window_start").agg(F.count("*").alias("n_rows"))
        if runs is None:
            wrote = wrote.withColumn("replaces", F.lit(None).cast("string"))
        else:
            wrote = wrote.join(runs.groupBy("window_start").agg(F.max_by("folder", "batch").alias("replaces")), "window_start", "left")
        end = F.timestamp_micros(F.unix_micros("window_start") + self.size_s * 1_000_000)
        wrote = wrote.withColumn("folder", batch_label(end, F.col("n_rows"))).select("window_start", "folder", "replaces", "n_rows")
        write_window_folders(lines.join(wrote, "window_start"), f"{self.folder}/_staged/batch={batch}", label="folder")
        wrote.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/_runs/batch={batch}")
        self._put_in_place(batch)

    def _changed_lines(self, batch: int, records: DataFrame) -> DataFrame:
        """(window_start, detail) of all windows with a new or changed line; reads only stored hours that the records fall in."""
        winners = f"{self.folder}/_winners"
        new = A.winners(records.withColumn("window_start", floor_time("arrival_ts", self.size_s)), WINDOW_KEY)
        new = new.withColumn("hour", F.unix_seconds(floor_time("window_start", 3600))).withColumn("batch", F.lit(batch).cast("long"))
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(winners)
        stored = self.spark.read.schema(new.schema).parquet(winners).where(F.col("batch") <= batch)
        own = stored.where(F.col("batch") == batch)
        hours = [r["hour"] for r in own.select("hour").distinct().collect()]
        stored = stored.where(F.col("hour").isin(hours)).join(own.select("window_start").distinct(), "window_start", "left_semi")
        # Each record counts for the lines after this run, and an earlier one for those before it too.
        sides = F.when(F.col("batch") < batch, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
        rows = A.attribute(stored.withColumn("before", F.explode(sides)), WINDOW_KEY, group_extra=["before"])
        lines = rows.groupBy(*WINDOW_KEY).agg(F.max(F.when(F.col("before"), F.col("detail"))).alias("old"), F.max(F.when(~F.col("before"), F.col("detail"))).alias("detail"))
        lines.select("window_start", "detail", (~F.col("detail").eqNullSafe(F.col("old"))).alias("changed")).write.mode("overwrite").parquet(f"{self.folder}/_lines/batch={batch}")
        lines = self.spark.read.schema("window_start timestamp, detail string, changed boolean").parquet(f"{self.folder}/_lines/batch={batch}")
        return lines.join(lines.where("changed").select("window_start").distinct(), "window_start", "left_semi").select("window_start", "detail")

    def _put_in_place(self, batch: int) -> None:
        """Move a run's folders into the archive, each after the one that it replaces was moved out; may be repeated."""
        for r in self.spark.read.schema(RUN).parquet(f"{self.folder}/_runs/batch={batch}").collect():  # one row per window
            new, staged = f"label={r['folder']}", f"_staged/batch={batch}/label={r['folder']}"
            if not self.folders.exists(staged):
                continue
            old = f"label={r['replaces']}"
            if r["replaces"] and self.folders.exists(old):
                self.folders.move(old, f"_replaced/batch={batch}/{old}")
            self.folders.move(staged, new)

    def runs(self) -> DataFrame | None:
        """What each run wrote: batch, window_start, folder, the folder that it replaces, and n_rows; None before the first."""
        return read_parquet_or_none(self.spark, f"{self.folder}/_runs")


def archive_hours(archive: WindowArchive, msgs: DataFrame) -> None:
    """Add message records hour by hour of their receipt."""
    hours = [r["hour"] for r in msgs.select(F.unix_seconds(floor_time("received_ts", 3600)).alias("hour")).distinct().orderBy("hour").collect()]
    for hour in hours:
        start, end = (F.timestamp_seconds(F.lit(s)) for s in (hour, hour + 3600))
        lines = M.message_lines(spread(msgs.where((F.col("received_ts") >= start) & (F.col("received_ts") < end))))
        archive.add(hour, D.keyed_records(D.decode(lines), keep=("arrival_ts", "ord")))


def window_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the received messages hour by hour; returns the folders that each hour's run wrote and replaced."""
    archive = WindowArchive(spark, new_run_dir(spark, "archive"))
    archive_hours(archive, M.read_messages(spark, table_path(data_dir, "delayed_messages")))
    return archive.runs().select(F.timestamp_seconds("batch").alias("run_hour"), "window_start", "folder", "replaces", "n_rows")


# Reference SQL (DuckDB dialect): each window's lines after each hour, compared with the hour before.
WINDOW_ARCHIVE_SQL = RECEIVED_SQL + """,
hours AS (SELECT DISTINCT date_trunc('hour', received_ts) AS h FROM delayed_messages),
i AS (SELECT h, imp_w.* FROM hours JOIN imp_w ON received_ts < h + INTERVAL 1 HOUR
      QUALIFY row_number() OVER (PARTITION BY h, w, sid, pos, slot ORDER BY arrival_ts, seq, ad_index) = 1),
c AS (SELECT h, clk_w.* FROM hours JOIN clk_w ON received_ts < h + INTERVAL 1 HOUR
      QUALIFY row_number() OVER (PARTITION BY h, w, sid, pos, slot ORDER BY arrival_ts DESC, seq DESC) = 1),
whole AS (SELECT h, w, count(*) AS n_rows, list_sort(list(imp_line || chr(1) || coalesce(p1, '-') || chr(1) || coalesce(p2, '-'))) AS lines
          FROM i LEFT JOIN c USING (h, w, sid, pos, slot) GROUP BY h, w),
named AS (SELECT *, strftime(w + INTERVAL 100 SECOND, '%Y_%m_%d_%H_%M_%S') || '_' || n_rows AS folder FROM whole),
b AS (SELECT *, lag(lines) OVER o AS old, lag(folder) OVER o AS replaces FROM named WINDOW o AS (PARTITION BY w ORDER BY h))
SELECT h AS run_hour, w AS window_start, folder, replaces, n_rows FROM b WHERE old IS DISTINCT FROM lines
"""
