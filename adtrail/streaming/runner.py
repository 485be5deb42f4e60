"""Running Structured Streaming queries to a durable, replay-safe result.

A stream job here is: readStream -> decode -> foreachBatch.  The batch function

1. reduces the micro-batch with `prepare`, such as to the winning records of each pane, and writes it
   to its own epoch folder of a result store (overwrite, so a micro-batch replayed after a
   failure rewrites the same folder and the store stays exactly-once);
2. hands the windows that are due - records have come whose time lies the allowed lateness
   past their end - to an `emit` callback (file folders, a topic).  What was handed on is
   recorded for every epoch, so a replayed or restarted micro-batch emits the same windows again,
   overwriting the same outputs.

The complete result is made from the whole store by `merge`, so it covers every record, however
late it comes and however the input was cut; a published window is not written again.  A bounded
replay calls `finish()` after its last micro-batch to emit the windows still open.

All state lives under the shared checkpoint folder named by the session
(`spark.checkpoint.dir`); each run takes a fresh sub-folder and nothing is deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

EPOCH = "_epoch"
MAX_TS = "_max_ts"
HOUR = "_end_hour"
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
FINAL_EPOCH = 1 << 40  # added to the last epoch number for the outputs of finish()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, from the session.

    A cluster must name it in spark.checkpoint.dir.  Only a local-mode session without
    one gets a fresh folder of its own, as there every folder is local anyway.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="adtrail-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/adtrail/{name}-{uuid.uuid4().hex[:12]}"


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None if nothing was written there yet; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_per_key(df: DataFrame, key: Sequence[str], order: str = EPOCH) -> DataFrame:
    """Keep, for every key, the row of the greatest `order` (the latest update)."""
    others = [c for c in df.columns if c not in key and c != order]
    g = df.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    cols = {c: F.col(c) for c in key} | {c: F.col("_row")[c].alias(c) for c in others}
    return g.select(*[cols[c] for c in df.columns if c != order])


class StreamRun:
    """One stream job writing to a replay-safe result store under `run_dir`.

    `prepare` reduces a micro-batch before it is stored, and `merge` makes the result of stored
    rows.  Without `merge`, `key` names the columns identifying a result row (window start and group
    key) for update-mode output; with key=None every row is kept (append mode).
    `window_end` names the column with a row's end, which lies at most `reach_s` before that of the
    last window it belongs to; `emit(rows, epoch)` receives the rows of windows that are due.
    """

    def __init__(
        self,
        spark: SparkSession,
        run_dir: str,
        key: Sequence[str] | None,
        output_mode: str = "update",
        window_end: str | None = None,
        allowed_lateness_s: int = 600,
        emit: Callable[[DataFrame, int], None] | None = None,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        reach_s: int = 0,
    ):
        self.spark = spark
        self.run_dir = run_dir
        self.key = list(key) if key else None
        self.output_mode = output_mode
        self.window_end = window_end
        self.lateness_us = allowed_lateness_s * 1_000_000
        self.emit, self.prepare, self.merge = emit, prepare, merge
        self.reach_us = reach_s * 1_000_000
        self.store = f"{run_dir}/store"
        self.progress = f"{run_dir}/progress"
        self.checkpoint = f"{run_dir}/checkpoint"

    # ---- result store -------------------------------------------------------------
    def _write_epoch(self, df: DataFrame, epoch: int) -> None:
        """Write the micro-batch's rows as epoch `epoch`; a replay replaces exactly them.

        Windowed results are partitioned by the hour of their window end, so emitting
        the windows that close reads only the hours that close.
        """
        out = df.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        parts = [EPOCH]
        if self.window_end is not None:
            out = out.withColumn(HOUR, F.floor(F.unix_seconds(self.window_end) / 3600).cast("bigint"))
            parts = [HOUR, EPOCH]
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(self.store))

    def _compact(self, df: DataFrame) -> DataFrame:
        df = df.drop(HOUR) if HOUR in df.columns else df
        if self.merge:
            return self.merge(df.drop(EPOCH, MAX_TS))
        df = latest_per_key(df, self.key) if self.key else df.drop(EPOCH)
        return df.drop(MAX_TS) if MAX_TS in df.columns else df

    def result(self, schema_of: DataFrame | None = None) -> DataFrame:
        """The complete result: the latest row per key (or every row in append mode)."""
        df = read_parquet_or_none(self.spark, self.store)
        if df is None:
            if schema_of is None:
                raise RuntimeError("the stream produced no micro-batch")
            return self.spark.createDataFrame([], schema_of.schema).drop(MAX_TS)
        return self._compact(df)

    # ---- closing windows ----------------------------------------------------------
    def _progress_before(self, epoch: int) -> tuple[int | None, int | None]:
        """(greatest event time, last emitted watermark) recorded by epochs before `epoch`."""
        prog = read_parquet_or_none(self.spark, self.progress)
        if prog is None:
            return None, None
        row = prog.filter(F.col("e") < epoch).agg(F.max("m"), F.max("wm")).first()
        return row[0], row[1]

    def _emit_range(self, epoch: int, lo_us: int | None, hi_us: int | None) -> None:
        """Emit the windows whose end lies in (lo_us, hi_us] (open bounds when None)."""
        raw = read_parquet_or_none(self.spark, self.store)
        if raw is None:
            return
        end_us = F.unix_micros(self.window_end)
        if lo_us is not None:
            first = lo_us - self.reach_us
            raw = raw.filter((F.col(HOUR) >= first // 3_600_000_000) & (end_us > F.lit(first)))
        if hi_us is not None:
            raw = raw.filter((F.col(HOUR) <= hi_us // 3_600_000_000) & (end_us <= F.lit(hi_us)))
        due = F.lit(True) if lo_us is None else end_us > F.lit(lo_us)
        due = due if hi_us is None else due & (end_us <= F.lit(hi_us))
        # Not persisted: per-window bounds and counts need a few narrow columns of the store, and a sink
        # may keep few of the rows.  sinks.fanout persists what several sinks get.
        self.emit(self._compact(raw).filter(due), epoch)

    def _batch(self, df: DataFrame, epoch: int) -> None:
        self._write_epoch(self.prepare(df) if self.prepare else df, epoch)
        if self.emit is None or self.window_end is None:
            return
        # Read back from the epoch just written: an action on the micro-batch DataFrame
        # itself would run the stateful plan again.
        written = read_parquet_or_none(self.spark, self.store)
        if written is None:  # no rows so far
            return
        written = written.filter(F.col(EPOCH) == epoch)
        m_batch = written.agg(F.max(F.unix_micros(MAX_TS))).first()[0] if MAX_TS in written.columns else None
        m_prev, wm_prev = self._progress_before(epoch)
        seen = [x for x in (m_batch, m_prev) if x is not None]
        if not seen:
            return
        m = max(seen)
        wm = m - self.lateness_us
        if wm_prev is None or wm > wm_prev:
            self._emit_range(epoch, wm_prev, wm)
        self.spark.createDataFrame([(epoch, m, max(wm, wm_prev or wm))], "e bigint, m bigint, wm bigint").write.mode(
            "overwrite").parquet(f"{self.progress}/e={epoch}")

    # ---- running ------------------------------------------------------------------
    def start(self, stream_df: DataFrame, available_now: bool = True, processing_time: str | None = None):
        w = (
            stream_df.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._batch)
            .option("checkpointLocation", self.checkpoint)
        )
        if not available_now:
            return w.trigger(processingTime=processing_time or "10 seconds").start()
        # A bounded replay needs no extra micro-batch when only the watermark moves: this
        # runner emits closed windows itself and finish() flushes the rest.  The query
        # keeps the setting it started with, so the session's own value is restored.
        conf = self.spark.conf
        prev = conf.get(NO_DATA_BATCHES, None)
        conf.set(NO_DATA_BATCHES, "false")
        try:
            return w.trigger(availableNow=True).start()
        finally:
            if prev is None:
                conf.unset(NO_DATA_BATCHES)
            else:
                conf.set(NO_DATA_BATCHES, prev)

    def run(self, stream_df: DataFrame, finish: bool = True, every: str | None = None) -> "StreamRun":
        """Process everything available now, or with `every` (such as "10 seconds") keep running until stopped.

        finish=True says that the input is complete, so the windows still open are emitted too.
        """
        self.start(stream_df, available_now=every is None, processing_time=every).awaitTermination()
        if finish:
            self.finish()
        return self

    def finish(self) -> None:
        """Emit every window the watermark has not closed: the input is complete.

        What was emitted is recorded, so a later run over more input does not emit it again.
        """
        store = read_parquet_or_none(self.spark, self.store)
        if self.emit is None or self.window_end is None or store is None:
            return
        last_epoch, last_end = store.agg(F.max(EPOCH), F.max(F.unix_micros(self.window_end))).first()
        latest, emitted = self._progress_before(1 << 62)
        last_end = None if last_end is None else last_end + self.reach_us
        if last_epoch is None or (emitted is not None and last_end <= emitted):
            return
        self._emit_range(FINAL_EPOCH + last_epoch, emitted, None)
        self.spark.createDataFrame([(-1, latest, max(last_end, emitted or last_end))], "e bigint, m bigint, wm bigint").write.mode(
            "overwrite").parquet(f"{self.progress}/e=-1")

    def emitted_rows(self) -> DataFrame | None:
        """Rows handed to `emit`, recorded by the emit callbacks under run_dir/emitted_rows."""
        return read_parquet_or_none(self.spark, f"{self.run_dir}/emitted_rows")
