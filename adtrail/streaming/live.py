"""The live attribution job: windows that close in the order in which records are received.

A window closes with the first record received whose own time lies `delay` past the window's end.
That record may be in the middle of a micro-batch, so a window's lines are those received up to then,
and not those of the micro-batches before it: the published rows do not depend on how the input
was cut. Each window is published once. Lines that come later go to a side table, from which
`late_corrections` tells what they would have changed.

Under the job's folder, every micro-batch writes to places of its own, which a repeated one overwrites:

    lines/late=<..>/window=<start>/epoch=<n>   decoded records, by window; late ones apart
    published/epoch=<n>                        rows of the windows that the micro-batch published
    windows/label=<..>                         their detail lines as text
    outbox/e=<n>                               their messages, where no broker is given
    clock/epoch=<n>                            closing times so far
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.operators import attribution as A
from adtrail.operators import decode as D
from adtrail.plans.logs import DECODED_MESSAGE_LINES_SQL
from adtrail.sources import messages as M
from adtrail.sources.streams import is_dir, table_stream
from adtrail.streaming import sinks as K
from adtrail.streaming.runner import new_run_dir, read_parquet_or_none

SECOND = 1_000_000
PUBLISHED = "window_start timestamp, closed_at timestamp, sid string, pos string, slot string, infoid string, click_a_1 string, click_a_2 string, detail string"
CLOCK = "latest long, ends array<long>, closed array<long>, waiting array<long>"
NEVER = 1 << 62


@dataclass
class Clock:
    """What the records received so far say about windows; all times in microseconds.

    Windows that end at ends[k] or before, and after ends[k - 1], closed at closed[k].
    """

    latest: int = -1  # receipt of the last record
    ends: list[int] = field(default_factory=list)
    closed: list[int] = field(default_factory=list)
    waiting: list[int] = field(default_factory=list)  # starts of windows with lines, not published yet

    def closed_at(self, end: int) -> int | None:
        k = bisect_left(self.ends, end)
        return self.closed[k] if k < len(self.ends) else None

    def take(self, closing: dict[int, int], latest: int) -> None:
        """Records that close all windows up to some ends: the first receipt for each such end."""
        known, first, steps = self.ends[-1] if self.ends else -NEVER, NEVER, []
        for end in sorted((e for e in closing if e > known), reverse=True):
            if closing[end] < first:
                first = closing[end]
                steps.append((end, first))
        self.ends += [e for e, _ in reversed(steps)]
        self.closed += [c for _, c in reversed(steps)]
        self.latest = max(self.latest, latest)

    def ready(self, size: int, complete: bool) -> list[int]:
        """Waiting windows that no further record can join: one received in the closing moment still could."""
        last = self.latest + complete
        return [w for w in self.waiting if (self.closed_at(w + size) or 0) < last and self.closed_at(w + size) is not None]


def floored(time: Column, size: int) -> Column:
    return time - F.pmod(time, F.lit(size))


class LiveAttribution:
    """Slot attribution in windows of `size_s` seconds that are published `delay_s` after their end.

    Takes a stream of message records with `received_ts`, in order of receipt.
    """

    def __init__(self, spark: SparkSession, run_dir: str, size_s: int = 100, delay_s: int = 600, topic: str = "adlog.detail", bootstrap_servers: str | None = None):
        self.spark, self.run_dir, self.size, self.delay = spark, run_dir, size_s * SECOND, delay_s * SECOND
        self.to_topic = K.topic_writer(topic, bootstrap_servers, f"{run_dir}/outbox")

    def start(self, msgs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process what is there and end or, with `every` ("10 seconds"), keep running until stopped.

        A later start on the same folder goes on where the last one ended.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = msgs.writeStream.foreachBatch(self._batch).option("checkpointLocation", f"{self.run_dir}/checkpoint")
        return writer.trigger(**trigger).start()

    # ---- one micro-batch ---------------------------------------------------------------
    def _batch(self, msgs: DataFrame, epoch: int) -> None:
        msgs = msgs.persist()
        try:
            clock = self._clock(epoch - 1)
            start = floored(F.unix_micros("timestamp"), self.size)
            closes = floored(F.unix_micros("timestamp") - self.delay, self.size)
            received = F.unix_micros("received_ts")
            # one row for each window that the records' times fall in
            times = msgs.groupBy(start.alias("start"), closes.alias("closes")).agg(F.min(received).alias("first"), F.max(received).alias("last")).collect()
            if times:
                closing: dict[int, int] = {}
                for r in times:
                    closing[r["closes"]] = min(r["first"], closing.get(r["closes"], NEVER))
                clock.take(closing, max(r["last"] for r in times))
                self._keep_lines(msgs, epoch, clock, sorted({r["start"] for r in times}))
                clock.waiting = sorted({*clock.waiting, *(r["start"] for r in times if r["first"] <= (clock.closed_at(r["start"] + self.size) or NEVER))})
            self._publish(clock, epoch, complete=False)
            self._save(clock, epoch)
        finally:
            msgs.unpersist()

    def _keep_lines(self, msgs: DataFrame, epoch: int, clock: Clock, starts: list[int]) -> None:
        closed = self.spark.createDataFrame([(w, clock.closed_at(w + self.size)) for w in starts], "window long, closed long")
        lines = D.decode(M.message_lines(msgs, keep=("received_ts",)))
        records = D.keyed_records(lines, keep=(*M.LINE_ID, "received_ts", "arrival_ts", "ord"))
        records = records.withColumn("window", floored(F.unix_micros("arrival_ts"), self.size)).join(F.broadcast(closed), "window")
        late = F.coalesce(F.unix_micros("received_ts") > F.col("closed"), F.lit(False))
        records = records.withColumn("late", late).withColumn("closed_at", F.timestamp_micros("closed")).drop("closed").withColumn("epoch", F.lit(epoch))
        writer = records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("late", "window", "epoch").parquet(f"{self.run_dir}/lines")

    def _publish(self, clock: Clock, epoch: int, complete: bool) -> None:
        ready = clock.ready(self.size, complete)
        clock.waiting = [w for w in clock.waiting if w not in set(ready)]
        lines = self._lines(ready, late=(False,))
        if lines is None:
            return
        closed = self.spark.createDataFrame([(w, clock.closed_at(w + self.size)) for w in ready], "window long, closed long")
        rows = self._attributed(lines).join(F.broadcast(closed), "window")
        rows = rows.withColumn("closed_at", F.timestamp_micros("closed")).withColumn("window_end", F.timestamp_micros(F.col("window") + self.size))
        K.fanout(K.labelled_by_window(rows), epoch, [
            (None, lambda r, e: r.select(*columns_of(PUBLISHED)).write.mode("overwrite").parquet(f"{self.run_dir}/published/epoch={e}")),
            (None, lambda r, e: K.write_window_folders(r, f"{self.run_dir}/windows")),
            (None, self.to_topic),
        ])

    def _lines(self, windows: list[int], late: tuple[bool, ...]) -> DataFrame | None:
        """Records of some windows, reading no others' files."""
        base = f"{self.run_dir}/lines"
        paths = [p for x in late for w in windows if is_dir(self.spark, p := f"{base}/late={str(x).lower()}/window={w}")]
        return self.spark.read.option("basePath", base).parquet(*paths) if paths else None

    @staticmethod
    def _attributed(lines: DataFrame) -> DataFrame:
        return A.attribute(lines, A.SLOT_KEY, group_extra=["window"]).withColumn("window_start", F.timestamp_micros("window"))

    # ---- what the job knows --------------------------------------------------------------
    def _clock(self, epoch: int | None) -> Clock:
        """The clock after micro-batch `epoch`, or after the last one."""
        saved = read_parquet_or_none(self.spark, f"{self.run_dir}/clock" + ("" if epoch is None else f"/epoch={epoch}"))
        if saved is None:
            return Clock()
        row = (saved.orderBy(F.desc("epoch")) if epoch is None else saved).first()
        return Clock(row["latest"], list(row["ends"]), list(row["closed"]), list(row["waiting"]))

    def _save(self, clock: Clock, epoch: int) -> None:
        row = [(clock.latest, clock.ends, clock.closed, clock.waiting)]
        self.spark.createDataFrame(row, CLOCK).coalesce(1).write.mode("overwrite").parquet(f"{self.run_dir}/clock/epoch={epoch}")

    def finish(self) -> None:
        """Publish windows that the very last record closed: the input is complete, so none follows in the same moment.

        Windows that no record closed stay open.
        """
        clock = self._clock(None)
        self._publish(clock, NEVER, complete=True)

    def published(self) -> DataFrame:
        """All rows published so far."""
        rows = read_parquet_or_none(self.spark, f"{self.run_dir}/published")
        return self.spark.createDataFrame([], PUBLISHED) if rows is None else rows.select(*columns_of(PUBLISHED))

    def late_lines(self) -> DataFrame | None:
        """Records that came after their window had closed."""
        return read_parquet_or_none(self.spark, f"{self.run_dir}/lines/late=true")

    def late_corrections(self) -> DataFrame:
        """Every late line and slot key in it, with the window's row as published and as it should be."""
        late = self.late_lines()
        if late is None:
            return self.spark.createDataFrame([], CORRECTIONS)
        # one row for each window at most, as in the micro-batches
        windows = [r["window"] for r in late.select("window").distinct().collect()]
        seconds = (F.unix_micros("received_ts") - F.unix_micros("closed_at")) / SECOND
        late = late.select(*M.LINE_ID, *A.SLOT_KEY, "window", seconds.alias("late_s")).distinct()
        corrected = self._lines(windows, late=(False, True)).join(late.select("window", *A.SLOT_KEY).distinct(), ["window", *A.SLOT_KEY], "left_semi")
        corrected = self._attributed(corrected).select("window", *A.SLOT_KEY, F.col("detail").alias("corrected"))
        published = self.published().select(F.unix_micros("window_start").alias("window"), *A.SLOT_KEY, F.col("detail").alias("published"))
        rows = late.join(corrected, ["window", *A.SLOT_KEY], "left").join(published, ["window", *A.SLOT_KEY], "left")
        return rows.withColumn("window_start", F.timestamp_micros("window")).select(*columns_of(CORRECTIONS))


CORRECTIONS = "topic string, partition int, offset long, line_index int, sid string, pos string, slot string, window_start timestamp, late_s double, published string, corrected string"


def columns_of(ddl: str) -> list[str]:
    return [c.split()[0] for c in ddl.split(", ")]


def _replayed(spark: SparkSession, data_dir: str, name: str) -> LiveAttribution:
    """The job run over the delayed messages as they were received, up to their end."""
    job = LiveAttribution(spark, new_run_dir(spark, name))
    job.start(table_stream(spark, data_dir, "delayed_messages")).awaitTermination()
    job.finish()
    return job


def live_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the 100-second windows that the live job published, each 600 seconds after its end."""
    return _replayed(spark, data_dir, "live").published()


def late_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that came after their window was published, with its row as published and as it should be."""
    return _replayed(spark, data_dir, "late-corrections").late_corrections()


# ---- reference SQL (DuckDB dialect) ---------------------------------------------------
_WINDOW = "make_timestamp((epoch_us(arrival_ts) // 100000000) * 100000000)"
RECEIVED_SQL = DECODED_MESSAGE_LINES_SQL.replace("feed_messages", "delayed_messages") + f""",
received AS (SELECT l.seq, l.source AS topic, l.partition, l."offset", l.line_index, m.received_ts
  FROM lines l JOIN (SELECT DISTINCT topic, partition, "offset", received_ts FROM delayed_messages) m
    ON m.topic = l.source AND m.partition = l.partition AND m."offset" = l."offset"),
imp_w AS (SELECT i.*, r.* EXCLUDE (seq), {_WINDOW} AS w FROM imps_l i JOIN received r USING (seq)),
clk_w AS (SELECT c.*, r.* EXCLUDE (seq), {_WINDOW} AS w FROM clicks_a c JOIN received r USING (seq)),
closings AS (SELECT w, min(received_ts) AS closed_at FROM (SELECT DISTINCT w FROM (SELECT w FROM imp_w UNION ALL SELECT w FROM clk_w))
  JOIN delayed_messages ON timestamp >= w + INTERVAL 700 SECOND GROUP BY w)
"""


def _windows_sql(name: str, only: str) -> str:
    """CTE `name`: slot attribution in each window of the lines for which `only` holds."""
    return f""",
{name}_i AS (SELECT * FROM imp_w LEFT JOIN closings USING (w) WHERE {only}
  QUALIFY row_number() OVER (PARTITION BY w, sid, pos, slot ORDER BY arrival_ts, seq, ad_index) = 1),
{name}_c AS (SELECT * FROM clk_w LEFT JOIN closings USING (w) WHERE {only}
  QUALIFY row_number() OVER (PARTITION BY w, sid, pos, slot ORDER BY arrival_ts DESC, seq DESC) = 1),
{name} AS (SELECT i.w, i.closed_at, i.sid, i.pos, i.slot, i.infoid, c.p1, c.p2,
    i.imp_line || chr(1) || coalesce(c.p1, '-') || chr(1) || coalesce(c.p2, '-') || chr(1) || '-' || chr(1) || '-' AS detail
  FROM {name}_i i LEFT JOIN {name}_c c USING (w, sid, pos, slot))
"""


LIVE_ATTRIBUTION_SQL = RECEIVED_SQL + _windows_sql("live", "received_ts <= closed_at") + """
SELECT w AS window_start, closed_at, sid, pos, slot, infoid, p1 AS click_a_1, p2 AS click_a_2, detail FROM live
"""

LATE_WINDOW_CORRECTIONS_SQL = RECEIVED_SQL + _windows_sql("live", "received_ts <= closed_at") + _windows_sql("whole", "true") + """,
late AS (SELECT DISTINCT topic, partition, "offset", line_index, sid, pos, slot, w, (epoch_us(received_ts) - epoch_us(closed_at)) / 1e6 AS late_s
  FROM (SELECT topic, partition, "offset", line_index, sid, pos, slot, w, received_ts FROM imp_w
        UNION ALL SELECT topic, partition, "offset", line_index, sid, pos, slot, w, received_ts FROM clk_w)
  JOIN closings USING (w) WHERE received_ts > closed_at)
SELECT topic, partition, "offset", line_index, sid, pos, slot, w AS window_start, late_s, live.detail AS published, whole.detail AS corrected
FROM late LEFT JOIN live USING (w, sid, pos, slot) LEFT JOIN whole USING (w, sid, pos, slot)
"""
