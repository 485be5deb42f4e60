"""Stream jobs: attribution in tumbling and sliding windows, slices, reports and sinks.

Every job reads a file or Kafka stream, decodes it as the batch jobs do, and keeps what it needs in
a store through streaming.runner.StreamRun.  Windowed attribution stores the winning records of each
micro-batch, pane and key, and copies them into windows only when it makes its result, which
covers every record however late it comes.  The query functions (spark, data_dir) replay a table
as a stream until it is drained and return the job's complete result as a DataFrame.

Windows are epoch-aligned [start, start + size) on the record time (message timestamp
or log arrival time).  `allowed_lateness_s` decides when a window is due and goes to the file
and topic sinks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.functions import tokens as T
from adtrail.functions.fields import field, floor_time, head_cutoff, time_value
from adtrail.operators import attribution as A
from adtrail.operators import decode as D
from adtrail.plans.logs import DECODED_LOG_LINES_SQL as _LOG
from adtrail.plans.logs import DECODED_MESSAGE_LINES_SQL as _MSG
from adtrail.plans.tokens import TOKENS_SQL as _TOK
from adtrail.plans.tokens import tag_tokens_of
from adtrail.sources import logs as S
from adtrail.sources import messages as M
from adtrail.sources.streams import table_stream
from adtrail.streaming import sinks as K
from adtrail.streaming.runner import MAX_TS, StreamRun, new_run_dir

DEFAULT_LATENESS_S = 600

DETAIL_TOPIC = "adlog.detail"


# ---- inputs ---------------------------------------------------------------------------
def _replay(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    """A stored table read as a stream, its records spread over the cores.

    A table file arrives as a few splits, which would leave decoding to a few tasks; a
    Kafka source gets the same spread from its minPartitions option instead.
    """
    stream = table_stream(spark, data_dir, table, max_files_per_trigger)
    return stream.repartition(spark.sparkContext.defaultParallelism)


def message_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _replay(spark, data_dir, "feed_messages", max_files_per_trigger)


def log_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _replay(spark, data_dir, "log_lines", max_files_per_trigger)


def token_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _replay(spark, data_dir, "token_lines", max_files_per_trigger)


def message_records(msgs: DataFrame, feeds=(L.KIND_CLICK_A,)) -> DataFrame:
    """Impressions and clicks of a message stream; each line takes its record's timestamp."""
    return D.keyed_records(D.decode(M.message_lines(msgs)), keep=("arrival_ts", "ord"), feeds=feeds)


def log_records(lines: DataFrame, feeds=(L.KIND_CLICK_A,)) -> DataFrame:
    """Impressions and clicks of a log-line stream, ordered by (arrival_ts, seq)."""
    return D.keyed_records(D.decode(S.with_log_order(lines)), keep=("arrival_ts", "ord"), feeds=feeds)


def attribution_run(
    spark: SparkSession, run_dir: str, key: Sequence[str], columns: Sequence[str], size_s: int, slide_s: int | None = None,
    feeds: Sequence[str] = (L.KIND_CLICK_A,), once: bool = False, lateness_s: int = DEFAULT_LATENESS_S,
    emit: Callable[[DataFrame, int], None] | None = None,
) -> StreamRun:
    """A run over keyed records whose result is their attribution inside each window, in `columns`.

    One row per (window, key) with an impression in it. Windows of `size_s` seconds start every
    `slide_s`, by default one after another. With `once`, an impression counts only in the window
    that begins with its own pane.
    """
    pane_s = slide_s or size_s

    def prepare(records: DataFrame) -> DataFrame:
        panes = records.withColumn("pane", floor_time("arrival_ts", pane_s))
        if "detail" not in columns:  # its text is most of a record
            panes = panes.withColumn("imp_line", F.lit(None).cast("string"))
        kept = A.winners(panes, ["pane", *key], {MAX_TS: F.max("arrival_ts")})
        return kept.withColumn("window_end", _later("pane", pane_s))

    def merge(kept: DataFrame) -> DataFrame:
        rows = A.attribute_in_windows(kept, key, size_s, pane_s, feeds, once)
        return rows.withColumn("window_end", _later("window_start", size_s)).select(*columns)

    return StreamRun(spark, run_dir, key=None, output_mode="append", window_end="window_end", allowed_lateness_s=lateness_s,
                     emit=emit, prepare=prepare, merge=merge, reach_s=size_s - pane_s)


def _later(ts: str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + seconds * 1_000_000)


def _timed_slice(rows: DataFrame, window: str = "window_start", divisor: int = 10) -> DataFrame:
    """Add t, lo, hi, cutoff and in_head per window for rows whose stime is a time.

    lo and hi are a per-window aggregate (one row per window) sent to the rows, which stay where they are.
    """
    timed = rows.withColumn("t", time_value("stime")).filter(F.col("t").isNotNull())
    bounds = timed.groupBy(window).agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    bounds = bounds.withColumn("cutoff", head_cutoff("lo", "hi", divisor))
    out = timed.join(F.broadcast(bounds), window)
    return out.withColumn("in_head", (F.col("t") >= F.col("lo")) & (F.col("t") <= F.col("cutoff")))


def _record_emitted(run_dir: str, rows: DataFrame, epoch: int) -> None:
    rows.write.mode("overwrite").parquet(f"{run_dir}/emitted_rows/e={epoch}")


# ---- tumbling attribution with file and topic sinks ---------------------------------------
TUMBLING_COLUMNS = (
    "window_start", "window_end", "sid", "pos", "slot", "infoid", "stime", "click_a_1", "click_a_2", "detail",
)


def run_tumbling_attribution(
    spark: SparkSession,
    msgs: DataFrame,
    run_dir: str,
    size_s: int = 100,
    topic: str = DETAIL_TOPIC,
    bootstrap_servers: str | None = None,
    lateness_s: int = DEFAULT_LATENESS_S,
    finish: bool = False,
    every: str | None = None,
) -> StreamRun:
    """The tumbling job: every final window's detail lines go to a folder named by the
    window end and row count, and to `topic` as messages without key.

    Windows that still fill are published only with finish=True, for an input that is complete.
    With `every` the job keeps running, with a micro-batch at that interval."""
    folders = f"{run_dir}/windows"
    to_topic = K.topic_writer(topic, bootstrap_servers, f"{run_dir}/outbox")

    def emit(rows: DataFrame, epoch: int) -> None:
        labelled = K.labelled_by_window(rows, "window_end")
        K.fanout(labelled, epoch, [
            (None, lambda r, e: K.write_window_folders(r, folders)),
            (None, to_topic),
            (None, lambda r, e: _record_emitted(run_dir, r.drop("label"), e)),
        ])

    run = attribution_run(spark, run_dir, A.SLOT_KEY, TUMBLING_COLUMNS, size_s, lateness_s=lateness_s, emit=emit)
    return run.run(message_records(msgs), finish=finish, every=every)


def _tumbling_run(spark: SparkSession, data_dir: str) -> StreamRun:
    return run_tumbling_attribution(spark, message_stream(spark, data_dir), new_run_dir(spark, "tumbling"), finish=True)


def tumbling_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job over the three topics: slot attribution inside 100-second tumbling windows,
    each final window written to its own folder and published to a topic."""
    return _tumbling_run(spark, data_dir).result().select(*TUMBLING_COLUMNS)


def sink_text_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (folder, line) pairs the tumbling job wrote: one folder per non-empty window."""
    run = _tumbling_run(spark, data_dir)
    return K.read_window_folders(spark, f"{run.run_dir}/windows")


def batch_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folder label of each window of the tumbling job: window end (UTC) and row count."""
    run = attribution_run(spark, new_run_dir(spark, "labels"), A.SLOT_KEY, ["window_end"], 100)
    rows = run.run(message_records(message_stream(spark, data_dir))).result()
    g = rows.groupBy("window_end").agg(F.count("*").alias("n_rows"))
    return g.withColumn("label", K.batch_label(F.col("window_end"), F.col("n_rows")))


def sink_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages the tumbling job published: topic, NULL key, detail line as UTF-8."""
    run = _tumbling_run(spark, data_dir)
    return spark.read.parquet(f"{run.run_dir}/outbox").select("topic", "key", "value")


def sink_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One computed batch sent to two sinks with their own filters, computed once: the
    files get rows whose stime is a time, the topic gets clicked rows."""
    run_dir = new_run_dir(spark, "fanout")
    timed = time_value("stime").isNotNull()
    clicked = F.col("click_a_1").isNotNull()

    def emit(rows: DataFrame, epoch: int) -> None:
        K.fanout(rows, epoch, [
            (timed, lambda r, e: r.select(F.col("window_end").cast("string").alias("target"),
                                          F.col("detail").alias("line")).write.mode("overwrite").parquet(f"{run_dir}/sent/sink=files/e={e}")),
            (clicked, lambda r, e: r.select(F.lit(DETAIL_TOPIC).alias("target"),
                                            F.col("detail").alias("line")).write.mode("overwrite").parquet(f"{run_dir}/sent/sink=topic/e={e}")),
        ])

    run = attribution_run(spark, run_dir, A.SLOT_KEY, TUMBLING_COLUMNS, 100, emit=emit)
    run.run(message_records(message_stream(spark, data_dir)))
    return spark.read.parquet(f"{run_dir}/sent").select("sink", "target", "line")


def stream_checkpoint_resume(spark: SparkSession, data_dir: str, n_slices: int = 6) -> DataFrame:
    """The tumbling job stopped and restarted from its checkpoint: the union of the rows
    emitted by all runs.

    The message table is staged as `n_slices` slices in time order, each of as many files as it
    needs. A run takes all files of its slice in one micro-batch, as a window may be published before
    the next one, and stops; the next run resumes from the checkpoint. Only the last run knows the
    input is complete.
    """
    from adtrail.streaming.replay import stage_in_time_order

    run_dir = new_run_dir(spark, "resume")
    staged = f"{run_dir}/input"
    msgs = M.read_messages(spark, f"{data_dir.rstrip('/')}/feed_messages.parquet")
    stage = stage_in_time_order(msgs, "timestamp", n_slices)
    for j in range(n_slices):
        stage(j, staged)
        stream = spark.readStream.schema(msgs.schema).parquet(staged)
        run_tumbling_attribution(spark, stream, run_dir, finish=j == n_slices - 1)
    return spark.read.parquet(f"{run_dir}/emitted_rows").select(*TUMBLING_COLUMNS)


# ---- slices of windows ----------------------------------------------------------------
def run_tumbling_slice(spark: SparkSession, msgs: DataFrame, run_dir: str, size_s: int = 360,
                       topic: str = DETAIL_TOPIC, bootstrap_servers: str | None = None,
                       lateness_s: int = DEFAULT_LATENESS_S, finish: bool = False, every: str | None = None) -> StreamRun:
    """360-second tumbling slot attribution: every timed row goes to the window's folder as
    '(t,detail)', only the rows in the earliest tenth of the stime span to the topic."""
    to_topic = K.topic_writer(topic, bootstrap_servers, f"{run_dir}/outbox")

    def emit(rows: DataFrame, epoch: int) -> None:
        sliced = _timed_slice(rows)
        sliced = sliced.withColumn("label", K.batch_label(F.col("window_end"), F.col("lo"), F.col("hi"), F.col("cutoff")))
        sliced = sliced.withColumn("text", K.keyed_text(F.col("t"), F.col("detail")))
        K.fanout(sliced, epoch, [
            (None, lambda r, e: K.write_window_folders(r, f"{run_dir}/windows", text="text")),
            (F.col("in_head"), to_topic),
        ])

    run = attribution_run(spark, run_dir, A.SLOT_KEY, TUMBLING_COLUMNS, size_s, lateness_s=lateness_s, emit=emit)
    return run.run(message_records(msgs), finish=finish, every=every)


def tumbling_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """360-second tumbling slot attribution with each window's earliest-tenth slice marked."""
    run = run_tumbling_slice(spark, message_stream(spark, data_dir), new_run_dir(spark, "tumbling-slice"), finish=True)
    return _timed_slice(run.result()).select("window_start", *A.SLOT_KEY, "t", "in_head", "detail")


def sink_keyed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The '(t,detail)' lines the tumbling slice job wrote, with their folder."""
    run = run_tumbling_slice(spark, message_stream(spark, data_dir), new_run_dir(spark, "keyed-text"), finish=True)
    return K.read_window_folders(spark, f"{run.run_dir}/windows").select("folder", F.col("line").alias("text"))


TWO_FEEDS = (L.KIND_CLICK_A, L.KIND_CLICK_B)
SLIDING_COLUMNS = ("window_start", "window_end", *A.ITEM_KEY, "pos", "slot", "stime", "click_a_1", "click_a_2", "click_b_1", "click_b_2", "detail")


def sliding_two_feed_run(spark: SparkSession, run_dir: str, **how) -> StreamRun:
    return attribution_run(spark, run_dir, A.ITEM_KEY, SLIDING_COLUMNS, 360, 60, TWO_FEEDS, **how)


def run_sliding_slice(spark: SparkSession, msgs: DataFrame, run_dir: str, topic: str = DETAIL_TOPIC,
                      bootstrap_servers: str | None = None, lateness_s: int = DEFAULT_LATENESS_S,
                      finish: bool = False, every: str | None = None) -> StreamRun:
    """360-second windows every 60 s, item key, both feeds; each window's earliest-tenth
    slice goes to a folder named by end, bounds, row count and clicked count, and to the topic."""
    to_topic = K.topic_writer(topic, bootstrap_servers, f"{run_dir}/outbox")

    def emit(rows: DataFrame, epoch: int) -> None:
        head = _timed_slice(rows).filter("in_head").withColumn("clicked", _clicked())
        counts = head.groupBy("window_end").agg(F.count("*").alias("_n"), F.count_if("clicked").alias("_c"))
        head = head.join(F.broadcast(counts), "window_end")
        head = head.withColumn("label", K.batch_label(F.col("window_end"), F.col("lo"), F.col("hi"), F.col("cutoff"),
                                                       F.col("_n"), F.col("_c")))
        head = head.withColumn("text", K.keyed_text(F.col("t"), F.col("detail")))
        K.fanout(head, epoch, [
            (None, lambda r, e: K.write_window_folders(r, f"{run_dir}/windows", text="text")),
            (None, to_topic),
        ])

    run = sliding_two_feed_run(spark, run_dir, lateness_s=lateness_s, emit=emit)
    return run.run(message_records(msgs, TWO_FEEDS), finish=finish, every=every)


def _clicked() -> Column:
    return F.col("click_a_1").isNotNull() | F.col("click_b_1").isNotNull()


def sliding_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """360/60-second item attribution with both feeds, each window cut to its earliest tenth."""
    run = run_sliding_slice(spark, message_stream(spark, data_dir), new_run_dir(spark, "sliding-slice"), finish=True)
    head = _timed_slice(run.result()).filter("in_head")
    return head.select("window_start", *A.ITEM_KEY, "t", _clicked().alias("clicked"), "detail")


def stream_head_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding window: rows, time bounds, cutoff and the size of the earliest-tenth slice."""
    columns = ["window_start", "stime", "click_a_1", "click_b_1"]
    run = attribution_run(spark, new_run_dir(spark, "head-slice"), A.ITEM_KEY, columns, 360, 60, TWO_FEEDS)
    rows = run.run(message_records(message_stream(spark, data_dir), TWO_FEEDS)).result()
    rows = rows.select("window_start", time_value("stime").alias("t"), _clicked().alias("clicked"))
    windows = rows.groupBy("window_start").agg(F.count("*").alias("n_rows"), F.min("t").alias("lo"), F.max("t").alias("hi"))
    windows = windows.withColumn("cutoff", head_cutoff("lo", "hi", 10))
    in_head = F.col("t") <= F.col("cutoff")
    sizes = rows.join(F.broadcast(windows), "window_start").groupBy(*windows.columns).agg(
        F.count_if(in_head).alias("slice_rows"), F.count_if(in_head & F.col("clicked")).alias("slice_clicked"))
    known = F.col("lo").isNotNull()
    return sizes.select(*windows.columns, *(F.when(known, F.col(c)).alias(c) for c in ("slice_rows", "slice_clicked")))


def stream_attribute_once(spark: SparkSession, data_dir: str, pane_s: int = 60, horizon_s: int = 360) -> DataFrame:
    """Each pane's impressions emitted once, after their clicks had `horizon_s` seconds to arrive.

    A window [p, p + horizon) sliding by the pane takes impressions only from its first pane
    [p, p + pane); clicks come from the whole window.
    """
    run_dir = new_run_dir(spark, "attribute-once")
    to_topic = K.topic_writer(DETAIL_TOPIC, None, f"{run_dir}/outbox")

    def emit(rows: DataFrame, epoch: int) -> None:
        labelled = K.labelled_by_window(rows, "window_end")
        K.fanout(labelled, epoch, [
            (None, lambda r, e: K.write_window_folders(r, f"{run_dir}/windows")),
            (None, to_topic),
        ])

    run = attribution_run(spark, run_dir, A.ITEM_KEY, SLIDING_COLUMNS, horizon_s, pane_s, TWO_FEEDS, once=True, emit=emit)
    rows = run.run(message_records(message_stream(spark, data_dir), TWO_FEEDS)).result()
    return rows.drop("window_end", "stime").withColumnRenamed("window_start", "pane_start")


# ---- attribution over log files read as a stream -----------------------------------------
def stream_tumbling_attribution(spark: SparkSession, data_dir: str, size_s: int = 100) -> DataFrame:
    """Slot attribution inside each 100-second tumbling window of log lines read as a file stream."""
    columns = ["window_start", *A.SLOT_KEY, "infoid", "click_a_1", "click_a_2", "detail"]
    run = attribution_run(spark, new_run_dir(spark, "log-tumbling"), A.SLOT_KEY, columns, size_s)
    return run.run(log_records(log_stream(spark, data_dir))).result()


def stream_sliding_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item attribution over the last 360 seconds every 60 seconds, on log lines read as a stream."""
    columns = ["window_start", *A.ITEM_KEY, "pos", "slot", "click_a_1", "click_a_2", "detail"]
    run = attribution_run(spark, new_run_dir(spark, "log-sliding"), A.ITEM_KEY, columns, 360, 60)
    return run.run(log_records(log_stream(spark, data_dir))).result()


def collected(spark: SparkSession, rows: DataFrame, name: str, record_id: Sequence[str]) -> DataFrame:
    """All rows of a stream, appended to its store as they come, without copies of a record.

    Copies are removed when the store is read, so no row is dropped for being late, and the
    result does not depend on how the input was cut into files and micro-batches.
    """
    run = StreamRun(spark, new_run_dir(spark, name), key=None, output_mode="append").run(rows)
    return run.result().dropDuplicates(list(record_id))


def source_line_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Log lines read as an unbounded stream of files, a bounded number per trigger:
    records per 60-second pane of arrival and kind."""
    recs = D.classify(log_stream(spark, data_dir, max_files_per_trigger)).select("seq", "arrival_ts", "kind")
    recs = collected(spark, recs, "line-stream", ["seq"])
    g = recs.groupBy(F.window("arrival_ts", "60 seconds").alias("w"), "kind").agg(F.count("*").alias("n"))
    return g.select(F.col("w.start").alias("pane_start"), "kind", "n")


# ---- message stream views -----------------------------------------------------------------
def source_kafka_topics(spark: SparkSession, data_dir: str, topics: Sequence[str] = ("adlog.search", "adlog.click")) -> DataFrame:
    """Records of the chosen topics, from the earliest offset, value as text and key dropped."""
    msgs = message_stream(spark, data_dir).filter(F.col("topic").isin(list(topics)))
    return M.topic_texts(collected(spark, msgs, "topics", M.RECORD_ID), topics)


def click_only_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click A lines of the mixed topics, keyed by (sid, pos, slot), in 360-second windows."""
    dec = D.classify(M.message_lines(message_stream(spark, data_dir))).filter(F.col("kind") == L.KIND_CLICK_A)
    out = dec.select(
        floor_time("timestamp", 360).alias("window_start"), *M.LINE_ID,
        field("fields", L.CLICK_A_SID).alias("sid"), field("fields", L.CLICK_A_POS).alias("pos"),
        field("fields", L.CLICK_A_SLOT).alias("slot"), "line",
    )
    return collected(spark, out, "click-only", M.LINE_ID)


def stream_clicks_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and item: click A lines on the message stream and the distinct sids they name."""
    lines = D.classify(M.message_lines(message_stream(spark, data_dir)))
    clicks = D.click_a_records(lines, keep=(*M.LINE_ID, "timestamp")).select(*M.LINE_ID, "timestamp", "infoid", "sid")
    clicks = collected(spark, clicks, "clicks-per-window", M.LINE_ID)
    return clicks.groupBy(floor_time("timestamp", 60).alias("window_start"), "infoid").agg(
        F.count("*").alias("n_clicks"), F.count_distinct("sid").alias("n_sids"))


def stream_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the message stream that cannot be decoded, diverted with their reason;
    the stream keeps running on bad lines."""
    rej = D.rejected(D.decode(M.message_lines(message_stream(spark, data_dir))))
    return collected(spark, rej.select(*M.LINE_ID, "timestamp", "reason", "line"), "quarantine", M.LINE_ID)


def stream_advertiser_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-minute window: impressions and clicked impressions per advertiser, from
    the slot attribution inside the window."""
    run = attribution_run(spark, new_run_dir(spark, "advertiser-ctr"), A.SLOT_KEY, ["window_start", "aduserid", "click_a_1"], 300)
    rows = run.run(message_records(message_stream(spark, data_dir))).result()
    return rows.groupBy("window_start", "aduserid").agg(
        F.count("*").alias("n_imp"), F.count("click_a_1").alias("n_clicked")
    )


# ---- per-partition and per-key state --------------------------------------------------------
OFFSET_BLOCK = 100_000


def late_records(msgs: DataFrame, behind_s: int = 60) -> DataFrame:
    """Per topic partition: records, records more than `behind_s` behind an earlier offset, and
    the greatest such lag.

    The latest time before a record is the later of two: that of all earlier blocks of offsets,
    and that of the earlier offsets in its own block.  No task orders a whole partition.
    """
    part = ["topic", "partition"]
    rows = msgs.select(*part, "offset", F.unix_micros("timestamp").alias("ts"), F.floor(F.col("offset") / OFFSET_BLOCK).alias("block"))
    blocks = rows.groupBy(*part, "block").agg(F.max("ts").alias("latest"))
    before = blocks.select(*part, "block", F.max("latest").over(Window.partitionBy(*part).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    within = F.max("ts").over(Window.partitionBy(*part, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1))
    gaps = rows.withColumn("within", within).join(before, [*part, "block"])
    gaps = gaps.select(*part, ((F.greatest("within", "before") - F.col("ts")) / 1e6).alias("gap"))
    late = F.col("gap") > behind_s
    return gaps.groupBy(*part).agg(
        F.count("*").alias("n_records"), F.count_if(late).alias("n_late"),
        F.coalesce(F.max(F.when(late, F.col("gap"))), F.lit(0.0)).alias("max_behind_s"),
    )


def stream_late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the message stream that arrive more than a minute behind their partition,
    to size the stream's delay allowance."""
    msgs = message_stream(spark, data_dir).select(*M.RECORD_ID, "timestamp")
    return late_records(collected(spark, msgs, "late-records", M.RECORD_ID))


def stream_dedup_clicks(spark: SparkSession, data_dir: str, horizon_s: int = 600) -> DataFrame:
    """Click A lines of the message stream, without those whose key (sid, pos, slot) had another
    click at most ten minutes before."""
    place = ["topic", "partition", "offset", "line_index"]
    lines = D.classify(M.message_lines(message_stream(spark, data_dir)))
    clicks = D.click_a_records(lines, keep=(*place, "timestamp", "line")).select(*place, "timestamp", *A.SLOT_KEY, "line")
    clicks = collected(spark, clicks, "dedup-clicks", place)
    before = F.lag("timestamp").over(Window.partitionBy(*A.SLOT_KEY).orderBy("timestamp", *place))
    gap = F.unix_micros("timestamp") - F.unix_micros("before")
    return clicks.withColumn("before", before).filter(F.col("before").isNull() | (gap > horizon_s * 1_000_000)).drop("before")


# ---- token demo streams ------------------------------------------------------------------
TOKEN_LATENESS_S = 120


def tokens_of_stream(lines: DataFrame, lateness_s: int = TOKEN_LATENESS_S) -> DataFrame:
    return tag_tokens_of(lines.withWatermark("arrival_ts", f"{lateness_s} seconds").dropDuplicatesWithinWatermark(["seq"]))


def _collected_tokens(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All tokens of the stream with the 1-second pane they came in."""
    tokens = collected(spark, tag_tokens_of(token_stream(spark, data_dir)), name, ["seq", "token_index"])
    return tokens.withColumn("pane", floor_time("arrival_ts", 1))


def _in_windows(panes: DataFrame) -> DataFrame:
    """Rows of 1-second panes, copied into the 12-second windows that hold them."""
    rows = panes.select("*", F.window("pane", "12 seconds", "1 second").alias("w"))
    return rows.withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end")).drop("w")


def token_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token values of each key joined with '??' over 12-second windows sliding by 1 second."""
    placed = F.collect_list(F.struct("arrival_ts", "seq", "token_index", "value"))
    panes = _collected_tokens(spark, data_dir, "token-window").groupBy("pane", "key").agg(F.array_sort(placed).alias("_l"))
    panes = panes.select("pane", "key", F.size("_l").alias("n"), join_values(F.transform("_l", lambda x: x["value"])).alias("joined"))
    merged = _in_windows(panes).groupBy("window_start", "window_end", "key").agg(
        F.sum("n").cast("int").alias("n"), F.array_sort(F.collect_list(F.struct("pane", "joined"))).alias("_p"))
    return merged.select("window_start", "window_end", "key", "n", join_values(F.transform("_p", lambda x: x["joined"])).alias("joined"))


def stream_sliding_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token key: tokens and '#'-tagged tokens over 12-second windows sliding by 1 second."""
    panes = _collected_tokens(spark, data_dir, "sliding-reduce").groupBy("pane", "key").agg(
        F.count("*").alias("n"), F.count_if("is_pre").alias("n_pre"))
    return _in_windows(panes).groupBy("window_start", "key").agg(F.sum("n").alias("n"), F.sum("n_pre").alias("n_pre"))


def stream_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of each 12-second window sliding by 1 second, with its 1-second pane."""
    rows = _in_windows(_collected_tokens(spark, data_dir, "window-rows"))
    pane = F.unix_seconds("pane") - F.unix_seconds("window_start")
    return rows.select("window_start", "seq", "token_index", pane.cast("int").alias("pane_index"), "key", "value")


def join_values(values: Column) -> Column:
    return F.array_join(values, T.JOIN_SEP)


def run_delayed_reduce(spark: SparkSession, lines: DataFrame, run_dir: str, reducer: Callable[[Column], Column] = join_values,
                       pane_s: int = 1, delay_s: int = 12, lateness_s: int = TOKEN_LATENESS_S,
                       finish: bool = False, every: str | None = None) -> StreamRun:
    """Reduce the tokens of each pane and key, and emit every pane once, `delay_s` seconds after its start.

    `reducer` makes one value of the array of a key's token values in stream order. Time is that of
    the latest record less the allowed lateness, so a pane is complete when it is emitted.
    """
    if pane_s <= 0 or delay_s <= 0 or delay_s % pane_s:
        raise ValueError(f"a delay of {delay_s} s is not a multiple of panes of {pane_s} s")
    placed = F.struct("arrival_ts", "seq", "token_index", "value")
    panes = tokens_of_stream(lines, lateness_s).groupBy(F.window("arrival_ts", f"{pane_s} seconds").alias("w"), "key").agg(
        F.collect_list(placed).alias("_tokens"), F.max("arrival_ts").alias(MAX_TS)
    )
    values = F.transform(F.array_sort("_tokens"), lambda x: x["value"])
    panes = panes.select(
        F.col("w.start").alias("pane_start"), (F.col("w.start") + F.expr(f"INTERVAL {delay_s} SECONDS")).alias("emit_at"),
        "key", reducer(values).alias("joined"), MAX_TS,
    )
    run = StreamRun(spark, run_dir, key=("pane_start", "key"), window_end="emit_at", allowed_lateness_s=lateness_s,
                    emit=lambda rows, epoch: _record_emitted(run_dir, rows, epoch))
    return run.run(panes, finish=finish, every=every)


def stream_delayed_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token values of each 1-second pane and key joined with '??', as emitted 12 seconds after the pane's start."""
    run = run_delayed_reduce(spark, token_stream(spark, data_dir), new_run_dir(spark, "delayed-reduce"), finish=True)
    emitted = run.emitted_rows()
    return (run.result() if emitted is None else emitted).select("pane_start", "emit_at", "key", "joined")


# ---- reference SQL (DuckDB dialect) -----------------------------------------------------
# Each stream job's complete result computed in batch from the tables, with explicit
# window arithmetic, for tests of the stream jobs.

_TIME_SQL = "CASE WHEN regexp_full_match(trim(stime), '[+-]?[0-9]+') THEN TRY_CAST(trim(stime) AS BIGINT) END"


def _floor_sql(col: str, seconds: int, back: str = "0") -> str:
    us = seconds * 1_000_000
    return f"make_timestamp(((epoch_us({col}) // {us}) - {back}) * {us})"


def _tumbling_sql(prefix: str, size_s: int) -> str:
    """CTE `tw`: slot attribution inside tumbling windows of size_s seconds."""
    return prefix + f""",
imp_w AS (SELECT *, {_floor_sql('arrival_ts', size_s)} AS window_start FROM imps_l),
clk_w AS (SELECT *, {_floor_sql('arrival_ts', size_s)} AS window_start FROM clicks_a),
imp_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_start, sid, pos, slot
              ORDER BY arrival_ts, seq, ad_index) AS rn FROM imp_w) WHERE rn = 1),
clk_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_start, sid, pos, slot
             ORDER BY arrival_ts DESC, seq DESC) AS rn FROM clk_w) WHERE rn = 1),
tw AS (
  SELECT i.window_start, i.window_start + INTERVAL {size_s} SECOND AS window_end, i.sid, i.pos, i.slot, i.infoid,
    i.stime, i.aduserid, c.p1 AS click_a_1, c.p2 AS click_a_2,
    i.imp_line || chr(1) || coalesce(c.p1, '-') || chr(1) || coalesce(c.p2, '-') || chr(1) || '-' || chr(1) || '-' AS detail
  FROM imp_first i LEFT JOIN clk_last c USING (window_start, sid, pos, slot)
)
"""


def _sliding_sql(prefix: str, feeds_b: bool) -> str:
    """CTE `sw`: item attribution in 360-second windows every 60 seconds."""
    b_cte = f""",
b_w AS (SELECT c.*, {_floor_sql('arrival_ts', 60, 'k')} AS window_start FROM clicks_b c, six),
b_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_start, sid, infoid
           ORDER BY arrival_ts DESC, seq DESC) AS rn FROM b_w) WHERE rn = 1)""" if feeds_b else ""
    b_join = "LEFT JOIN b_last b USING (window_start, sid, infoid)" if feeds_b else ""
    b_cols = "b.p1 AS click_b_1, b.p2 AS click_b_2" if feeds_b else "NULL AS click_b_1, NULL AS click_b_2"
    return prefix + f""",
six AS (SELECT unnest(range(0, 6)) AS k),
imp_w AS (SELECT i.*, {_floor_sql('arrival_ts', 60, 'k')} AS window_start FROM imps_l i, six),
a_w AS (SELECT c.*, {_floor_sql('arrival_ts', 60, 'k')} AS window_start FROM clicks_a c, six),
imp_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_start, sid, infoid
              ORDER BY arrival_ts, seq, ad_index) AS rn FROM imp_w) WHERE rn = 1),
a_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_start, sid, infoid
           ORDER BY arrival_ts DESC, seq DESC) AS rn FROM a_w) WHERE rn = 1){b_cte},
sw0 AS (
  SELECT i.window_start, i.sid, i.infoid, i.pos, i.slot, i.stime, i.imp_line, a.p1 AS click_a_1, a.p2 AS click_a_2, {b_cols}
  FROM imp_first i LEFT JOIN a_last a USING (window_start, sid, infoid) {b_join}
),
sw AS (
  SELECT *, imp_line || chr(1) || coalesce(click_a_1, '-') || chr(1) || coalesce(click_a_2, '-') || chr(1)
    || coalesce(click_b_1, '-') || chr(1) || coalesce(click_b_2, '-') AS detail FROM sw0
)
"""


def _slice_sql(rows: str) -> str:
    """CTE `sl`: timed rows of `rows` with t, lo, hi, cutoff and in_head per window."""
    return f""",
timed AS (SELECT *, {_TIME_SQL} AS t FROM {rows} WHERE {_TIME_SQL} IS NOT NULL),
bounds AS (SELECT window_start, min(t) AS lo, max(t) AS hi, min(t) + (max(t) - min(t)) // 10 AS cutoff
           FROM timed GROUP BY window_start),
sl AS (SELECT *, (t >= lo AND t <= cutoff) AS in_head FROM timed JOIN bounds USING (window_start))
"""


_LABEL = "strftime(window_end, '%Y_%m_%d_%H_%M_%S')"
_TUMBLING_COLS = "window_start, window_end, sid, pos, slot, infoid, stime, click_a_1, click_a_2, detail"

TUMBLING_ATTRIBUTION_JOB_SQL = _tumbling_sql(_MSG, 100) + f"SELECT {_TUMBLING_COLS} FROM tw"

STREAM_CHECKPOINT_RESUME_SQL = TUMBLING_ATTRIBUTION_JOB_SQL

BATCH_LABEL_SQL = _tumbling_sql(_MSG, 100) + f"""
SELECT window_end, count(*) AS n_rows, {_LABEL} || '_' || count(*) AS label FROM tw GROUP BY window_end
"""

SINK_TEXT_BATCHES_SQL = _tumbling_sql(_MSG, 100) + f"""
SELECT {_LABEL} || '_' || count(*) OVER (PARTITION BY window_end) AS folder, detail AS line FROM tw
"""

SINK_KAFKA_SQL = _tumbling_sql(_MSG, 100) + f"SELECT '{DETAIL_TOPIC}' AS topic, NULL::BLOB AS key, encode(detail) AS value FROM tw"

STREAM_ADVERTISER_CTR_SQL = _tumbling_sql(_MSG, 300) + """
SELECT window_start, aduserid, count(*) AS n_imp, count(click_a_1) AS n_clicked FROM tw GROUP BY window_start, aduserid
"""

TUMBLING_SLICE_JOB_SQL = _tumbling_sql(_MSG, 360) + _slice_sql("tw") + """
SELECT window_start, sid, pos, slot, t, in_head, detail FROM sl
"""

SINK_KEYED_TEXT_SQL = _tumbling_sql(_MSG, 360) + _slice_sql("tw") + f"""
SELECT {_LABEL} || '_' || lo || '_' || hi || '_' || cutoff AS folder, '(' || t || ',' || detail || ')' AS text FROM sl
"""

SLIDING_SLICE_JOB_SQL = _sliding_sql(_MSG, True) + _slice_sql("sw") + """
SELECT window_start, sid, infoid, t, (click_a_1 IS NOT NULL OR click_b_1 IS NOT NULL) AS clicked, detail FROM sl WHERE in_head
"""

STREAM_HEAD_SLICE_SQL = _sliding_sql(_MSG, True) + _slice_sql("sw") + """,
n AS (SELECT window_start, count(*) AS n_rows FROM sw GROUP BY window_start),
s AS (SELECT window_start, any_value(lo) AS lo, any_value(hi) AS hi, any_value(cutoff) AS cutoff,
        count(*) FILTER (WHERE in_head) AS slice_rows,
        count(*) FILTER (WHERE in_head AND (click_a_1 IS NOT NULL OR click_b_1 IS NOT NULL)) AS slice_clicked
      FROM sl GROUP BY window_start)
SELECT window_start, n_rows, lo, hi, cutoff, slice_rows, slice_clicked FROM n LEFT JOIN s USING (window_start)
"""

STREAM_ATTRIBUTE_ONCE_SQL = _MSG + f""",
imp_p AS (SELECT *, {_floor_sql('arrival_ts', 60)} AS pane_start FROM imps_l),
imp_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pane_start, sid, infoid
              ORDER BY arrival_ts, seq, ad_index) AS rn FROM imp_p) WHERE rn = 1),
a_c AS (SELECT * FROM (SELECT f.pane_start, f.sid, f.infoid, c.p1, c.p2, row_number() OVER (PARTITION BY f.pane_start, f.sid, f.infoid
          ORDER BY c.arrival_ts DESC, c.seq DESC) AS rn
        FROM imp_first f JOIN clicks_a c ON c.sid = f.sid AND c.infoid = f.infoid
          AND c.arrival_ts >= f.pane_start AND c.arrival_ts < f.pane_start + INTERVAL 360 SECOND) WHERE rn = 1),
b_c AS (SELECT * FROM (SELECT f.pane_start, f.sid, f.infoid, c.p1, c.p2, row_number() OVER (PARTITION BY f.pane_start, f.sid, f.infoid
          ORDER BY c.arrival_ts DESC, c.seq DESC) AS rn
        FROM imp_first f JOIN clicks_b c ON c.sid = f.sid AND c.infoid = f.infoid
          AND c.arrival_ts >= f.pane_start AND c.arrival_ts < f.pane_start + INTERVAL 360 SECOND) WHERE rn = 1)
SELECT f.pane_start, f.sid, f.infoid, f.pos, f.slot, a.p1 AS click_a_1, a.p2 AS click_a_2, b.p1 AS click_b_1, b.p2 AS click_b_2,
  f.imp_line || chr(1) || coalesce(a.p1, '-') || chr(1) || coalesce(a.p2, '-') || chr(1) || coalesce(b.p1, '-') || chr(1)
    || coalesce(b.p2, '-') AS detail
FROM imp_first f LEFT JOIN a_c a USING (pane_start, sid, infoid) LEFT JOIN b_c b USING (pane_start, sid, infoid)
"""

CLICK_ONLY_STREAM_SQL = _MSG + f"""
SELECT {_floor_sql('arrival_ts', 360)} AS window_start, source AS topic, partition, "offset", line_index,
  f[13] AS sid, f[21] AS pos, f[22] AS slot, line
FROM dec WHERE kind = 'click_a'
"""

STREAM_CLICKS_PER_WINDOW_SQL = _MSG + f"""
SELECT {_floor_sql('arrival_ts', 60)} AS window_start, f[17] AS infoid, count(*) AS n_clicks, count(DISTINCT f[13]) AS n_sids
FROM dec WHERE kind = 'click_a' GROUP BY 1, 2
"""

STREAM_MALFORMED_QUARANTINE_SQL = _MSG + """
SELECT source AS topic, partition, "offset", line_index, arrival_ts AS timestamp, reason, line FROM dec WHERE reason IS NOT NULL
"""

SOURCE_KAFKA_TOPICS_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, decode(value) AS text
FROM feed_messages WHERE topic IN ('adlog.search', 'adlog.click')
"""

STREAM_LATE_RECORD_REPORT_SQL = """
WITH msgs AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp FROM feed_messages),
g AS (SELECT topic, partition, (epoch_us(max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(timestamp)) / 1e6 AS gap FROM msgs)
SELECT topic, partition, count(*) AS n_records, count(*) FILTER (WHERE gap > 60) AS n_late,
  coalesce(max(gap) FILTER (WHERE gap > 60), 0) AS max_behind_s
FROM g GROUP BY topic, partition
"""

STREAM_DEDUP_CLICKS_SQL = _MSG + """,
c AS (SELECT source AS topic, partition, "offset", line_index, arrival_ts AS timestamp, f[13] AS sid, f[21] AS pos, f[22] AS slot, line,
        lag(arrival_ts) OVER (PARTITION BY f[13], f[21], f[22] ORDER BY arrival_ts, source, partition, "offset", line_index) AS prev
      FROM dec WHERE kind = 'click_a')
SELECT topic, partition, "offset", line_index, timestamp, sid, pos, slot, line FROM c
WHERE prev IS NULL OR epoch_us(timestamp) - epoch_us(prev) > 600000000
"""

STREAM_TUMBLING_ATTRIBUTION_SQL = _tumbling_sql(_LOG, 100) + """
SELECT window_start, sid, pos, slot, infoid, click_a_1, click_a_2, detail FROM tw
"""

STREAM_SLIDING_ATTRIBUTION_SQL = _sliding_sql(_LOG, False) + """
SELECT window_start, sid, infoid, pos, slot, click_a_1, click_a_2, detail FROM sw
"""

SOURCE_LINE_STREAM_SQL = _LOG + f"""
SELECT {_floor_sql('arrival_ts', 60)} AS pane_start, kind, count(*) AS n FROM dec GROUP BY 1, 2
"""

_TOKEN_WINDOWS = _TOK + f""",
tw AS (SELECT t.*, k AS pane_index, {_floor_sql('arrival_ts', 1, 'k')} AS window_start
       FROM tagged t, (SELECT unnest(range(0, 12)) AS k))
"""

TOKEN_WINDOW_JOB_SQL = _TOKEN_WINDOWS + """
SELECT window_start, window_start + INTERVAL 12 SECOND AS window_end, key, count(*)::INTEGER AS n,
  string_agg(value, '??' ORDER BY arrival_ts, seq, token_index) AS joined
FROM tw GROUP BY window_start, key
"""

STREAM_SLIDING_REDUCE_SQL = _TOKEN_WINDOWS + """
SELECT window_start, key, count(*) AS n, count(*) FILTER (WHERE starts_with(token, '#')) AS n_pre FROM tw GROUP BY window_start, key
"""

STREAM_WINDOW_ROWS_SQL = _TOKEN_WINDOWS + """
SELECT window_start, seq, token_index, pane_index::INTEGER AS pane_index, key, value FROM tw
"""

STREAM_DELAYED_REDUCE_SQL = _TOK + f"""
SELECT {_floor_sql('arrival_ts', 1)} AS pane_start, {_floor_sql('arrival_ts', 1)} + INTERVAL 12 SECOND AS emit_at, key,
  string_agg(value, '??' ORDER BY arrival_ts, seq, token_index) AS joined
FROM tagged GROUP BY 1, 2, 3
"""
