"""Sinks of the stream jobs: window folders of text lines, keyed text lines and topics.

Folders are written with Spark's partitioned writer and dynamic partition overwrite: a
window's rows go to `<out>/label=<label>/`, and writing the same window again replaces
exactly that folder, so a replayed micro-batch leaves the same files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.functions.fields import batch_label

KAFKA_PRODUCER_OPTIONS = {
    # one broker acknowledgement per message, compressed batches
    "kafka.acks": "1",
    "kafka.compression.type": "snappy",
}


ROWS_PER_FILE = 1_000_000


def labelled_by_window(rows: DataFrame, window_end: str = "window_end", *extra: Column) -> DataFrame:
    """Add `label`: the window end (UTC, yyyy_MM_dd_HH_mm_ss), extra parts, and the row count.

    The count is a per-window aggregate joined back on the window end; it holds one row
    per window being written.
    """
    counts = rows.groupBy(window_end).agg(F.count("*").alias("_n"))
    out = rows.join(F.broadcast(counts), window_end)
    return out.withColumn("label", batch_label(F.col(window_end), *extra, F.col("_n"))).drop("_n")


def write_window_folders(rows: DataFrame, out_dir: str, text: str = "detail", label: str = "label") -> None:
    """Write each window's lines as text into its own folder `<out_dir>/label=<label>/`.

    A label ends in its window's row count.  A window is written as one file for each
    ROWS_PER_FILE of them, by as many tasks.
    """
    parts = F.ceil(F.substring_index("label", "_", -1).try_cast("bigint") / ROWS_PER_FILE)
    (
        rows.select(F.col(label).alias("label"), F.col(text).alias("value"))
        .repartition("label", F.pmod(F.xxhash64("value"), F.greatest(F.coalesce(parts, F.lit(1)), F.lit(1))))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("label")
        .text(out_dir)
    )


def read_window_folders(spark, out_dir: str) -> DataFrame:
    """The (folder, line) pairs written by write_window_folders."""
    df = spark.read.text(out_dir)
    return df.select(F.col("label").cast("string").alias("folder"), F.col("value").alias("line"))


def keyed_text(t: Column, detail: Column) -> Column:
    """'(' t ',' detail ')': a (time, detail) pair as the slice jobs write it."""
    return F.concat(F.lit("("), t.cast("string"), F.lit(","), detail, F.lit(")"))


def kafka_messages(rows: DataFrame, topic: str, value: str = "detail") -> DataFrame:
    """Message rows without key: topic, key (NULL), value (UTF-8 bytes of the line)."""
    return rows.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.encode(F.col(value), "UTF-8").alias("value")
    )


def write_kafka(messages: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Publish message rows with the Kafka connector: one acknowledgement, compression.

    The connector fails the task on a send error; after task retries the batch fails,
    so delivery is at least once and nothing is dropped silently.
    """
    opts = dict(KAFKA_PRODUCER_OPTIONS)
    opts.update(options)
    w = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in opts.items():
        w = w.option(k, v)
    w.save()


def write_outbox(messages: DataFrame, out_dir: str, epoch: int) -> None:
    """Stage message rows as Parquet under `<out_dir>/e=<epoch>` (replay-safe), for a
    separate publisher or where no broker is configured."""
    messages.write.mode("overwrite").parquet(f"{out_dir}/e={epoch}")


def topic_writer(topic: str, bootstrap_servers: str | None, outbox_dir: str | None) -> Callable[[DataFrame, int], None]:
    """A sink function (rows, epoch) that publishes rows' detail lines to `topic`."""

    def write(rows: DataFrame, epoch: int) -> None:
        msgs = kafka_messages(rows, topic)
        if bootstrap_servers:
            write_kafka(msgs, bootstrap_servers)
        elif outbox_dir:
            write_outbox(msgs, outbox_dir, epoch)

    return write


def fanout(rows: DataFrame, epoch: int, sinks: Sequence[tuple[Column | None, Callable[[DataFrame, int], None]]]) -> None:
    """Send one computed batch to several sinks, each with its own row filter.

    The batch is persisted once, so it is computed once whatever the number of sinks.
    """
    rows = rows.persist()
    try:
        for cond, write in sinks:
            write(rows if cond is None else rows.filter(cond), epoch)
    finally:
        rows.unpersist()
