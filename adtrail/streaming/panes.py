"""Sliding windows over any reducer, from partial results of short panes.

Every micro-batch reduces its values to one for each pane and key and stores those. Windows are made
from the stored values when they are read: only there is a pane copied into the windows that hold it.
As order and grouping do not matter to a reducer, a record counts however late it comes, and the
result does not depend on how the input was cut.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtrail.functions.fields import floor_time, plain_int
from adtrail.operators import decode as D
from adtrail.operators.keyed import fold_by_key
from adtrail.plans.logs import DECODED_MESSAGE_LINES_SQL
from adtrail.sources import messages as M
from adtrail.sources.streams import is_dir, table_stream
from adtrail.streaming.runner import new_run_dir, read_parquet_or_none

#: Offsets of a topic partition whose seen records are stored together.
OFFSET_BLOCK = 1_000_000


def first_deliveries(msgs: DataFrame, folder: str, epoch: int) -> DataFrame:
    """The records of a micro-batch that no earlier one had, each once.

    Seen offsets are stored in blocks, and only the blocks that the micro-batch touches are read.
    """
    spark, block = msgs.sparkSession, F.floor(F.col("offset") / OFFSET_BLOCK)
    msgs = msgs.dropDuplicates(list(M.RECORD_ID))
    ids = msgs.select(*M.RECORD_ID, block.alias("block"), F.lit(epoch).alias("epoch"))
    touched = [f"{folder}/block={r['block']}" for r in ids.select("block").distinct().collect()]
    touched = [path for path in touched if is_dir(spark, path)]
    ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block", "epoch").parquet(folder)
    if not touched:
        return msgs
    seen = spark.read.schema(ids.schema).option("basePath", folder).parquet(*touched).where(F.col("epoch") < epoch)
    return msgs.join(seen, list(M.RECORD_ID), "left_anti")


class WindowReduce:
    """Reduces the values of each key over windows of `window_s` seconds, one every `slide_s`.

    `values` turns message records into rows with `ts`, the columns of `key`, `value` (of any type)
    and `row_hash`, a hash of what identifies the row. `reducer` makes one value of two.
    """

    def __init__(self, spark: SparkSession, run_dir: str, values: Callable[[DataFrame], DataFrame], key: Sequence[str],
                 reducer: Callable[[Column, Column], Column], pane_s: int = 60, window_s: int = 360, slide_s: int = 60):
        for name, length in (("window", window_s), ("slide", slide_s)):
            if pane_s <= 0 or length <= 0 or length % pane_s:
                raise ValueError(f"a {name} of {length} s is not a multiple of panes of {pane_s} s")
        self.spark, self.run_dir, self.values, self.key, self.reducer = spark, run_dir, values, list(key), reducer
        self.pane_s, self.window_s, self.slide_s = pane_s, window_s, slide_s

    def start(self, msgs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Take in what is there and end or, with `every` ("10 seconds"), keep running until stopped."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return msgs.writeStream.foreachBatch(self._batch).option("checkpointLocation", f"{self.run_dir}/checkpoint").trigger(**trigger).start()

    def _batch(self, msgs: DataFrame, epoch: int) -> None:
        rows = self.values(first_deliveries(msgs, f"{self.run_dir}/seen", epoch))
        rows = rows.withColumn("pane", floor_time("ts", self.pane_s)).persist()
        try:
            panes = fold_by_key(rows, ["pane", *self.key], F.col("value"), self.reducer, F.col("row_hash"), out="value")
            panes.write.mode("overwrite").parquet(f"{self.run_dir}/panes/epoch={epoch}")
        finally:
            rows.unpersist()

    def windows(self) -> DataFrame | None:
        """window_start, the key and the reduced value of every window that has one; None before any input."""
        panes = read_parquet_or_none(self.spark, f"{self.run_dir}/panes")
        if panes is None:
            return None
        inside = F.window("pane", f"{self.window_s} seconds", f"{self.slide_s} seconds")
        rows = panes.select("*", inside.alias("w")).withColumn("window_start", F.col("w.start"))
        key = ["window_start", *self.key]
        return fold_by_key(rows, key, F.col("value"), self.reducer, F.xxhash64("pane", "epoch"), out="value").select(*key, "value")


def bids(msgs: DataFrame) -> DataFrame:
    """Bid and item of each impression with an integer bid, by advertiser."""
    imps = D.impressions(D.decode(M.message_lines(msgs)), keep=(*M.LINE_ID, "timestamp")).withColumn("n", plain_int("bid"))
    value = F.struct(F.col("n").alias("bid"), "infoid").alias("value")
    return imps.where("n IS NOT NULL").select(F.col("timestamp").alias("ts"), "aduserid", value, F.xxhash64(*M.LINE_ID, "ad_index").alias("row_hash"))


def higher_bid(a: Column, b: Column) -> Column:
    """The greater bid; of equal ones that of the smaller item."""
    return F.when((a["bid"] > b["bid"]) | ((a["bid"] == b["bid"]) & (a["infoid"] <= b["infoid"])), a).otherwise(b)


def stream_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each advertiser's highest bid of the last six minutes, every minute."""
    job = WindowReduce(spark, new_run_dir(spark, "highest-bids"), bids, ["aduserid"], higher_bid)
    job.start(table_stream(spark, data_dir, "delayed_messages")).awaitTermination()
    return job.windows().select("window_start", "aduserid", "value.bid", "value.infoid")


# ---- reference SQL (DuckDB dialect) ---------------------------------------------------
STREAM_WINDOW_REDUCE_SQL = DECODED_MESSAGE_LINES_SQL.replace("feed_messages", "delayed_messages") + """,
w AS (SELECT make_timestamp((epoch_us(arrival_ts) // 60000000 - k) * 60000000) AS window_start, aduserid, TRY_CAST(bid AS BIGINT) AS bid, infoid
      FROM imps, (SELECT unnest(range(0, 6)) AS k) WHERE regexp_full_match(bid, '[0-9]+') AND TRY_CAST(bid AS BIGINT) IS NOT NULL)
SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY window_start, aduserid ORDER BY bid DESC, infoid) = 1
"""
