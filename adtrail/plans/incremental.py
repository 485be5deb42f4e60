"""Slot attribution that grows batch by batch, without going back to earlier logs.

The earliest impression and the latest click of a key can be found from the winners of each batch
alone. So every batch stores its own winning records, and its rows come from those and the stored
ones of the same keys. It also stores the rows that it made or changed; the last of a key is its
attribution so far. A batch depends on itself and earlier ones only and writes to its own folders,
so running it again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions.fields import floor_time
from adtrail.operators import attribution as A
from adtrail.operators import decode as D
from adtrail.plans.logs import spread, table_path
from adtrail.sources import messages as M
from adtrail.streaming.live import RECEIVED_SQL
from adtrail.streaming.runner import new_run_dir, read_parquet_or_none

ROW = ("infoid", "stime", "click_a_1", "click_a_2", "detail")


class AttributionStore:
    """The attribution of all batches added so far, under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, batch: int, records: DataFrame) -> None:
        """Merge impressions and clicks, as from decode.keyed_records with `ord`, as batch number `batch`.

        Batches are added in the order of their numbers. One that is added again replaces itself; if its
        records differ from before, the later batches must be added again too.
        """
        own = f"{self.folder}/winners/batch={batch}"
        A.winners(records, A.SLOT_KEY).write.mode("overwrite").parquet(own)
        new = self.spark.read.parquet(own)
        stored = self.spark.read.option("basePath", f"{self.folder}/winners").parquet(f"{self.folder}/winners")
        before = stored.where(F.col("batch") < batch).drop("batch").join(new.select(*A.SLOT_KEY).distinct(), list(A.SLOT_KEY), "left_semi").select(*new.columns)
        # Earlier winners are told apart by a window of their own, so one grouping gives both rows.
        rows = before.withColumn("known", F.explode(F.array(F.lit(True), F.lit(False)))).unionByName(new.withColumn("known", F.lit(False)))
        rows = A.attribute(rows, A.SLOT_KEY, group_extra=["known"])
        pair = rows.groupBy(*A.SLOT_KEY).agg(F.max(F.when(F.col("known"), F.col("detail"))).alias("old"), F.max(F.when(~F.col("known"), F.struct(*ROW))).alias("row"))
        changed = pair.where(F.col("old").isNull() | (F.col("old") != F.col("row.detail")))
        changed = changed.select(*A.SLOT_KEY, F.col("old").isNull().alias("is_new"), "row.*")
        changed.write.mode("overwrite").parquet(f"{self.folder}/changes/batch={batch}")

    def changes(self) -> DataFrame | None:
        """Rows that each batch made or changed, with the batch's number; None before the first batch."""
        return read_parquet_or_none(self.spark, f"{self.folder}/changes")

    def current(self) -> DataFrame:
        """The attribution so far: the last row of every key."""
        last = self.changes().groupBy(*A.SLOT_KEY).agg(F.max_by(F.struct(*ROW), "batch").alias("row"))
        return last.select(*A.SLOT_KEY, "row.*")


def add_hour(store: AttributionStore, msgs: DataFrame, hour: int) -> None:
    """Add the message records received in the hour that starts at `hour` (epoch seconds)."""
    start, end = (F.timestamp_seconds(F.lit(s)) for s in (hour, hour + 3600))
    lines = M.message_lines(spread(msgs.where((F.col("received_ts") >= start) & (F.col("received_ts") < end))))
    store.add(hour, D.keyed_records(D.decode(lines), keep=("ord",)))


def incremental_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that are new or changed after each hour of received messages."""
    msgs = M.read_messages(spark, table_path(data_dir, "delayed_messages"))
    hours = [r["hour"] for r in msgs.select(F.unix_seconds(floor_time("received_ts", 3600)).alias("hour")).distinct().orderBy("hour").collect()]
    store = AttributionStore(spark, new_run_dir(spark, "attribution-store"))
    for hour in hours:
        add_hour(store, msgs, hour)
    return store.changes().select(F.timestamp_seconds("batch").alias("batch_hour"), *A.SLOT_KEY, "is_new", *ROW)


# Reference SQL (DuckDB dialect): the attribution of all lines received up to each hour, compared with the hour before.
INCREMENTAL_ATTRIBUTION_SQL = RECEIVED_SQL + """,
hours AS (SELECT DISTINCT date_trunc('hour', received_ts) AS h FROM delayed_messages),
i AS (SELECT h, imp_w.* FROM hours JOIN imp_w ON received_ts < h + INTERVAL 1 HOUR
      QUALIFY row_number() OVER (PARTITION BY h, sid, pos, slot ORDER BY arrival_ts, seq, ad_index) = 1),
c AS (SELECT h, clk_w.* FROM hours JOIN clk_w ON received_ts < h + INTERVAL 1 HOUR
      QUALIFY row_number() OVER (PARTITION BY h, sid, pos, slot ORDER BY arrival_ts DESC, seq DESC) = 1),
a AS (SELECT h, sid, pos, slot, i.infoid, i.stime, p1, p2,
        imp_line || chr(1) || coalesce(p1, '-') || chr(1) || coalesce(p2, '-') || chr(1) || '-' || chr(1) || '-' AS detail
      FROM i LEFT JOIN c USING (h, sid, pos, slot)),
b AS (SELECT *, lag(detail) OVER (PARTITION BY sid, pos, slot ORDER BY h) AS old FROM a)
SELECT h AS batch_hour, sid, pos, slot, old IS NULL AS is_new, infoid, stime, p1 AS click_a_1, p2 AS click_a_2, detail
FROM b WHERE old IS DISTINCT FROM detail
"""
