"""Batch attribution over a whole log set, and the row-level views derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.functions.fields import time_value
from adtrail.operators import attribution as A
from adtrail.plans import logs as L_SQL
from adtrail.plans.logs import log_keyed_records


def slot_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full slot attribution with internal columns (orders, arrival times, attributes)."""
    recs = log_keyed_records(spark, data_dir, feeds=(L.KIND_CLICK_A,))
    return A.attribute(recs, A.SLOT_KEY, feeds=(L.KIND_CLICK_A,))


def batch_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all log files as one set, expand searches into impressions and attach each
    impression's latest click A payload by (sid, pos, slot).

    One row per distinct impression key; malformed lines and invalid searches give no
    row; clicks whose key has no impression are dropped.
    """
    return slot_attribution(spark, data_dir).select(
        "sid", "pos", "slot", "infoid", "stime", "click_a_1", "click_a_2", "detail"
    )


def attribute_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions left-joined to their latest click A on (sid, pos, slot), one row per key."""
    return batch_attribution_job(spark, data_dir)


def run_batch_attribution_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The batch job end to end: attribute the whole log set, write the detail lines as
    text under `out_dir/detail`, and return the smallest and largest search time of the
    written rows (one row: n_timed, lo, hi).

    The detail rows are written first and the bounds computed from the written files,
    so the attribution runs once.  `out_dir` must not exist yet: the job never replaces
    files it did not write in this run.
    """
    rows = batch_attribution_job(spark, data_dir)
    rows.select("stime", "detail").write.mode("errorifexists").parquet(f"{out_dir}/rows")
    written = spark.read.parquet(f"{out_dir}/rows")
    written.select("detail").write.mode("errorifexists").text(f"{out_dir}/detail")
    return time_bounds(timed(written))


def time_bounds(rows: DataFrame, t: str = "t") -> DataFrame:
    """One row: n_timed, lo, hi of a time column (numbers, not text)."""
    return rows.agg(
        F.count(t).alias("n_timed"), F.min(t).alias("lo"), F.max(t).alias("hi")
    )


def timed(rows: DataFrame, stime: str = "stime") -> DataFrame:
    """Rows whose stime text is a time, with t (epoch ms) added."""
    return rows.withColumn("t", time_value(stime)).filter(F.col("t").isNotNull())


def item_attribution(spark: SparkSession, data_dir: str, two_feeds: bool = False) -> DataFrame:
    feeds = (L.KIND_CLICK_A, L.KIND_CLICK_B) if two_feeds else (L.KIND_CLICK_A,)
    recs = log_keyed_records(spark, data_dir, feeds=feeds)
    return A.attribute(recs, A.ITEM_KEY, feeds=feeds)


def attribute_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click A attached to impressions on (sid, infoid): an item shown twice in one
    search yields one row."""
    return item_attribution(spark, data_dir).select(
        "sid", "infoid", "pos", "slot", "stime", "click_a_1", "click_a_2", "detail"
    )


def attribute_two_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click A and click B attached to impressions on (sid, infoid), each feed's latest
    record chosen separately."""
    return item_attribution(spark, data_dir, two_feeds=True).select(
        "sid", "infoid", "pos", "slot", "click_a_1", "click_a_2", "click_b_1", "click_b_2", "detail"
    )


# Reference SQL over log_lines (DuckDB dialect).
ATTRIBUTE_BY_SLOT_SQL = L_SQL.SLOT_ATTRIBUTION_SQL + """
SELECT sid, pos, slot, infoid, stime, click_a_1, click_a_2, detail FROM slot_attr
"""

BATCH_ATTRIBUTION_SQL = L_SQL.SLOT_ATTRIBUTION_SQL + """
SELECT sid, pos, slot, infoid, stime, click_a_1, click_a_2, detail FROM slot_attr
"""

ATTRIBUTE_BY_ITEM_SQL = L_SQL.ITEM_ATTRIBUTION_SQL + """
SELECT sid, infoid, pos, slot, stime, click_a_1, click_a_2,
  imp_line || chr(1) || coalesce(click_a_1, '-') || chr(1) || coalesce(click_a_2, '-') || chr(1) || '-' || chr(1) || '-' AS detail
FROM item_attr
"""

ATTRIBUTE_TWO_FEEDS_SQL = L_SQL.ITEM_ATTRIBUTION_SQL + """
SELECT sid, infoid, pos, slot, click_a_1, click_a_2, click_b_1, click_b_2,
  imp_line || chr(1) || coalesce(click_a_1, '-') || chr(1) || coalesce(click_a_2, '-') || chr(1)
    || coalesce(click_b_1, '-') || chr(1) || coalesce(click_b_2, '-') AS detail
FROM item_attr
"""
