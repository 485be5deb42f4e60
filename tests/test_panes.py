"""Windows from panes: any reducer, any cut of the input, bounded lists."""

import oracle
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from adtrail.operators import keyed
from adtrail.streaming import panes
from adtrail.streaming.panes import WindowReduce


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_highest_bids_match_reference_sql(spark, folder):
    only_spark, only_sql, n, _ = oracle.diff(panes.stream_window_reduce(spark, sf_dir(folder)), oracle.duck(sf_dir(folder)), panes.STREAM_WINDOW_REDUCE_SQL)
    assert n and not only_spark and not only_sql


@pytest.mark.parametrize(("size", "slide"), [(100, 60), (360, 90), (0, 60), (360, -60)])
def test_windows_that_panes_do_not_fill_are_refused(spark, size, slide):
    with pytest.raises(ValueError, match="not a multiple of panes of 60 s"):
        WindowReduce(spark, "unused", panes.bids, ["aduserid"], panes.higher_bid, 60, size, slide)


@pytest.mark.parametrize(("size", "slide"), [(6, 4), (8, 2), (2, 2)])
def test_sums_count_repeated_deliveries_once_in_any_order(spark, tmp_path, size, slide):
    rows = [("t", 0, k, k * 7 % 40, "a" if k % 3 else "b", k) for k in range(60)]
    folder = str(tmp_path / "in")
    msgs = spark.createDataFrame(rows, "topic string, partition int, offset long, second long, name string, n long")
    for some in ("offset >= 30", "offset < 35", "offset % 2 = 0"):  # later records first, and many twice
        msgs.where(some).coalesce(1).write.mode("append").parquet(folder)
    values = lambda m: m.select(F.timestamp_seconds("second").alias("ts"), "name", F.col("n").alias("value"), F.xxhash64("offset").alias("row_hash"))
    job = WindowReduce(spark, str(tmp_path / "job"), values, ["name"], lambda a, b: a + b, 2, size, slide)
    job.start(spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", 1).parquet(folder)).awaitTermination()
    want = {}
    for _, _, _, second, name, n in rows:
        for start in range(-slide * 40, 60, slide):
            if start <= second < start + size:
                want[start, name] = want.get((start, name), 0) + n
    got = {(r.s, r.name): r.value for r in job.windows().withColumn("s", F.unix_seconds("window_start")).collect()}
    assert got == want


def test_a_hot_key_is_folded_in_bounded_lists(spark):
    """The fold's merge counts how many values it has put together; lists of a level are seen by their size."""
    rows = spark.range(20_000).select(F.when(F.col("id") < 19_000, "hot").otherwise(F.col("id").cast("string")).alias("k"), "id")
    assert keyed.fold_levels(19_000, 100) == [380, 8, 1]
    folded = keyed.fold_by_key(rows, ["k"], F.col("id"), lambda a, b: a + b, F.xxhash64("id"), longest=100)
    assert folded.where("k = 'hot'").first().combined == sum(range(19_000)) and folded.count() == 1001
    longest = rows.where("k = 'hot'").groupBy(F.pmod(F.xxhash64("id"), F.lit(380))).count().agg(F.max("count")).first()[0]
    assert longest <= 100
