"""Approximate aggregates that stay cheap on the whole log set.

* Distinct search ids per hour: HyperLogLog++ (approx_count_distinct), a mergeable sketch
  combined map-side before the shuffle.
* Bid quantiles per ad type: Spark's percentile_approx (a mergeable quantile summary).
* Heavy-hitter items: Misra-Gries summaries of k counters, one per partition, summed
  (mergeable summaries, Agarwal et al. 2012).  With N impressions every estimate is at
  most N / (k + 1) below the true count, so items at or above a share `phi` are all
  reported when the report threshold is phi * N - N / (k + 1).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.functions.fields import field, floor_time, plain_int
from adtrail.operators import decode as D
from adtrail.plans.logs import decoded_logs


def distinct_searches_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per hour of arrival: exact count of valid search records and an HLL++ estimate of
    their distinct sids (relative standard deviation `rsd`)."""
    s = D.valid_searches(decoded_logs(spark, data_dir)).select(
        "seq", floor_time("arrival_ts", 3600).alias("hour"), field("fields", L.SEARCH_SID).alias("sid")
    )
    # Copies share a seq and an hour: grouping by (hour, seq) removes them and keeps the
    # second shuffle keyed by hour only.
    per_record = s.groupBy("hour", "seq").agg(F.first("sid").alias("sid"))
    return per_record.groupBy("hour").agg(
        F.count("*").alias("n_searches"), F.approx_count_distinct("sid", rsd).alias("n_sids_est")
    )


def bid_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per ad type: exact count of integer bids and approximate 50th, 90th and 99th
    percentiles, each a bid from the data within n / accuracy ranks of the exact one."""
    imp = D.impressions(decoded_logs(spark, data_dir), keep=("seq",))
    imp = imp.select("seq", "ad_index", "adtype", plain_int("bid").alias("b")).filter(F.col("b").isNotNull())
    imp = imp.dropDuplicates(["seq", "ad_index"])
    g = imp.groupBy("adtype").agg(
        F.count("*").alias("n"), F.percentile_approx("b", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return g.select("adtype", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary of a `key` column: at most k (key, count) rows."""

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            summary = summary.add(pdf["key"].value_counts(), fill_value=0)
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        # One extra row with a NULL key carries the partition's row count.
        yield pd.DataFrame({"key": [*summary.index.astype(str), None],
                            "count": [*summary.values.astype("int64"), rows]})

    return summarize


def heavy_hitters(keys: DataFrame, phi: float, k: int) -> DataFrame:
    """Keys holding at least a `phi` share of the rows, with estimates at most N/(k+1) low.

    `keys` has one column `key`.  Memory is k counters per task, and the summaries
    shuffled to the merge hold at most k rows per partition.
    """
    partial = keys.mapInPandas(_misra_gries(k), "key string, count long")
    # Summed per-partition summaries keep every estimate within N / (k + 1) below the
    # true count, as each partition's decrements total at most its rows / (k + 1).
    merged = partial.groupBy("key").agg(F.sum("count").alias("est"))
    # N is the sum of the partitions' row counts (the NULL-key rows): one pass over keys.
    n = merged.filter(F.col("key").isNull()).select("est").scalar()
    scored = merged.filter(F.col("key").isNotNull()).withColumn("n", n)
    threshold = F.col("n") * phi - F.col("n") / (k + 1)
    return scored.filter(F.col("est") >= threshold).select("key", "est")


def heavy_hitter_ads_approx(spark: SparkSession, data_dir: str, phi: float = 0.001, k: int = 20_000) -> DataFrame:
    """Items with at least 0.1% of all impressions, found with bounded memory per task.

    With k = 20,000 counters the estimates are within N / 20,001 of the true counts, so
    every item at 0.1% is reported and none below 0.095%.
    """
    imp = D.impressions(decoded_logs(spark, data_dir), keep=("seq",))
    imp = imp.select("seq", "ad_index", F.col("infoid").alias("key")).dropDuplicates(["seq", "ad_index"])
    hh = heavy_hitters(imp.select("key"), phi, k)
    return hh.select(F.col("key").alias("infoid"), F.col("est").cast("bigint").alias("est_count"))
