"""Scoring clicks for abuse: bursts on one key, shared search ids, orphans, early clicks.

Each click A record gets these signals:

* burst: click A records on the same (sid, pos, slot) in the ten minutes up to its own
  minute.  Counts per (key, minute) are aggregated first and each click looks up the
  ten minute-buckets before it with an equi-join, so a hot key is spread over its
  minutes and no window holds a whole key.
* shared_sid: the sid is held by two or more different search records (a broken
  client's constant id merges unrelated impressions).
* orphan: no impression anywhere has the click's key.
* early: the click arrived before the key's first impression.

The score is 1 - exp(-(0.4 * (burst - 1) + 1.0 * shared_sid + 0.7 * orphan + 0.3 * early)),
in [0, 1): 0 for a lone, matched, timely click from an ordinary search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.functions.fields import field
from adtrail.operators import attribution as A
from adtrail.operators import decode as D
from adtrail.operators.joins import join_small
from adtrail.plans.logs import decoded_logs

BURST_MINUTES = 10
WEIGHTS = {"burst": 0.4, "shared_sid": 1.0, "orphan": 0.7, "early": 0.3}


def click_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click A record with its abuse signals and a score in [0, 1)."""
    dec = decoded_logs(spark, data_dir)
    clicks = D.click_a_records(dec, keep=("seq", "arrival_ts")).select("seq", "arrival_ts", *A.SLOT_KEY)
    clicks = clicks.dropDuplicates(["seq"]).withColumn(
        "minute", F.floor(F.unix_seconds("arrival_ts") / 60).cast("bigint")
    )

    per_minute = clicks.groupBy(*A.SLOT_KEY, "minute").agg(F.count("*").alias("n"))
    lookback = clicks.select("seq", *A.SLOT_KEY, F.explode(
        F.sequence(F.col("minute") - (BURST_MINUTES - 1), F.col("minute"))).alias("minute"))
    burst = lookback.join(per_minute, [*A.SLOT_KEY, "minute"]).groupBy("seq").agg(F.sum("n").alias("burst"))

    searches = dec.filter(F.col("kind") == L.KIND_SEARCH).select("seq", field("fields", L.SEARCH_SID).alias("sid"))
    shared = searches.dropDuplicates(["seq"]).groupBy("sid").agg(F.count("*").alias("n_searches")).filter(
        F.col("n_searches") >= 2).select("sid", F.lit(True).alias("shared_sid"))

    first_imp = D.impressions(dec, keep=("arrival_ts",)).groupBy(*A.SLOT_KEY).agg(
        F.min("arrival_ts").alias("first_imp_ts")
    )

    out = (
        join_small(clicks.join(burst, "seq", "left"), shared, "sid", "left")
        .join(first_imp, list(A.SLOT_KEY), "left")
    )
    out = out.select(
        "seq", *A.SLOT_KEY, "arrival_ts",
        F.coalesce("burst", F.lit(1)).cast("bigint").alias("burst"),
        F.coalesce("shared_sid", F.lit(False)).alias("shared_sid"),
        F.col("first_imp_ts").isNull().alias("orphan"),
        F.coalesce(F.col("arrival_ts") < F.col("first_imp_ts"), F.lit(False)).alias("early"),
    )
    z = (
        F.lit(WEIGHTS["burst"]) * (F.col("burst") - 1)
        + F.lit(WEIGHTS["shared_sid"]) * F.col("shared_sid").cast("double")
        + F.lit(WEIGHTS["orphan"]) * F.col("orphan").cast("double")
        + F.lit(WEIGHTS["early"]) * F.col("early").cast("double")
    )
    return out.withColumn("score", 1 - F.exp(-z))
