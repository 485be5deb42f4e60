"""What visitors do over several searches: sessions, next searches, repeated exposure to ads, and segments.

One visitor may hold a large part of all searches, such as a crawler. What depends on the order of a
visitor's searches is therefore computed inside slices of time, each of which starts from a summary of
the slices before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.functions.fields import field, floor_time
from adtrail.operators import decode as D
from adtrail.plans.logs import decoded_logs
from adtrail.plans.searches import OWN_CLICKS_SQL, SEARCH_TERM, search_term, shared_sid_attribution_job
from adtrail.streaming.runner import new_run_dir

VISITOR = 2
#: A visitor's next search starts a new session after a longer pause than this.
PAUSE_S = 1800
SLICE_S = 600

FEATURES = ("searches", "per_session", "ads_per_search", "click_share")
SEGMENTS = 8
#: Clusterings tried from different starts; the one with the least cost is taken.
STARTS = 6


def visitor_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid search with a visitor: seq, arrival_ts, visitor, term, n_imp, n_clicked, shown and clicked.

    `shown` lists the advertisers with an impression in the search, `clicked` those with a clicked one.
    The rows are stored once, as every report below reads them more than once.
    """
    ads = F.filter(F.transform("ad_list", lambda ad, i: F.struct(i.alias("ad_index"), ad["aduserid"].alias("aduserid"), ad["slot"].alias("slot"))), lambda ad: ad["slot"] != "")
    visitor = field("fields", VISITOR)
    searches = D.valid_searches(decoded_logs(spark, data_dir)).filter(~visitor.isin("", "-"))
    searches = searches.select("seq", F.struct("arrival_ts", visitor.alias("visitor"), search_term(field("fields", SEARCH_TERM)).alias("term"), ads.alias("ads")).alias("search"))
    clicks = shared_sid_attribution_job(spark, data_dir).filter(F.col("click_a_1").isNotNull()).select("seq", "ad_index")
    rows = searches.unionByName(clicks, allowMissingColumns=True).groupBy("seq").agg(
        F.max("search").alias("search"), F.collect_list("ad_index").alias("hits")  # as long as a result page at most
    ).filter(F.col("search").isNotNull())
    clicked = F.filter("search.ads", lambda ad: F.array_contains("hits", ad["ad_index"]))
    rows = rows.select(
        "seq", "search.arrival_ts", "search.visitor", "search.term",
        F.size("search.ads").alias("n_imp"), F.size("hits").alias("n_clicked"),
        F.array_distinct("search.ads.aduserid").alias("shown"), F.array_distinct(F.transform(clicked, lambda ad: ad["aduserid"])).alias("clicked"),
    )
    folder = new_run_dir(spark, "visitor-searches")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def in_slices(rows: DataFrame, key: Sequence[str], summary: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Add `slice`, and to each row what `summary` says of the earlier slices of its key.

    `summary` maps a column to its aggregate over one slice and to the function that merges these, taken
    over all earlier slices; it is null in a key's first slice.
    """
    sliced = rows.withColumn("slice", floor_time("arrival_ts", SLICE_S))
    earlier = Window.partitionBy(*key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*key, "slice").agg(*(own.alias(name) for name, (own, _) in summary.items()))
    merged = slices.select(*key, "slice", *(merge.over(earlier).alias(name) for name, (_, merge) in summary.items()))
    return sliced.join(merged, [*key, "slice"])


def in_sessions(searches: DataFrame, pause_s: int = PAUSE_S) -> DataFrame:
    """Searches with `nth` (from 1, over all of the visitor's), `session_start`, and `before`, the search before it in the session."""
    this = F.struct("arrival_ts", "seq", "term")
    so_far = Window.partitionBy("visitor", "slice").orderBy("arrival_ts", "seq")
    rows = in_slices(searches, ["visitor"], {"last": (F.max(this), F.max("last")), "n": (F.count("*"), F.sum("n"))})
    rows = rows.withColumn("before", F.coalesce(F.lag(this).over(so_far), "last"))
    rows = rows.withColumn("nth", F.coalesce("n", F.lit(0)) + F.row_number().over(so_far)).drop("last", "n", "slice")
    pause = F.unix_micros("arrival_ts") - F.unix_micros("before.arrival_ts")
    follows = F.coalesce(pause <= pause_s * 1_000_000, F.lit(False))
    rows = rows.withColumn("before", F.when(follows, F.col("before"))).withColumn("begin", F.when(~follows, F.col("arrival_ts")))
    rows = in_slices(rows, ["visitor"], {"begun": (F.max("begin"), F.max("begun"))})
    return rows.withColumn("session_start", F.coalesce(F.max("begin").over(so_far), "begun")).drop("begin", "begun", "slice")


def visitor_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: when it was, what was searched, shown and clicked, and which search drew the first click.

    Searches are counted by term first, so that a long session is not gathered in one task.
    """
    rows = in_sessions(visitor_searches(spark, data_dir))
    by_term = rows.groupBy("visitor", "session_start", "term").agg(
        F.max("arrival_ts").alias("session_end"), F.count("*").alias("n_searches"), F.sum("n_imp").alias("n_imp"), F.sum("n_clicked").alias("n_clicked"),
        F.min("nth").alias("first"), F.min(F.when(F.col("n_clicked") > 0, F.col("nth"))).alias("first_click"),
    )
    return by_term.groupBy("visitor", "session_start").agg(
        F.max("session_end").alias("session_end"), F.sum("n_searches").alias("n_searches"), F.count("*").alias("n_terms"),
        F.sum("n_imp").alias("n_imp"), F.sum("n_clicked").alias("n_clicked"), (F.min("first_click") - F.min("first") + 1).cast("int").alias("first_click"),
    )


def next_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term and the different term searched next in a session: steps, visitors who took them, and share of the term's steps."""
    steps = in_sessions(visitor_searches(spark, data_dir)).filter(F.col("before.term") != F.col("term"))
    steps = steps.groupBy(F.col("before.term").alias("term"), F.col("term").alias("next_term"), "visitor").agg(F.count("*").alias("n"))
    pairs = steps.groupBy("term", "next_term").agg(F.sum("n").alias("n_steps"), F.count("*").alias("n_visitors"))
    leaving = steps.groupBy("term").agg(F.sum("n").alias("n_leaving"))
    return pairs.join(leaving, "term").select("term", "next_term", "n_steps", "n_visitors", (F.col("n_steps") / F.col("n_leaving")).alias("share"))


def exposure_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser and n: visitors who were shown its ads in an nth search, and those who clicked one there."""
    shown = visitor_searches(spark, data_dir).select("visitor", "arrival_ts", "seq", "clicked", F.explode("shown").alias("aduserid"))
    shown = shown.withColumn("hit", F.array_contains("clicked", F.col("aduserid"))).drop("clicked")
    key = ["visitor", "aduserid"]
    so_far = Window.partitionBy(*key, "slice").orderBy("arrival_ts", "seq")
    rows = in_slices(shown, key, {"n": (F.count("*"), F.sum("n"))})
    rows = rows.withColumn("nth", (F.coalesce("n", F.lit(0)) + F.row_number().over(so_far)).cast("int"))
    return rows.groupBy("aduserid", "nth").agg(F.count("*").alias("n_shown"), F.count_if("hit").alias("n_clicked"))


def segment(rows: DataFrame, features: Sequence[str], k: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """Add `segment` and `cost`: k-means over `features`, each scaled to mean 0 and deviation 1.

    Rows with equal features are clustered as one point with their number as its weight, so they share a
    segment. `cost` is the squared distance to the mean of the segment. A constant feature has no effect.
    """
    if rows.isEmpty():
        return rows.select("*", F.lit(0).alias("segment"), F.lit(0.0).alias("cost"))
    shape = rows.agg(*(f(c).alias(f"{name}_{c}") for c in features for name, f in (("mean", F.avg), ("dev", F.stddev_pop)))).first()
    scaled = [(F.col(c) - shape[f"mean_{c}"]) / shape[f"dev_{c}"] if shape[f"dev_{c}"] > 0 else F.lit(0.0) for c in features]
    points = rows.groupBy(*features).agg(F.count("*").cast("double").alias("weight")).withColumn("point", F.array(*scaled))
    points = points.withColumn("vector", array_to_vector("point")).persist()
    fits = [KMeans(k=k, seed=s, maxIter=100, tol=1e-6, featuresCol="vector", weightCol="weight", predictionCol="segment").fit(points) for s in range(starts)]
    best = min(fits, key=lambda m: m.summary.trainingCost)
    found = best.transform(points).drop("vector")
    axes = range(len(features))
    means = found.groupBy("segment").agg(*((F.sum(F.col("point")[i] * F.col("weight")) / F.sum("weight")).alias(f"m{i}") for i in axes)).collect()
    centre = F.create_map(*(x for m in means for x in (F.lit(m["segment"]), F.array(*(F.lit(m[f"m{i}"]) for i in axes)))))[F.col("segment")]
    cost = F.aggregate(F.zip_with("point", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b)
    result = rows.join(found.select(*features, "segment", cost.alias("cost")), list(features))
    return result.select(*rows.columns, "segment", "cost")


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors with how much they search, see and click, and their segment of similar visitors."""
    totals = visitor_session_job(spark, data_dir).groupBy("visitor").agg(
        F.sum("n_searches").alias("searches"), F.count("*").alias("sessions"), F.sum("n_imp").alias("n_imp"), F.sum("n_clicked").alias("n_clicked")
    )
    rows = totals.select(
        "visitor", "searches", (F.col("searches") / F.col("sessions")).alias("per_session"), (F.col("n_imp") / F.col("searches")).alias("ads_per_search"),
        F.coalesce(F.try_divide("n_clicked", "n_imp"), F.lit(0.0)).alias("click_share"),
    )
    folder = new_run_dir(spark, "visitors")
    rows.write.parquet(folder)
    return segment(spark.read.schema(rows.schema).parquet(folder), FEATURES)


# Reference SQL over log_lines (DuckDB dialect).
VISITOR_SEARCHES_SQL = OWN_CLICKS_SQL + r""",
ads_of AS (SELECT seq, count(*) AS n_imp, count(click_a_1) AS n_clicked FROM shared GROUP BY seq),
vs AS (
  SELECT seq, arrival_ts, f[3] AS visitor, coalesce(n_imp, 0) AS n_imp, coalesce(n_clicked, 0) AS n_clicked,
    regexp_replace(regexp_replace(lower(f[10]), '[\s\x0b\x{85}\pZ]+', ' ', 'g'), '^ | $', '', 'g') AS term
  FROM dec LEFT JOIN ads_of USING (seq) WHERE kind = 'search' AND reason IS NULL AND f[3] NOT IN ('', '-')
),
paused AS (
  SELECT *, lag(term) OVER v AS last_term, coalesce(arrival_ts - lag(arrival_ts) OVER v > INTERVAL 30 MINUTES, true) AS begins
  FROM vs WINDOW v AS (PARTITION BY visitor ORDER BY arrival_ts, seq)
),
numbered AS (
  SELECT *, sum(begins::INTEGER) OVER (PARTITION BY visitor ORDER BY arrival_ts, seq) AS session FROM paused
),
placed AS (SELECT *, row_number() OVER (PARTITION BY visitor, session ORDER BY arrival_ts, seq) AS place FROM numbered)
"""

VISITOR_SESSION_SQL = VISITOR_SEARCHES_SQL + """
SELECT visitor, min(arrival_ts) AS session_start, max(arrival_ts) AS session_end, count(*) AS n_searches,
  count(DISTINCT term) AS n_terms, sum(n_imp)::BIGINT AS n_imp, sum(n_clicked)::BIGINT AS n_clicked,
  min(place) FILTER (n_clicked > 0)::INTEGER AS first_click
FROM placed GROUP BY visitor, session
"""

NEXT_SEARCH_SQL = VISITOR_SEARCHES_SQL + """
SELECT last_term AS term, term AS next_term, count(*) AS n_steps, count(DISTINCT visitor) AS n_visitors,
  count(*) / sum(count(*)) OVER (PARTITION BY last_term) AS share
FROM placed WHERE NOT begins AND last_term <> term GROUP BY last_term, term
"""

EXPOSURE_FREQUENCY_SQL = VISITOR_SEARCHES_SQL + """,
showings AS (
  SELECT visitor, aduserid, vs.arrival_ts, seq, count(shared.click_a_1) > 0 AS hit
  FROM vs JOIN imps USING (seq) JOIN shared USING (seq, ad_index) GROUP BY visitor, aduserid, vs.arrival_ts, seq
),
nths AS (SELECT *, row_number() OVER (PARTITION BY visitor, aduserid ORDER BY arrival_ts, seq)::INTEGER AS nth FROM showings)
SELECT aduserid, nth, count(*) AS n_shown, count(*) FILTER (hit) AS n_clicked FROM nths GROUP BY aduserid, nth
"""
