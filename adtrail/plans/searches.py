"""Jobs on searches as records of their own, also where many of them carry the same sid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.functions.fields import field, floor_time
from adtrail.operators import decode as D
from adtrail.plans.logs import DECODED_LOG_LINES_SQL, decoded_logs, log_keyed_records

SHOWN_AD = ("sid", "infoid", "pos", "slot")
#: Seconds that a click may be logged before the search that it belongs to.
EARLY_CLICK_S = 30
#: Clicks look for their impression inside slices of time, so that a hot key is spread over its slices.
SLICE_S = 600
SEARCH_TERM = 9


def clicks_with_impressions(records: DataFrame, early_s: int = EARLY_CLICK_S, slice_s: int = SLICE_S) -> DataFrame:
    """Each click A record with the latest impression of its ad up to `early_s` seconds after it.

    Returns click_seq, click_ts, p1, p2 and the impression's seq and ad_index; clicks without an
    impression are dropped. A slice of time starts from the last impression of the slices before it.
    """
    is_imp = F.col("kind") == L.KIND_IMPRESSION
    time = F.when(is_imp, F.col("arrival_ts")).otherwise(F.col("arrival_ts") + F.expr(f"INTERVAL {early_s} SECONDS"))
    events = records.select(
        *SHOWN_AD, time.alias("t"), floor_time(time, slice_s).alias("slice"),
        F.when(is_imp, F.struct("arrival_ts", "seq", "ad_index")).alias("imp"),
        F.when(~is_imp, F.struct(F.col("seq").alias("click_seq"), F.col("arrival_ts").alias("click_ts"), "p1", "p2")).alias("click"),
    )
    earlier = Window.partitionBy(*SHOWN_AD).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = events.groupBy(*SHOWN_AD, "slice").agg(F.max("imp").alias("imp")).withColumn("imp", F.max("imp").over(earlier))
    carried = slices.filter(F.col("imp").isNotNull()).select(*SHOWN_AD, F.col("slice").alias("t"), "slice", "imp")
    so_far = Window.partitionBy(*SHOWN_AD, "slice").orderBy("t")
    found = events.unionByName(carried, allowMissingColumns=True).withColumn("imp", F.max("imp").over(so_far))
    found = found.filter(F.col("click").isNotNull() & F.col("imp").isNotNull())
    return found.select("click.*", "imp.seq", "imp.ad_index").dropDuplicates(["click_seq"])


def shared_sid_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per impression, with the click A records that belong to it and no other.

    A click belongs to the latest impression of its (sid, infoid, pos, slot) that was logged up to
    30 seconds after it, so searches that share a broken client's sid keep their own clicks.
    """
    records = log_keyed_records(spark, data_dir)
    shown = records.filter(F.col("kind") == L.KIND_IMPRESSION).select("seq", "ad_index", F.struct(*SHOWN_AD, "imp_line").alias("imp"))
    clicks = clicks_with_impressions(records)
    clicks = clicks.select("seq", "ad_index", F.struct("click_ts", "click_seq", "p1", "p2").alias("click"))
    rows = shown.unionByName(clicks, allowMissingColumns=True).groupBy("seq", "ad_index").agg(
        F.max("imp").alias("imp"), F.count("click").alias("n_clicks"), F.max("click").alias("click")
    )
    nothing = F.lit(None).cast("string")
    return rows.select(
        "seq", "ad_index", *(F.col("imp")[c].alias(c) for c in SHOWN_AD), "n_clicks",
        F.col("click.p1").alias("click_a_1"), F.col("click.p2").alias("click_a_2"),
        D.encode_detail(F.col("imp.imp_line"), F.col("click.p1"), F.col("click.p2"), nothing, nothing).alias("detail"),
    )


def search_term(text: Column) -> Column:
    """Query text in lower case, with every run of white space as one space and none at the ends."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), r"(?U)\s+", " "), r"^ | \z", "")


def shown_ads(ad_list: str = "ad_list") -> Column:
    return F.filter(ad_list, lambda ad: ad["slot"] != "")


def search_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term: searches, searches without an impression, impressions and clicked impressions.

    Searches and their clicked impressions meet in one aggregation by record, without a join.
    """
    searches = D.valid_searches(decoded_logs(spark, data_dir))
    searches = searches.select("seq", search_term(field("fields", SEARCH_TERM)).alias("term"), F.size(shown_ads()).alias("n_imp"))
    clicked = shared_sid_attribution_job(spark, data_dir).filter(F.col("click_a_1").isNotNull()).select("seq", F.lit(1).alias("clicked"))
    rows = searches.unionByName(clicked, allowMissingColumns=True).groupBy("seq").agg(
        F.max("term").alias("term"), F.max("n_imp").alias("n_imp"), F.count("clicked").alias("n_clicked")
    )
    return rows.groupBy("term").agg(
        F.count("*").alias("n_searches"), F.count_if(F.col("n_imp") == 0).alias("n_no_ads"),
        F.sum("n_imp").alias("n_imp"), F.sum("n_clicked").alias("n_clicked"),
    )


def auction_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser and rival: searches that showed both, their share of the advertiser's searches, and how often it came first.

    Pairs come from the ad list of one search, which is as long as a result page, and are counted
    before they are shuffled. An advertiser paired with itself counts all of its searches.
    """
    searches = D.valid_searches(decoded_logs(spark, data_dir)).select(
        "seq", F.array_distinct(F.transform(shown_ads(), lambda ad: ad["aduserid"])).alias("advertisers")  # by first place
    ).dropDuplicates(["seq"])
    pairs = searches.select("advertisers", F.posexplode("advertisers").alias("place", "aduserid"))
    pairs = pairs.select("place", "aduserid", F.posexplode("advertisers").alias("rival_place", "rival"))
    counts = pairs.groupBy("aduserid", "rival").agg(
        F.count("*").alias("n_shared"), F.count_if(F.col("place") < F.col("rival_place")).alias("n_above")
    )
    own = F.max(F.when(F.col("aduserid") == F.col("rival"), F.col("n_shared"))).over(Window.partitionBy("aduserid"))
    rows = counts.withColumn("overlap", F.col("n_shared") / own).filter(F.col("aduserid") != F.col("rival"))
    return rows.select("aduserid", "rival", "n_shared", "overlap", "n_above")


# Reference SQL over log_lines (DuckDB dialect).
OWN_CLICKS_SQL = DECODED_LOG_LINES_SQL + """,
own AS (
  SELECT c.seq AS click_seq, c.arrival_ts AS click_ts, c.p1, c.p2, i.seq, i.ad_index,
    row_number() OVER (PARTITION BY c.seq ORDER BY i.arrival_ts DESC, i.seq DESC, i.ad_index DESC) AS rn
  FROM clicks_a c JOIN imps_l i USING (sid, infoid, pos, slot)
  WHERE i.arrival_ts <= c.arrival_ts + INTERVAL 30 SECONDS
),
per_imp AS (
  SELECT seq, ad_index, count(*) AS n_clicks, max(struct_pack(t := click_ts, s := click_seq, p1 := p1, p2 := p2)) AS c
  FROM own WHERE rn = 1 GROUP BY seq, ad_index
),
shared AS (
  SELECT i.seq, i.ad_index::INTEGER AS ad_index, i.sid, i.infoid, i.pos, i.slot, coalesce(n_clicks, 0) AS n_clicks,
    c.p1 AS click_a_1, c.p2 AS click_a_2,
    i.imp_line || chr(1) || coalesce(c.p1, '-') || chr(1) || coalesce(c.p2, '-') || chr(1) || '-' || chr(1) || '-' AS detail
  FROM imps_l i LEFT JOIN per_imp USING (seq, ad_index)
)
"""

SHARED_SID_ATTRIBUTION_SQL = OWN_CLICKS_SQL + "SELECT * FROM shared"

SEARCH_DEMAND_SQL = OWN_CLICKS_SQL + r""",
ads AS (SELECT seq, count(*) AS n_imp, count(click_a_1) AS n_clicked FROM shared GROUP BY seq)
SELECT regexp_replace(regexp_replace(lower(f[10]), '[\s\x0b\x{85}\pZ]+', ' ', 'g'), '^ | $', '', 'g') AS term,
  count(*) AS n_searches, count(*) - count(n_imp) AS n_no_ads,
  coalesce(sum(n_imp), 0)::BIGINT AS n_imp, coalesce(sum(n_clicked), 0)::BIGINT AS n_clicked
FROM dec LEFT JOIN ads USING (seq) WHERE kind = 'search' AND reason IS NULL GROUP BY term
"""

AUCTION_OVERLAP_SQL = DECODED_LOG_LINES_SQL + """,
part AS (SELECT seq, aduserid, min(ad_index) AS place FROM imps GROUP BY seq, aduserid),
alone AS (SELECT aduserid, count(*) AS n FROM part GROUP BY aduserid)
SELECT a.aduserid, b.aduserid AS rival, count(*) AS n_shared, count(*) / any_value(n) AS overlap,
  count(*) FILTER (a.place < b.place) AS n_above
FROM part a JOIN part b ON a.seq = b.seq AND a.aduserid <> b.aduserid JOIN alone ON alone.aduserid = a.aduserid
GROUP BY a.aduserid, b.aduserid
"""
