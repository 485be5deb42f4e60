"""Keyed views of the log set: deduplication, ordered lists, means and orphan clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.functions.fields import field, floor_time, plain_int
from adtrail.operators import attribution as A
from adtrail.operators import decode as D
from adtrail.operators import keyed as K
from adtrail.plans.logs import DECODED_LOG_LINES_SQL, decoded_logs, log_keyed_records


def _narrow_keyed(spark: SparkSession, data_dir: str, key, feeds) -> DataFrame:
    """Keyed records reduced to key, kind, identity and order, each record once."""
    recs = log_keyed_records(spark, data_dir, feeds=feeds)
    return recs.select(*key, "kind", "seq", "ad_index", "arrival_ts", "ord").dropDuplicates(
        ["seq", "ad_index"]
    )


def pick_one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (sid, pos, slot): the earliest impression, the latest click A and the counts of each."""
    r = _narrow_keyed(spark, data_dir, A.SLOT_KEY, (L.KIND_CLICK_A,))
    is_imp = F.col("kind") == L.KIND_IMPRESSION
    is_click = F.col("kind") == L.KIND_CLICK_A
    g = r.groupBy(*A.SLOT_KEY).agg(
        F.min(F.when(is_imp, F.struct("ord", "ad_index"))).alias("_imp"),
        F.max(F.when(is_click, F.col("ord"))).alias("_click"),
        F.count_if(is_imp).alias("n_imp"),
        F.count_if(is_click).alias("n_click"),
    )
    return g.select(
        *A.SLOT_KEY,
        F.col("_imp.ord.seq").alias("imp_seq"),
        F.col("_imp.ad_index").alias("imp_ad_index"),
        F.col("_click.seq").alias("click_seq"),
        "n_imp",
        "n_click",
    )


def collect_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (sid, pos, slot): every impression and click A record in order, duplicates included.

    Lists are sorted per (key, hour of arrival) first, then concatenated by hour, so a
    hot key's sort is spread over its hours.  Replayed copies of a record are equal in
    order and member, so the per-hour set removes them; distinct records always stay.
    """
    r = log_keyed_records(spark, data_dir, feeds=(L.KIND_CLICK_A,))
    member = F.struct(F.col("kind"), F.col("seq"), F.col("ad_index"))
    order = F.struct(F.col("ord"), F.col("ad_index"))
    return K.ordered_list(r, A.SLOT_KEY, order, member, bucket=floor_time("arrival_ts", 3600), out="members",
                          distinct=True)


def merge_lists_by_key(spark: SparkSession, data_dir: str, pane_seconds: int = 60) -> DataFrame:
    """Per (sid, infoid): the record seqs of each 60-second pane, pane lists concatenated in pane order."""
    r = log_keyed_records(spark, data_dir, feeds=(L.KIND_CLICK_A, L.KIND_CLICK_B))
    order = F.struct(F.col("ord"), F.col("ad_index"))
    return K.ordered_list(
        r, A.ITEM_KEY, order, F.col("seq"), bucket=floor_time("arrival_ts", pane_seconds), out="seqs", distinct=True
    )


def flatten_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sid: the item lists of its searches concatenated in arrival order, unreadable lists skipped."""
    d = decoded_logs(spark, data_dir).filter(F.col("kind") == L.KIND_SEARCH)
    d = d.withColumn("ad_list", F.when(F.col("reason").isNull(), D.J.ad_structs("ads")))
    searches = d.select(
        "seq",
        "arrival_ts",
        "ord",
        field("fields", L.SEARCH_SID).alias("sid"),
        F.transform(F.filter("ad_list", lambda a: a["slot"] != F.lit("")), lambda a: a["infoid"]).alias("items"),
    ).dropDuplicates(["seq"])
    # Per (sid, hour): the count of searches and the sorted lists of the readable ones;
    # then per sid: the counts summed and the hour lists concatenated in hour order.
    per_hour = searches.groupBy("sid", floor_time("arrival_ts", 3600).alias("_b")).agg(
        F.count("*").alias("_n"),
        F.array_sort(F.collect_list(F.when(F.col("items").isNotNull(), F.struct("ord", "items")))).alias("_l"),
    )
    per_hour = per_hour.select("sid", "_b", "_n", F.flatten(F.transform("_l", lambda x: x["items"])).alias("_items"))
    per_sid = per_hour.groupBy("sid").agg(
        F.sum("_n").cast("bigint").alias("n_searches"),
        F.array_sort(F.collect_list(F.struct(F.col("_b").alias("b"), F.col("_items").alias("l")))).alias("_p"),
    )
    return per_sid.select(
        "sid", "n_searches", F.flatten(F.transform("_p", lambda x: x["l"])).alias("items")
    )


def _unique_impressions(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    imp = D.impressions(decoded_logs(spark, data_dir), keep=("seq",))
    return imp.select("seq", "ad_index", *cols).dropDuplicates(["seq", "ad_index"])


def integer_mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser: count and sum of integer bids and their truncated integer mean."""
    imp = _unique_impressions(spark, data_dir, "aduserid", "bid").withColumn("b", plain_int("bid"))
    g = imp.filter(F.col("b").isNotNull()).groupBy("aduserid").agg(
        F.count("*").alias("n"), F.sum("b").alias("total")
    )
    return g.select("aduserid", "n", "total", K.truncated_mean(F.col("total"), F.col("n")).alias("mean_bid"))


def filter_project(spark: SparkSession, data_dir: str, adtype: str = "5") -> DataFrame:
    """Items shown with the given ad type: a filter on one attribute and a projection to the name."""
    imp = D.impressions(decoded_logs(spark, data_dir))
    return imp.filter(F.col("adtype") == F.lit(adtype)).select("infoid").distinct()


def combine_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser, a caller-defined combine of its integer bids: count, sum, least and greatest."""
    imp = _unique_impressions(spark, data_dir, "aduserid", "bid").withColumn("b", plain_int("bid"))
    imp = imp.filter(F.col("b").isNotNull())
    create = lambda v: F.struct(F.lit(1).cast("bigint").alias("n"), v.alias("s"), v.alias("lo"), v.alias("hi"))
    merge = lambda a, b: F.struct(
        (a["n"] + b["n"]).alias("n"), (a["s"] + b["s"]).alias("s"),
        F.least(a["lo"], b["lo"]).alias("lo"), F.greatest(a["hi"], b["hi"]).alias("hi"),
    )
    out = K.fold_by_key(imp, ("aduserid",), F.col("b"), merge, F.xxhash64("seq", "ad_index"), create)
    return out.select(
        "aduserid", F.col("combined.n").alias("n"), F.col("combined.s").alias("total"),
        F.col("combined.lo").alias("min_bid"), F.col("combined.hi").alias("max_bid"),
    )


def drop_orphan_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click A records that the slot attribution discards: no impression anywhere has their key."""
    dec = decoded_logs(spark, data_dir)
    clicks = D.click_a_records(dec, keep=("seq", "line"))
    orphans = A.orphan_clicks(clicks, D.impressions(dec), A.SLOT_KEY)
    return orphans.select("seq", "sid", "pos", "slot", "infoid", "line").dropDuplicates(["seq"])


# Reference SQL (DuckDB dialect).
_P = DECODED_LOG_LINES_SQL

_SLOT_RECORDS = _P + """,
slot_recs AS (
  SELECT sid, pos, slot, 'impression' AS kind, seq, ad_index::INTEGER AS ad_index, arrival_ts FROM imps
  UNION ALL SELECT sid, pos, slot, 'click_a', seq, NULL::INTEGER, arrival_ts FROM clicks_a
)
"""

PICK_ONE_PER_KEY_SQL = _SLOT_RECORDS + """
SELECT sid, pos, slot,
  arg_min(seq, (arrival_ts, seq, ad_index)) FILTER (WHERE kind = 'impression') AS imp_seq,
  arg_min(ad_index, (arrival_ts, seq, ad_index)) FILTER (WHERE kind = 'impression') AS imp_ad_index,
  arg_max(seq, (arrival_ts, seq)) FILTER (WHERE kind = 'click_a') AS click_seq,
  count(*) FILTER (WHERE kind = 'impression') AS n_imp,
  count(*) FILTER (WHERE kind = 'click_a') AS n_click
FROM slot_recs GROUP BY sid, pos, slot
"""

COLLECT_BY_KEY_SQL = _SLOT_RECORDS + """
SELECT sid, pos, slot, list({'kind': kind, 'seq': seq, 'ad_index': ad_index} ORDER BY arrival_ts, seq, ad_index NULLS FIRST) AS members
FROM slot_recs GROUP BY sid, pos, slot
"""

MERGE_LISTS_BY_KEY_SQL = _P + """,
item_recs AS (
  SELECT sid, infoid, seq, ad_index, arrival_ts FROM imps
  UNION ALL SELECT sid, infoid, seq, NULL, arrival_ts FROM clicks_a
  UNION ALL SELECT sid, infoid, seq, NULL, arrival_ts FROM clicks_b
)
SELECT sid, infoid, list(seq ORDER BY arrival_ts, seq, ad_index NULLS FIRST) AS seqs FROM item_recs GROUP BY sid, infoid
"""

FLATTEN_LISTS_SQL = _P + """,
search_lists AS (
  SELECT d.seq, d.arrival_ts, d.f[6] AS sid,
    CASE WHEN d.reason IS NULL THEN coalesce((SELECT list(i.infoid ORDER BY i.ad_index) FROM imps i WHERE i.seq = d.seq), []) END AS items
  FROM dec d WHERE d.kind = 'search'
)
SELECT sid, count(*) AS n_searches,
  coalesce(flatten(list(items ORDER BY arrival_ts, seq) FILTER (WHERE items IS NOT NULL)), []) AS items
FROM search_lists GROUP BY sid
"""

INTEGER_MEAN_BY_KEY_SQL = _P + """
SELECT aduserid, count(*) AS n, sum(bid::BIGINT)::BIGINT AS total, (sum(bid::BIGINT) // count(*))::BIGINT AS mean_bid
FROM imps WHERE regexp_full_match(bid, '[0-9]+') GROUP BY aduserid
"""

FILTER_PROJECT_SQL = _P + "SELECT DISTINCT infoid FROM imps WHERE adtype = '5'"

COMBINE_BY_KEY_SQL = _P + """
SELECT aduserid, count(*) AS n, sum(bid::BIGINT)::BIGINT AS total, min(bid::BIGINT) AS min_bid, max(bid::BIGINT) AS max_bid
FROM imps WHERE regexp_full_match(bid, '[0-9]+') GROUP BY aduserid
"""

DROP_ORPHAN_CLICKS_SQL = _P + """
SELECT c.seq, c.sid, c.pos, c.slot, c.infoid, c.line FROM clicks_a c
WHERE NOT EXISTS (SELECT 1 FROM imps i WHERE i.sid = c.sid AND i.pos = c.pos AND i.slot = c.slot)
"""
