"""Metrics and reports over the attributed log set.

Reports that end in a handful of rows (hours, buckets, a top-k) compute their totals as
one-row aggregates and attach them as scalar subqueries, so no report gathers its input
in one task and no join is needed for a total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from adtrail import layout as L
from adtrail.functions.fields import epoch_ms, event_time, field, floor_time, head_cutoff as cutoff_expr, plain_int, time_value
from adtrail.operators import attribution as A
from adtrail.operators import decode as D
from adtrail.plans.batch_jobs import attribute_two_feeds, batch_attribution_job, slot_attribution
from adtrail.plans.logs import DECODED_LOG_LINES_SQL, ITEM_ATTRIBUTION_SQL, SLOT_ATTRIBUTION_SQL, decoded_logs, log_lines
from adtrail.plans.records import reject_malformed


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    The aggregate is a scalar subquery (one struct value), so no join is planned.
    """
    packed = total.select(F.struct(*total.columns).alias("_t")).scalar()
    return df.withColumn("_t", packed).select(
        *df.columns, *[F.col("_t")[c].alias(c) for c in total.columns]
    )


def timed_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the batch attribution whose stime is a time, with t (epoch ms)."""
    rows = batch_attribution_job(spark, data_dir)
    return rows.withColumn("t", time_value("stime")).filter(F.col("t").isNotNull())


def key_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric search time of each attributed row; rows without a readable time dropped."""
    rows = timed_attribution(spark, data_dir)
    return rows.select("sid", "pos", "slot", "t", event_time("t").alias("event_ts"), "detail")


def event_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, least and greatest search time among the attributed rows, compared as numbers."""
    rows = timed_attribution(spark, data_dir)
    return rows.agg(F.count("t").alias("n_timed"), F.min("t").alias("lo"), F.max("t").alias("hi"))


def head_slice(spark: SparkSession, data_dir: str, divisor: int = 10) -> DataFrame:
    """Attributed rows in the earliest tenth of the observed time span (not of the rows).

    The bounds are a one-row aggregate broadcast back to the rows, so the slice needs no
    analytic window holding all rows in one partition.
    """
    rows = timed_attribution(spark, data_dir)
    bounds = rows.agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    bounds = bounds.withColumn("cutoff", cutoff_expr("lo", "hi", divisor))
    out = with_total(rows, bounds).filter((F.col("t") >= F.col("lo")) & (F.col("t") <= F.col("cutoff")))
    return out.select("sid", "pos", "slot", "t", "detail")


def filter_time_range(
    spark: SparkSession, data_dir: str, lo: int | None = 1762160400000, hi: int | None = 1762164000000
) -> DataFrame:
    """Attributed rows whose search time lies in [lo, hi]; a bound of None does not restrict."""
    rows = timed_attribution(spark, data_dir)
    if lo is not None:
        rows = rows.filter(F.col("t") >= F.lit(lo))
    if hi is not None:
        rows = rows.filter(F.col("t") <= F.lit(hi))
    return rows.select("sid", "pos", "slot", "t", "detail")


def filter_clicked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed impressions (item key, both feeds) that received a click A or a click B."""
    rows = attribute_two_feeds(spark, data_dir)
    return rows.filter(F.col("click_a_1").isNotNull() | F.col("click_b_1").isNotNull()).select(
        "sid", "infoid", "click_a_1", "click_b_1", "detail"
    )


def impression_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed impressions and clicked impressions, per feed and in all."""
    rows = attribute_two_feeds(spark, data_dir)
    a = F.col("click_a_1").isNotNull()
    b = F.col("click_b_1").isNotNull()
    return rows.agg(
        F.count("*").alias("n_rows"), F.count_if(a).alias("n_click_a"), F.count_if(b).alias("n_click_b"),
        F.count_if(a | b).alias("n_clicked"),
    )


def _valid_timed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    s = D.valid_searches(decoded_logs(spark, data_dir))
    s = s.select("seq", "source", "arrival_ts", time_value(field("fields", L.SEARCH_STIME)).alias("t"))
    return s.filter(F.col("t").isNotNull()).dropDuplicates(["seq"])


def head_cutoff(spark: SparkSession, data_dir: str, divisor: int = 10) -> DataFrame:
    """Per log file: least and greatest search time and the time closing the earliest tenth."""
    s = _valid_timed_searches(spark, data_dir)
    g = s.groupBy("source").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    return g.withColumn("cutoff", cutoff_expr("lo", "hi", divisor))


def late_search_report(spark: SparkSession, data_dir: str, threshold_s: float = 600.0) -> DataFrame:
    """Per hour of arrival: timed searches, those arriving more than `threshold_s` after their time, and the largest lag."""
    s = _valid_timed_searches(spark, data_dir)
    s = s.withColumn("lag_s", (epoch_ms("arrival_ts") - F.col("t")).cast("double") / 1000.0)
    return s.groupBy(floor_time("arrival_ts", 3600).alias("hour")).agg(
        F.count("*").alias("n_timed"), F.count_if(F.col("lag_s") > threshold_s).alias("n_late"),
        F.max("lag_s").alias("max_lag_s"),
    )


def _ctr(n_clicked: str = "n_clicked", n_imp: str = "n_imp"):
    return (F.col(n_clicked) / F.col(n_imp)).cast("double").alias("ctr")


def ctr_by_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate of every item over the slot attribution."""
    rows = batch_attribution_job(spark, data_dir)
    g = rows.groupBy("infoid").agg(F.count("*").alias("n_imp"), F.count("click_a_1").alias("n_clicked"))
    return g.select("infoid", "n_imp", "n_clicked", _ctr())


def ctr_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicked impressions, click-through rate and distinct items per advertiser.

    The count of distinct items is an exact two-level aggregate: Spark groups by
    (advertiser, item) first, so the advertiser holding a tenth of all ads is spread over
    its items before the final per-advertiser count.
    """
    rows = slot_attribution(spark, data_dir)
    g = rows.groupBy("aduserid").agg(
        F.count("*").alias("n_imp"), F.count("click_a_1").alias("n_clicked"),
        F.count_distinct("infoid").alias("n_items"),
    )
    return g.select("aduserid", "n_imp", "n_clicked", _ctr(), "n_items")


def ctr_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate per (slot, pos) text pair."""
    rows = batch_attribution_job(spark, data_dir)
    g = rows.groupBy("slot", "pos").agg(F.count("*").alias("n_imp"), F.count("click_a_1").alias("n_clicked"))
    return g.select("slot", "pos", "n_imp", "n_clicked", _ctr())


def clicked_spend_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser: clicked impressions, the sum of their integer prices, and prices that are not integers."""
    rows = slot_attribution(spark, data_dir).filter(F.col("click_a_1").isNotNull())
    rows = rows.withColumn("p", plain_int("price"))
    return rows.groupBy("aduserid").agg(
        F.count("*").alias("n_clicked"), F.sum("p").alias("spend"), F.count_if(F.col("p").isNull()).alias("n_bad_price"),
    )


def top_clicked_ads(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k items with the most clicked impressions, ties by item ascending, ranked 1..k.

    orderBy + limit plans a distributed top-k (each task keeps its best k); the rank is
    numbered over those k rows only.
    """
    rows = batch_attribution_job(spark, data_dir).filter(F.col("click_a_1").isNotNull())
    g = rows.groupBy("infoid").agg(F.count("*").alias("n_clicked"))
    top = g.orderBy(F.col("n_clicked").desc(), F.col("infoid").asc()).limit(k)
    w = Window.orderBy(F.col("n_clicked").desc(), F.col("infoid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "infoid", "n_clicked")


DELAY_BUCKETS = (("before", None, 0.0), ("0-10", 0.0, 10.0), ("10-60", 10.0, 60.0), ("60-360", 60.0, 360.0), ("360+", 360.0, None))


def click_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the time from an impression's arrival to its attributed click's arrival."""
    rows = slot_attribution(spark, data_dir).filter(F.col("click_a_ord").isNotNull())
    delay = (F.unix_micros(F.col("click_a_ord.arrival_ts")) - F.unix_micros(F.col("imp_ord.arrival_ts"))) / 1e6
    bucket = None
    for name, lo, hi in DELAY_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (delay >= lo)
        if hi is not None:
            cond = cond & (delay < hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    g = rows.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"))
    # The share is taken over the bucket counts themselves (at most five rows).
    return g.select("bucket", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def attribution_delay_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser: how long after an impression its attributed click arrives, with exact percentiles.

    Delays are ranked inside each minute of delay, after a count of the minutes before it, so the
    largest advertiser's delays are ranked by many tasks.
    """
    rows = slot_attribution(spark, data_dir).filter(F.col("click_a_ord").isNotNull())
    delay = F.unix_micros(F.col("click_a_ord.arrival_ts")) - F.unix_micros(F.col("imp_ord.arrival_ts"))
    rows = rows.select("aduserid", delay.alias("us")).withColumn("minute", F.floor(F.col("us") / 60e6))
    values = rows.groupBy("aduserid", "minute", "us").agg(F.count("*").alias("n"))
    own = Window.partitionBy("aduserid")
    minutes = values.groupBy("aduserid", "minute").agg(F.sum("n").alias("here")).select(
        "aduserid", "minute", F.sum("here").over(own).alias("total"),
        (F.sum("here").over(own.orderBy("minute")) - F.col("here")).alias("before"),
    )
    in_minute = F.sum("n").over(Window.partitionBy("aduserid", "minute").orderBy("us"))
    ranked = values.withColumn("rank", in_minute).join(minutes, ["aduserid", "minute"])
    rank, total, seconds = F.col("before") + F.col("rank"), F.col("total"), F.col("us") / 1e6

    def percentile(p: int):
        return F.min(F.when(rank * 100 >= total * p, seconds)).alias(f"p{p}_s")

    def share_under(limit: int):
        return (F.sum(F.when(F.abs(seconds) < limit, F.col("n")).otherwise(0)) / F.sum("n")).alias(f"share_{limit}")

    return ranked.groupBy("aduserid").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("us") < 0, F.col("n")).otherwise(0)).alias("n_before"),
        *map(percentile, (50, 90, 99)), F.max(seconds).alias("max_s"), *map(share_under, (100, 360)),
    )


def repeated_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression keys with more than one click A record: count and seconds from first to last.

    One aggregation per key over impressions and clicks read in one pass, no join: the
    distinct click records (copies count once), their first and last arrival, and whether
    the key has an impression.  The distinct count groups by (key, seq) first, so a hot
    key is spread over its records.
    """
    from adtrail.plans.logs import log_keyed_records

    recs = log_keyed_records(spark, data_dir, feeds=(L.KIND_CLICK_A,))
    is_click = F.col("kind") == L.KIND_CLICK_A
    g = recs.groupBy(*A.SLOT_KEY).agg(
        F.count_distinct(F.when(is_click, F.col("seq"))).alias("n_clicks"),
        F.min(F.when(is_click, F.col("arrival_ts"))).alias("_first"),
        F.max(F.when(is_click, F.col("arrival_ts"))).alias("_last"),
        F.max((F.col("kind") == L.KIND_IMPRESSION).cast("int")).alias("_has_imp"),
    )
    g = g.filter((F.col("_has_imp") == 1) & (F.col("n_clicks") >= 2))
    return g.select(
        *A.SLOT_KEY, "n_clicks",
        ((F.unix_micros("_last") - F.unix_micros("_first")) / 1e6).alias("span_s"),
    )


def orphan_click_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: click A records and those whose key has no impression anywhere.

    One pass, no join: per (key, hour) the distinct click records and whether an
    impression of the key arrived in that hour; the key's impression flag is then taken
    over its few hour rows (a window over one key's hours, not its records), and the
    clicks are summed per hour.
    """
    from adtrail.plans.logs import log_keyed_records

    recs = log_keyed_records(spark, data_dir, feeds=(L.KIND_CLICK_A,))
    is_click = F.col("kind") == L.KIND_CLICK_A
    per_hour = recs.groupBy(*A.SLOT_KEY, floor_time("arrival_ts", 3600).alias("hour")).agg(
        F.count_distinct(F.when(is_click, F.col("seq"))).alias("n"),
        F.max((F.col("kind") == L.KIND_IMPRESSION).cast("int")).alias("imp_here"),
    )
    key_hours = Window.partitionBy(*A.SLOT_KEY)
    per_hour = per_hour.withColumn("orphan", F.max("imp_here").over(key_hours) == 0)
    g = per_hour.filter(F.col("n") > 0).groupBy("hour").agg(
        F.sum("n").cast("bigint").alias("n_clicks"),
        F.sum(F.when(F.col("orphan"), F.col("n")).otherwise(0)).cast("bigint").alias("n_orphans"),
    )
    return g.withColumn("orphan_rate", (F.col("n_orphans") / F.col("n_clicks")).cast("double"))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival: records by kind, attributed impressions and clicked impressions."""
    recs = D.classify(log_lines(spark, data_dir)).select(
        "seq", "arrival_ts", "kind"
    ).dropDuplicates(["seq"])
    kinds = recs.groupBy(floor_time("arrival_ts", 3600).alias("hour")).agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{n}") for k, n in (
            (L.KIND_SEARCH, "search"), (L.KIND_CLICK_A, "click_a"), (L.KIND_CLICK_B, "click_b"),
            (L.KIND_MALFORMED, "malformed"))]
    )
    att = slot_attribution(spark, data_dir)
    imps = att.groupBy(floor_time(F.col("imp_ord.arrival_ts"), 3600).alias("hour")).agg(
        F.count("*").alias("n_imp"), F.count("click_a_1").alias("n_clicked")
    )
    out = kinds.join(imps, "hour", "left")
    return out.select(
        "hour", "n_search", "n_click_a", "n_click_b", "n_malformed",
        F.coalesce("n_imp", F.lit(0)).cast("bigint").alias("n_imp"),
        F.coalesce("n_clicked", F.lit(0)).cast("bigint").alias("n_clicked"),
    )


def malformed_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected log lines per file and reason, with the least seq as an example."""
    rej = reject_malformed(spark, data_dir)
    return rej.groupBy("source", "reason").agg(F.count("*").alias("n"), F.min("seq").alias("example_seq"))


def _record_sids(spark: SparkSession, data_dir: str) -> DataFrame:
    d = D.classify(log_lines(spark, data_dir))
    sid = (
        F.when(F.col("kind") == L.KIND_SEARCH, field("fields", L.SEARCH_SID))
        .when(F.col("kind") == L.KIND_CLICK_A, field("fields", L.CLICK_A_SID))
        .when(F.col("kind") == L.KIND_CLICK_B, field("fields", L.CLICK_B_SID))
    )
    return d.select("seq", "kind", sid.alias("sid")).filter(F.col("sid").isNotNull()).dropDuplicates(["seq"])


def hot_key_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k search ids carried by the most records, with their share of all records that have a sid."""
    recs = _record_sids(spark, data_dir)
    g = recs.groupBy("sid").agg(
        F.count("*").alias("n_records"), F.count_if(F.col("kind") == L.KIND_SEARCH).alias("n_searches")
    )
    top = g.orderBy(F.col("n_records").desc(), F.col("sid").asc()).limit(k)
    # The total comes from the per-sid counts, so the shuffle feeding them is reused.
    total = g.agg(F.sum("n_records").alias("_total"))
    return with_total(top, total).select(
        "sid", "n_records", "n_searches", (F.col("n_records") / F.col("_total")).alias("share")
    )


def ads_per_search_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid searches per number of ads in their list, and the impressions they give."""
    s = D.valid_searches(decoded_logs(spark, data_dir)).select(
        "seq", F.size("ad_list").cast("int").alias("n_ads"),
        F.size(F.filter("ad_list", lambda a: a["slot"] != F.lit(""))).alias("n_imp"),
    ).dropDuplicates(["seq"])
    return s.groupBy("n_ads").agg(F.count("*").alias("n_searches"), F.sum("n_imp").cast("bigint").alias("n_impressions"))


def sid_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search ids held by two or more search records, with their impressions and time span."""
    d = decoded_logs(spark, data_dir).filter(F.col("kind") == L.KIND_SEARCH)
    d = d.withColumn("ad_list", F.when(F.col("reason").isNull(), D.J.ad_structs("ads")))
    s = d.select(
        "seq", "arrival_ts", field("fields", L.SEARCH_SID).alias("sid"),
        F.coalesce(F.size(F.filter("ad_list", lambda a: a["slot"] != F.lit(""))), F.lit(0)).alias("n_imp"),
    ).dropDuplicates(["seq"])
    g = s.groupBy("sid").agg(
        F.count("*").alias("n_searches"), F.sum("n_imp").cast("bigint").alias("n_impressions"),
        F.min("arrival_ts").alias("first_ts"), F.max("arrival_ts").alias("last_ts"),
    )
    return g.filter(F.col("n_searches") >= 2)


# Reference SQL (DuckDB dialect).
_S = SLOT_ATTRIBUTION_SQL
_I = ITEM_ATTRIBUTION_SQL
_P = DECODED_LOG_LINES_SQL
_TIME = "CASE WHEN regexp_full_match(trim(stime), '[+-]?[0-9]+') THEN TRY_CAST(trim(stime) AS BIGINT) END"
_TIMED = _S + f", timed AS (SELECT *, {_TIME} AS t FROM slot_attr WHERE {_TIME} IS NOT NULL)\n"

KEY_BY_EVENT_TIME_SQL = _TIMED + "SELECT sid, pos, slot, t, make_timestamp(t * 1000) AS event_ts, detail FROM timed"

EVENT_TIME_BOUNDS_SQL = _TIMED + "SELECT count(t) AS n_timed, min(t) AS lo, max(t) AS hi FROM timed"

HEAD_SLICE_SQL = _TIMED + """,
b AS (SELECT min(t) AS lo, max(t) AS hi FROM timed),
c AS (SELECT lo, hi, lo + trunc((hi - lo) / 10)::BIGINT AS cutoff FROM b)
SELECT sid, pos, slot, t, detail FROM timed, c WHERE t >= lo AND t <= cutoff
"""

FILTER_TIME_RANGE_SQL = _TIMED + """
SELECT sid, pos, slot, t, detail FROM timed WHERE t >= 1762160400000 AND t <= 1762164000000
"""

FILTER_CLICKED_SQL = _I + """
SELECT sid, infoid, click_a_1, click_b_1,
  imp_line || chr(1) || coalesce(click_a_1, '-') || chr(1) || coalesce(click_a_2, '-') || chr(1)
    || coalesce(click_b_1, '-') || chr(1) || coalesce(click_b_2, '-') AS detail
FROM item_attr WHERE click_a_1 IS NOT NULL OR click_b_1 IS NOT NULL
"""

IMPRESSION_CLICK_COUNTS_SQL = _I + """
SELECT count(*) AS n_rows, count(click_a_1) AS n_click_a, count(click_b_1) AS n_click_b,
  count(*) FILTER (WHERE click_a_1 IS NOT NULL OR click_b_1 IS NOT NULL) AS n_clicked
FROM item_attr
"""

_SEARCH_TIMES = _P + f""",
st AS (SELECT seq, source, arrival_ts, {_TIME.replace('stime', 'f[7]')} AS t FROM dec
       WHERE kind = 'search' AND reason IS NULL AND {_TIME.replace('stime', 'f[7]')} IS NOT NULL)
"""

HEAD_CUTOFF_SQL = _SEARCH_TIMES + """
SELECT source, min(t) AS lo, max(t) AS hi, min(t) + trunc((max(t) - min(t)) / 10)::BIGINT AS cutoff FROM st GROUP BY source
"""

LATE_SEARCH_REPORT_SQL = _SEARCH_TIMES + """,
lags AS (SELECT *, (epoch_us(arrival_ts) // 1000 - t)::DOUBLE / 1000.0 AS lag_s FROM st)
SELECT date_trunc('hour', arrival_ts) AS hour, count(*) AS n_timed, count(*) FILTER (WHERE lag_s > 600) AS n_late,
  max(lag_s) AS max_lag_s
FROM lags GROUP BY 1
"""

CTR_BY_AD_SQL = _S + """
SELECT infoid, count(*) AS n_imp, count(click_a_1) AS n_clicked, count(click_a_1) / count(*) AS ctr FROM slot_attr GROUP BY infoid
"""

CTR_BY_ADVERTISER_SQL = _S + """
SELECT aduserid, count(*) AS n_imp, count(click_a_1) AS n_clicked, count(click_a_1) / count(*) AS ctr,
  count(DISTINCT infoid) AS n_items
FROM slot_attr GROUP BY aduserid
"""

CTR_BY_POSITION_SQL = _S + """
SELECT slot, pos, count(*) AS n_imp, count(click_a_1) AS n_clicked, count(click_a_1) / count(*) AS ctr FROM slot_attr GROUP BY slot, pos
"""

CLICKED_SPEND_BY_ADVERTISER_SQL = _S + """
SELECT aduserid, count(*) AS n_clicked,
  sum(CASE WHEN regexp_full_match(price, '[0-9]+') THEN price::BIGINT END)::BIGINT AS spend,
  count(*) FILTER (WHERE NOT regexp_full_match(price, '[0-9]+')) AS n_bad_price
FROM slot_attr WHERE click_a_1 IS NOT NULL GROUP BY aduserid
"""

TOP_CLICKED_ADS_SQL = _S + """
SELECT (row_number() OVER (ORDER BY n_clicked DESC, infoid))::INTEGER AS rank, infoid, n_clicked
FROM (SELECT infoid, count(*) AS n_clicked FROM slot_attr WHERE click_a_1 IS NOT NULL GROUP BY infoid)
ORDER BY n_clicked DESC, infoid LIMIT 100
"""

CLICK_DELAY_PROFILE_SQL = _S + """,
d AS (SELECT (epoch_us(click_arrival_ts) - epoch_us(imp_arrival_ts)) / 1e6 AS delay FROM slot_attr WHERE click_seq IS NOT NULL),
b AS (SELECT CASE WHEN delay < 0 THEN 'before' WHEN delay < 10 THEN '0-10' WHEN delay < 60 THEN '10-60'
                  WHEN delay < 360 THEN '60-360' ELSE '360+' END AS bucket FROM d)
SELECT bucket, count(*) AS n, count(*) / (SELECT count(*) FROM b) AS share FROM b GROUP BY bucket
"""

REPEATED_CLICK_REPORT_SQL = _P + """
SELECT sid, pos, slot, count(*) AS n_clicks, (epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts))) / 1e6 AS span_s
FROM clicks_a c WHERE EXISTS (SELECT 1 FROM imps i WHERE i.sid = c.sid AND i.pos = c.pos AND i.slot = c.slot)
GROUP BY sid, pos, slot HAVING count(*) >= 2
"""

ORPHAN_CLICK_RATE_BY_HOUR_SQL = _P + """,
m AS (SELECT c.arrival_ts, NOT EXISTS (SELECT 1 FROM imps i WHERE i.sid = c.sid AND i.pos = c.pos AND i.slot = c.slot) AS orphan
      FROM clicks_a c)
SELECT date_trunc('hour', arrival_ts) AS hour, count(*) AS n_clicks, count(*) FILTER (WHERE orphan) AS n_orphans,
  (count(*) FILTER (WHERE orphan)) / count(*) AS orphan_rate
FROM m GROUP BY 1
"""

HOURLY_TRAFFIC_SQL = _S + """,
k AS (SELECT date_trunc('hour', arrival_ts) AS hour,
  count(*) FILTER (WHERE kind = 'search') AS n_search, count(*) FILTER (WHERE kind = 'click_a') AS n_click_a,
  count(*) FILTER (WHERE kind = 'click_b') AS n_click_b, count(*) FILTER (WHERE kind = 'malformed') AS n_malformed
  FROM dec GROUP BY 1),
a AS (SELECT date_trunc('hour', imp_arrival_ts) AS hour, count(*) AS n_imp, count(click_a_1) AS n_clicked FROM slot_attr GROUP BY 1)
SELECT k.hour, n_search, n_click_a, n_click_b, n_malformed, coalesce(n_imp, 0) AS n_imp, coalesce(n_clicked, 0) AS n_clicked
FROM k LEFT JOIN a USING (hour)
"""

MALFORMED_BY_REASON_SQL = _P + """
SELECT source, reason, count(*) AS n, min(seq) AS example_seq FROM dec WHERE reason IS NOT NULL GROUP BY source, reason
"""

HOT_KEY_REPORT_SQL = _P + """,
s AS (SELECT kind, CASE kind WHEN 'search' THEN f[6] WHEN 'click_a' THEN f[13] WHEN 'click_b' THEN f[23] END AS sid FROM dec
      WHERE kind <> 'malformed')
SELECT sid, count(*) AS n_records, count(*) FILTER (WHERE kind = 'search') AS n_searches,
  count(*) / (SELECT count(*) FROM s) AS share
FROM s GROUP BY sid ORDER BY n_records DESC, sid LIMIT 20
"""

ADS_PER_SEARCH_HISTOGRAM_SQL = _P + """
SELECT len(d.ads)::INTEGER AS n_ads, count(*) AS n_searches,
  sum((SELECT count(*) FROM imps i WHERE i.seq = d.seq))::BIGINT AS n_impressions
FROM dec d WHERE d.kind = 'search' AND d.reason IS NULL GROUP BY 1
"""

SID_COLLISION_REPORT_SQL = _P + """
SELECT d.f[6] AS sid, count(*) AS n_searches, sum((SELECT count(*) FROM imps i WHERE i.seq = d.seq))::BIGINT AS n_impressions,
  min(d.arrival_ts) AS first_ts, max(d.arrival_ts) AS last_ts
FROM dec d WHERE d.kind = 'search' GROUP BY 1 HAVING count(*) >= 2
"""


def window_click_loss(spark: SparkSession, data_dir: str, sizes_s: tuple[int, ...] = (100, 360)) -> DataFrame:
    """How many clicked impression keys a tumbling-window attribution loses, per window size.

    For every (sid, pos, slot) with an impression: clicked_whole when any click A record of
    the key exists in the whole log set; clicked_in_window when one exists in the window of
    the key's earliest impression.  A key is lost when it is clicked in the whole set but
    not in that window (its click came a window later, or earlier).  One pass for all
    sizes and no join: per (size, key, window) the first impression and the click count,
    then per (size, key) the window of the first impression.
    """
    from adtrail.plans.logs import log_keyed_records

    recs = log_keyed_records(spark, data_dir, feeds=(L.KIND_CLICK_A,)).select(
        *A.SLOT_KEY, "kind", "arrival_ts", "ord", "ad_index")
    # Every record once per window size: one pass over the input for all sizes.
    recs = recs.select("*", F.explode(F.array(*[F.lit(s) for s in sizes_s])).alias("window_s"))
    us = F.unix_micros("arrival_ts")
    window = us - F.pmod(us, F.col("window_s").cast("long") * 1_000_000)
    is_imp = F.col("kind") == L.KIND_IMPRESSION
    per_window = recs.groupBy("window_s", *A.SLOT_KEY, window.alias("w")).agg(
        F.min(F.when(is_imp, F.struct("ord", "ad_index"))).alias("first_imp"),
        F.count_if(F.col("kind") == L.KIND_CLICK_A).alias("n_click"),
    )
    per_key = per_window.groupBy("window_s", *A.SLOT_KEY).agg(
        F.min("first_imp").alias("first_imp"),
        F.min_by(F.col("n_click") > 0, F.col("first_imp")).alias("clicked_in_window"),
        (F.sum("n_click") > 0).alias("clicked_whole"),
    ).filter(F.col("first_imp").isNotNull())
    out = per_key.groupBy(F.col("window_s").cast("int").alias("window_s")).agg(
        F.count("*").alias("n_keys"),
        F.count_if("clicked_whole").alias("n_clicked_whole"),
        F.count_if("clicked_in_window").alias("n_clicked_in_window"),
        F.count_if(F.col("clicked_whole") & ~F.col("clicked_in_window")).alias("n_lost"),
    )
    return out.withColumn("lost_share", F.try_divide("n_lost", "n_clicked_whole").cast("double"))


WINDOW_CLICK_LOSS_SQL = _P + """,
recs AS (
  SELECT sid, pos, slot, 'impression' AS kind, arrival_ts, seq, ad_index FROM imps
  UNION ALL SELECT sid, pos, slot, 'click_a', arrival_ts, seq, NULL FROM clicks_a
),
sizes AS (SELECT unnest([100, 360]) AS s),
first_imp AS (
  SELECT s, sid, pos, slot, arg_min(epoch_us(arrival_ts) // (s * 1000000), (arrival_ts, seq, ad_index)) AS w
  FROM recs, sizes WHERE kind = 'impression' GROUP BY s, sid, pos, slot
),
per_key AS (
  SELECT f.s, f.sid, f.pos, f.slot,
    EXISTS (SELECT 1 FROM clicks_a c WHERE c.sid = f.sid AND c.pos = f.pos AND c.slot = f.slot) AS clicked_whole,
    EXISTS (SELECT 1 FROM clicks_a c WHERE c.sid = f.sid AND c.pos = f.pos AND c.slot = f.slot
            AND epoch_us(c.arrival_ts) // (f.s * 1000000) = f.w) AS clicked_in_window
  FROM first_imp f
)
SELECT s AS window_s, count(*) AS n_keys, count(*) FILTER (WHERE clicked_whole) AS n_clicked_whole,
  count(*) FILTER (WHERE clicked_in_window) AS n_clicked_in_window,
  count(*) FILTER (WHERE clicked_whole AND NOT clicked_in_window) AS n_lost,
  (count(*) FILTER (WHERE clicked_whole AND NOT clicked_in_window)) / (count(*) FILTER (WHERE clicked_whole)) AS lost_share
FROM per_key GROUP BY s
"""

ATTRIBUTION_DELAY_SQL = _S + """, delays AS (
  SELECT aduserid, (epoch_us(click_arrival_ts) - epoch_us(imp_arrival_ts)) / 1e6 AS d FROM slot_attr WHERE click_seq IS NOT NULL
)
SELECT aduserid, count(*) AS n, count(*) FILTER (d < 0) AS n_before, quantile_disc(d, 0.5) AS p50_s,
  quantile_disc(d, 0.9) AS p90_s, quantile_disc(d, 0.99) AS p99_s, max(d) AS max_s,
  count(*) FILTER (abs(d) < 100) / count(*) AS share_100, count(*) FILTER (abs(d) < 360) / count(*) AS share_360
FROM delays GROUP BY aduserid
"""
