"""Log files decoded once into a stored table of typed records, bucketed by search id.

Jobs on the table split no lines and parse no JSON. As a search's records lie in one bucket with the
clicks that name its id, attribution by slot needs no shuffle either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.functions import ads_json as J
from adtrail.functions.fields import field, join_fields, payload, plain_int, time_value
from adtrail.operators import attribution as A
from adtrail.plans.logs import DECODED_LOG_LINES_SQL, decoded_logs
from adtrail.streaming.runner import new_run_dir

BUCKETS = 64
#: Tasks that write the records of one search id: a broken client may send the same id with every search.
WRITERS = 8
COLUMNS = ("kind", "seq", "ad_index", "arrival_ts", "sid", "infoid", "pos", "slot", "stime_ms", "bid", "price", "fields")
TYPES = {"kind": "string", "ad_index": "int", "sid": "string", "infoid": "string", "pos": "string", "slot": "string",
         "stime_ms": "bigint", "bid": "bigint", "price": "bigint", "fields": "array<string>"}


def _record(**values: Column) -> Column:
    return F.struct(*(values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in TYPES.items()))


def typed_records(decoded: DataFrame) -> DataFrame:
    """One row per valid search, impression and click of decoded log lines; see COLUMNS.

    `fields` has a record's own texts: fields 0 to 24 of a search, the nine values of an impression,
    and all fields of a click. Copies of a line give copies of its rows.
    """
    kind, sid = F.col("kind"), field("fields", L.SEARCH_SID)
    search = _record(kind=F.lit(L.KIND_SEARCH), sid=sid, stime_ms=time_value(field("fields", L.SEARCH_STIME)), fields=F.slice("fields", 1, L.N_SEARCH_CARRIED))
    shown = F.transform(J.ad_structs("ads"), lambda ad, i: _record(
        kind=F.lit(L.KIND_IMPRESSION), ad_index=i, sid=sid, infoid=ad["infoid"], pos=ad["pos"], slot=ad["slot"],
        bid=plain_int(ad["bid"]), price=plain_int(ad["price"]), fields=F.array(*(ad[k] for k in L.AD_KEYS))))
    click_a = _record(kind=kind, sid=field("fields", L.CLICK_A_SID), infoid=field("fields", L.CLICK_A_INFOID),
                      pos=field("fields", L.CLICK_A_POS), slot=field("fields", L.CLICK_A_SLOT), fields=F.col("fields"))
    click_b = _record(kind=kind, sid=field("fields", L.CLICK_B_SID), infoid=field("fields", L.CLICK_B_INFOID), fields=F.col("fields"))
    records = F.when((kind == L.KIND_SEARCH) & F.col("reason").isNull(), F.concat(F.array(search), F.filter(shown, lambda r: r["slot"] != "")))
    records = records.when(kind == L.KIND_CLICK_A, F.array(click_a)).when(kind == L.KIND_CLICK_B, F.array(click_b))
    return decoded.select("seq", "arrival_ts", F.explode(records).alias("r")).select("seq", "arrival_ts", "r.*").select(*COLUMNS)


def store_records(records: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> None:
    """Write typed records, each once, as `table` with its files under `path`, in buckets by sid."""
    split = records.withColumn("_part", F.pmod(F.xxhash64("seq"), F.lit(WRITERS))).repartition("sid", "_part")
    unique = split.dropDuplicates(["sid", "_part", "kind", "seq", "ad_index"]).drop("_part")
    unique.write.bucketBy(buckets, "sid").option("path", path).saveAsTable(table)


def stored_attribution(records: DataFrame) -> DataFrame:
    """Slot attribution of a stored table, with the rows and columns of batch_attribution_job for its lines."""
    is_search, is_imp = F.col("kind") == L.KIND_SEARCH, F.col("kind") == L.KIND_IMPRESSION
    # The records of one line, at most as many as its list has ads, meet the fields that they share.
    own = F.when(~is_search, F.struct("kind", "ad_index", "pos", "slot", "infoid", "fields"))
    lines = records.where(F.col("kind") != L.KIND_CLICK_B).groupBy("sid", "seq", "arrival_ts").agg(
        F.max(F.when(is_search, F.col("fields"))).alias("search"), F.collect_list(own).alias("records"))
    rows = lines.select("sid", F.struct("arrival_ts", "seq").alias("ord"), "search", F.inline("records"))
    ad = {name: F.when(is_imp, F.get("fields", F.lit(L.AD_KEYS.index(name)))).alias(name) for name in ("adtype", "aduserid", "price", "bid")}
    click = {name: F.when(~is_imp, payload("fields", at)).alias(name) for name, at in (("p1", L.CLICK_A_PAYLOAD_1), ("p2", L.CLICK_A_PAYLOAD_2))}
    line = F.when(is_imp, join_fields(F.array_join("search", L.SEP), F.array_join("fields", L.SEP)))
    rows = rows.select("kind", "ad_index", "sid", "pos", "slot", "infoid", "ord", F.get("search", F.lit(L.SEARCH_STIME)).alias("stime"),
                       *ad.values(), *click.values(), line.alias("imp_line"))
    return A.attribute(rows, A.SLOT_KEY).select(*A.SLOT_KEY, "infoid", "stime", "click_a_1", "click_a_2", "detail")


def log_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All log files decoded into a stored table of typed records, read back by its name."""
    table = f"log_records_{uuid.uuid4().hex[:12]}"
    store_records(typed_records(decoded_logs(spark, data_dir)), table, new_run_dir(spark, "log-store"))
    return spark.table(table).select(*COLUMNS)


# Reference SQL (DuckDB dialect).
LOG_STORE_SQL = DECODED_LOG_LINES_SQL + r""",
s AS (SELECT *, CASE WHEN regexp_full_match(f[7], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(f[7]) AS BIGINT) END AS ms FROM dec WHERE kind = 'search' AND reason IS NULL)
SELECT 'search' AS kind, seq, NULL::INTEGER AS ad_index, arrival_ts, f[6] AS sid, NULL AS infoid, NULL AS pos, NULL AS slot, ms AS stime_ms,
  NULL::BIGINT AS bid, NULL::BIGINT AS price, f[1:25] AS fields FROM s
UNION ALL SELECT 'impression', seq, ad_index::INTEGER, arrival_ts, sid, infoid, pos, slot, NULL,
  CASE WHEN regexp_full_match(bid, '[0-9]+') THEN TRY_CAST(bid AS BIGINT) END, CASE WHEN regexp_full_match(price, '[0-9]+') THEN TRY_CAST(price AS BIGINT) END,
  [adtype, aduserid, subid, infoid, bid, price, q, pos, slot] FROM imps
UNION ALL SELECT 'click_a', seq, NULL, arrival_ts, f[13], f[17], f[21], f[22], NULL, NULL, NULL, f FROM dec WHERE kind = 'click_a'
UNION ALL SELECT 'click_b', seq, NULL, arrival_ts, f[23], f[19], NULL, NULL, NULL, NULL, NULL, f FROM dec WHERE kind = 'click_b'
"""
