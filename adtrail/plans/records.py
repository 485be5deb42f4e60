"""Record-level views of the log set: one output row per record, line or impression.

Copies of a record (equal rows sharing a seq) are removed after the view is projected to
its own columns, so the deduplication shuffle moves only those columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.functions import ads_json as J
from adtrail.functions.fields import field
from adtrail.operators import decode as D
from adtrail.plans.logs import DECODED_LOG_LINES_SQL, MESSAGE_LINES_SQL, decoded_logs, log_lines, table_path
from adtrail.sources import logs as S
from adtrail.sources import messages as M
from adtrail.streaming.runner import new_run_dir


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field count and kind of every record, as the jobs route records by field count alone."""
    d = D.classify(log_lines(spark, data_dir))
    return d.select("seq", "n_fields", "kind").dropDuplicates(["seq"])


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record split into its wire fields, trailing empty fields removed."""
    d = D.classify(log_lines(spark, data_dir))
    return d.select("seq", "n_fields", "fields").dropDuplicates(["seq"])


def rejected_lines(decoded: DataFrame, strict: bool = False) -> DataFrame:
    """Rejected lines with their reason.  With strict=True the first rejected line fails the job."""
    rej = D.rejected(decoded)
    if strict:
        rej = rej.withColumn(
            "reason",
            F.raise_error(F.concat(F.lit("rejected log line ("), F.col("reason"), F.lit("): "), F.col("line"))),
        )
    return rej


def reject_malformed(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every log line that cannot yield a record, with the reason: field_count, bad_json or missing_ad_key.

    The lines are written to a quarantine table of this run and read back from it.
    """
    rej = rejected_lines(decoded_logs(spark, data_dir), strict=strict)
    quarantine = new_run_dir(spark, "quarantine")
    write_quarantine(rej.select("seq", "source", "reason", "line").dropDuplicates(["seq"]), quarantine)
    return spark.read.schema("seq bigint, source string, line string, reason string").parquet(quarantine).select("seq", "source", "reason", "line")


def write_quarantine(rejected: DataFrame, path: str, mode: str = "append") -> None:
    """Write rejected lines with their reasons to a quarantine table, partitioned by reason."""
    rejected.write.mode(mode).partitionBy("reason").parquet(path)


def json_ad_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid search's ad list as an array of nine named text fields per ad."""
    s = D.valid_searches(decoded_logs(spark, data_dir))
    return s.select(
        "seq", field("fields", L.SEARCH_SID).alias("sid"), F.col("ad_list").alias("ads")
    ).dropDuplicates(["seq"])


def json_array_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of elements in each 26-field line's JSON list, 0 when it is not a JSON array."""
    d = D.classify(log_lines(spark, data_dir)).filter(F.col("kind") == L.KIND_SEARCH)
    return d.select(
        "seq", J.json_array_size(field("fields", L.SEARCH_AD_LIST)).cast("int").alias("n_ads")
    ).dropDuplicates(["seq"])


def explode_ad_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One impression row per ad with a non-empty slot of every valid search."""
    imp = D.impressions(decoded_logs(spark, data_dir), keep=("seq",))
    return imp.select(
        "seq", "ad_index", "sid", "stime", "search_fields", *L.AD_KEYS
    ).dropDuplicates(["seq", "ad_index"])


def key_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attribution key (sid, pos, slot) of every impression and click A record."""
    recs = D.keyed_records(decoded_logs(spark, data_dir), keep=("seq",), feeds=(L.KIND_CLICK_A,))
    return recs.select("seq", "ad_index", "kind", "sid", "pos", "slot").dropDuplicates(["seq", "ad_index"])


def key_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item key (sid, infoid) of every impression, click A and click B record."""
    recs = D.keyed_records(decoded_logs(spark, data_dir), keep=("seq",), feeds=(L.KIND_CLICK_A, L.KIND_CLICK_B))
    return recs.select("seq", "ad_index", "kind", "sid", "infoid").dropDuplicates(["seq", "ad_index"])


def encode_detail_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every impression, unmatched, as a 38-field detail line with '-' for the four payloads."""
    imp = D.impressions(decoded_logs(spark, data_dir), keep=("seq",))
    nul = F.lit(None).cast("string")
    return imp.select(
        "seq", "ad_index", D.encode_detail(F.col("imp_line"), nul, nul, nul, nul).alias("detail")
    ).dropDuplicates(["seq", "ad_index"])


def scan_text_logs(spark: SparkSession, data_dir: str, sources: Iterable[str] | None = None) -> DataFrame:
    """Lines of the chosen log files (all by default), search and click files as one set."""
    return S.scan_text_logs(S.read_log_lines(spark, table_path(data_dir, "log_lines")), sources)


def unique_messages(messages: DataFrame) -> DataFrame:
    """Each message record once (copies are equal in topic, partition and offset)."""
    return messages.dropDuplicates(list(M.RECORD_ID))


def split_payload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message value split into its lines, with the record's place and the line's index."""
    msgs = unique_messages(M.read_messages(spark, table_path(data_dir, "feed_messages")))
    return M.split_payload_lines(msgs)


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """File lines and message lines as one set of lines with their origin and order."""
    files = S.read_log_lines(spark, table_path(data_dir, "log_lines")).dropDuplicates(["seq"]).select(
        F.lit("file").alias("origin"), "seq",
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("int").alias("line_index"), "arrival_ts", "line",
    )
    msgs = split_payload_lines(spark, data_dir).select(
        F.col("topic").alias("origin"), F.lit(None).cast("bigint").alias("seq"), "partition", "offset",
        "line_index", F.col("timestamp").alias("arrival_ts"), "line",
    )
    return files.unionByName(msgs)


# Reference SQL (DuckDB dialect) for the record views, decoding log_lines independently.
_P = DECODED_LOG_LINES_SQL

SCAN_TEXT_LOGS_SQL = "SELECT DISTINCT seq, source, arrival_ts, line FROM log_lines"

SPLIT_FIELDS_SQL = _P + "SELECT seq, n_fields::INTEGER AS n_fields, f AS fields FROM dec"

CLASSIFY_RECORDS_SQL = _P + "SELECT seq, n_fields::INTEGER AS n_fields, kind FROM dec"

REJECT_MALFORMED_SQL = _P + "SELECT seq, source, reason, line FROM dec WHERE reason IS NOT NULL"

JSON_ARRAY_SIZE_SQL = _P + """
SELECT seq, (CASE WHEN json_valid(f[26]) AND json_type(f[26]) = 'ARRAY' THEN json_array_length(f[26]) ELSE 0 END)::INTEGER AS n_ads
FROM dec WHERE kind = 'search'
"""

JSON_AD_FIELDS_SQL = _P + """,
all_ads AS (
  SELECT seq, ad_index, {'adtype': coalesce(json_extract_string(e, '$.adtype'), 'null'),
    'aduserid': coalesce(json_extract_string(e, '$.aduserid'), 'null'),
    'subid': coalesce(json_extract_string(e, '$.subid'), 'null'),
    'infoid': coalesce(json_extract_string(e, '$.infoid'), 'null'),
    'bid': coalesce(json_extract_string(e, '$.bid'), 'null'),
    'price': coalesce(json_extract_string(e, '$.price'), 'null'),
    'q': coalesce(json_extract_string(e, '$.q'), 'null'),
    'pos': coalesce(json_extract_string(e, '$.pos'), 'null'),
    'slot': coalesce(json_extract_string(e, '$.slot'), 'null')} AS ad
  FROM imp_raw
)
SELECT d.seq, d.f[6] AS sid, coalesce((SELECT list(a.ad ORDER BY a.ad_index) FROM all_ads a WHERE a.seq = d.seq), []) AS ads
FROM dec d WHERE d.kind = 'search' AND d.reason IS NULL
"""

EXPLODE_AD_LIST_SQL = _P + """
SELECT seq, ad_index::INTEGER AS ad_index, sid, stime, search_fields, adtype, aduserid, subid, infoid, bid, price, q, pos, slot
FROM imps
"""

KEY_BY_SLOT_SQL = _P + """
SELECT seq, ad_index::INTEGER AS ad_index, 'impression' AS kind, sid, pos, slot FROM imps
UNION ALL
SELECT seq, NULL::INTEGER, 'click_a', sid, pos, slot FROM clicks_a
"""

KEY_BY_ITEM_SQL = _P + """
SELECT seq, ad_index::INTEGER AS ad_index, 'impression' AS kind, sid, infoid FROM imps
UNION ALL SELECT seq, NULL::INTEGER, 'click_a', sid, infoid FROM clicks_a
UNION ALL SELECT seq, NULL::INTEGER, 'click_b', sid, infoid FROM clicks_b
"""

ENCODE_DETAIL_LINE_SQL = _P + """
SELECT seq, ad_index::INTEGER AS ad_index, imp_line || repeat(chr(1) || '-', 4) AS detail FROM imps_l
"""

SPLIT_PAYLOAD_LINES_SQL = MESSAGE_LINES_SQL + "SELECT * FROM msg_lines"

UNION_STREAMS_SQL = MESSAGE_LINES_SQL + """
SELECT 'file' AS origin, seq, NULL::INTEGER AS partition, NULL::BIGINT AS "offset", NULL::INTEGER AS line_index, arrival_ts, line
FROM (SELECT DISTINCT seq, arrival_ts, line FROM log_lines)
UNION ALL
SELECT topic, NULL::BIGINT, partition, "offset", line_index, timestamp, line FROM msg_lines
"""
