"""Shared plan fragments over a folder of log tables.

Each query entry point takes (spark, data_dir), where data_dir holds log_lines.parquet,
feed_messages.parquet and token_lines.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.operators import decode as D
from adtrail.sources import logs as S

LOG_KEEP = ("seq", "arrival_ts", "source", "ord")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than cores over all cores.

    Decoding is CPU-bound (splitting lines, parsing JSON); a small table stored in a
    few row groups would otherwise be decoded by a few tasks.  A large input already
    has at least as many splits as cores and is left as it is, with no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # a Spark Connect session exposes neither; leave the input as it is
        return df
    return df.repartition(cores) if splits < cores else df


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-line table with its order column."""
    return S.with_log_order(spread(S.read_log_lines(spark, table_path(data_dir, "log_lines"))))


def decoded_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line decoded: fields, n_fields, kind, ads and reason (copies kept)."""
    return D.decode(log_lines(spark, data_dir))


def log_keyed_records(spark: SparkSession, data_dir: str, feeds=(L.KIND_CLICK_A,)) -> DataFrame:
    """Impressions and clicks of log_lines, with seq, arrival_ts, source and ord kept."""
    return D.keyed_records(decoded_logs(spark, data_dir), keep=LOG_KEEP, feeds=feeds)


# Reference SQL (DuckDB dialect) that decodes log_lines independently of the Spark code:
# a WITH prefix defining `lines` (each record once), `dec` (fields, kind, reason),
# `imps` (impressions), `clicks_a` and `clicks_b`.  Queries' reference SQL appends to it.
# Decoding of a `lines` CTE (seq, arrival_ts, source, line) that must precede it.
DECODE_LINES_SQL = r"""
split AS (
  SELECT *, string_split(regexp_replace(line, chr(1) || '+$', ''), chr(1)) AS f FROM lines
),
typed AS (
  SELECT *, len(f) AS n_fields,
    CASE len(f) WHEN 26 THEN 'search' WHEN 24 THEN 'click_a' WHEN 53 THEN 'click_b' ELSE 'malformed' END AS kind,
    CASE WHEN len(f) = 26 AND json_valid(f[26]) AND json_type(f[26]) = 'ARRAY'
         THEN json_extract(f[26], '$[*]') END AS ads
  FROM split
),
dec AS (
  SELECT *,
    CASE
      WHEN kind = 'malformed' THEN 'field_count'
      WHEN kind = 'search' AND (ads IS NULL OR NOT coalesce(list_bool_and(
             list_transform(ads, lambda e: json_type(e) IN ('OBJECT', 'NULL'))), true)) THEN 'bad_json'
      WHEN kind = 'search' AND NOT coalesce(list_bool_and(list_transform(ads, lambda e: json_type(e) = 'OBJECT'
             AND list_has_all(json_keys(e), ['adtype','aduserid','subid','infoid','bid','price','q','pos','slot']))), true)
        THEN 'missing_ad_key'
    END AS reason
  FROM typed
),
imp_raw AS (
  SELECT seq, arrival_ts, source, f, i - 1 AS ad_index, ads[i] AS e
  FROM (SELECT *, unnest(generate_series(1, len(ads))) AS i FROM dec WHERE kind = 'search' AND reason IS NULL)
),
imps AS (
  SELECT seq, arrival_ts, source, ad_index, f[6] AS sid, f[7] AS stime, f[1:25] AS search_fields,
    coalesce(json_extract_string(e, '$.adtype'), 'null') AS adtype,
    coalesce(json_extract_string(e, '$.aduserid'), 'null') AS aduserid,
    coalesce(json_extract_string(e, '$.subid'), 'null') AS subid,
    coalesce(json_extract_string(e, '$.infoid'), 'null') AS infoid,
    coalesce(json_extract_string(e, '$.bid'), 'null') AS bid,
    coalesce(json_extract_string(e, '$.price'), 'null') AS price,
    coalesce(json_extract_string(e, '$.q'), 'null') AS q,
    coalesce(json_extract_string(e, '$.pos'), 'null') AS pos,
    coalesce(json_extract_string(e, '$.slot'), 'null') AS slot
  FROM imp_raw
  WHERE coalesce(json_extract_string(e, '$.slot'), 'null') <> ''
),
imps_l AS (
  SELECT *, array_to_string(search_fields, chr(1)) || chr(1) ||
    concat_ws(chr(1), adtype, aduserid, subid, infoid, bid, price, q, pos, slot) AS imp_line
  FROM imps
),
clicks_a AS (
  SELECT seq, arrival_ts, source, line, f[13] AS sid, f[21] AS pos, f[22] AS slot, f[17] AS infoid,
    nullif(f[11], '-') AS p1, nullif(f[12], '-') AS p2
  FROM dec WHERE kind = 'click_a'
),
clicks_b AS (
  SELECT seq, arrival_ts, source, line, f[23] AS sid, f[19] AS infoid,
    nullif(f[29], '-') AS p1, nullif(f[52], '-') AS p2
  FROM dec WHERE kind = 'click_b'
)
"""

DECODED_LOG_LINES_SQL = (
    "WITH lines AS (SELECT DISTINCT seq, arrival_ts, source, line FROM log_lines),\n" + DECODE_LINES_SQL
)

# Message lines: records once, value split on LF, one trailing CR removed, empty pieces dropped.
MESSAGE_LINES_SQL = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, value FROM feed_messages
),
pieces AS (
  SELECT topic, partition, "offset", timestamp,
    list_filter(list_transform(string_split(decode(value), chr(10)), lambda p: regexp_replace(p, chr(13) || '$', '')),
                lambda p: p <> '') AS ls
  FROM msgs
),
msg_lines AS (
  SELECT topic, partition, "offset", (i - 1)::INTEGER AS line_index, timestamp, ls[i] AS line
  FROM (SELECT *, unnest(generate_series(1, len(ls))) AS i FROM pieces)
)
"""

# Message lines decoded: seq numbers lines in (topic, partition, offset, line_index) order, so
# (arrival_ts, seq) is the message order (timestamp, topic, partition, offset, line_index).
DECODED_MESSAGE_LINES_SQL = MESSAGE_LINES_SQL + """,
lines AS (
  SELECT row_number() OVER (ORDER BY topic, partition, "offset", line_index) AS seq, timestamp AS arrival_ts,
    topic AS source, line, partition, "offset", line_index
  FROM msg_lines
),
""" + DECODE_LINES_SQL

# The slot attribution in reference SQL: a CTE `slot_attr` to append to the prefix.
SLOT_ATTRIBUTION_SQL = DECODED_LOG_LINES_SQL + r""",
imp_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sid, pos, slot ORDER BY arrival_ts, seq, ad_index) AS rn
                 FROM imps_l) WHERE rn = 1
),
click_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sid, pos, slot ORDER BY arrival_ts DESC, seq DESC) AS rn
                 FROM clicks_a) WHERE rn = 1
),
slot_attr AS (
  SELECT i.sid, i.pos, i.slot, i.infoid, i.stime, i.aduserid, i.price, i.arrival_ts AS imp_arrival_ts,
    c.arrival_ts AS click_arrival_ts, c.seq AS click_seq, c.p1 AS click_a_1, c.p2 AS click_a_2,
    i.imp_line || chr(1) || coalesce(c.p1, '-') || chr(1) || coalesce(c.p2, '-') || chr(1) || '-' || chr(1) || '-' AS detail
  FROM imp_first i LEFT JOIN click_last c USING (sid, pos, slot)
)
"""

# The item attribution with both feeds in reference SQL: a CTE `item_attr`.
ITEM_ATTRIBUTION_SQL = DECODED_LOG_LINES_SQL + r""",
imp_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sid, infoid ORDER BY arrival_ts, seq, ad_index) AS rn
                 FROM imps_l) WHERE rn = 1
),
a_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sid, infoid ORDER BY arrival_ts DESC, seq DESC) AS rn
                 FROM clicks_a) WHERE rn = 1
),
b_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sid, infoid ORDER BY arrival_ts DESC, seq DESC) AS rn
                 FROM clicks_b) WHERE rn = 1
),
item_attr AS (
  SELECT i.sid, i.infoid, i.pos, i.slot, i.stime, a.p1 AS click_a_1, a.p2 AS click_a_2, b.p1 AS click_b_1, b.p2 AS click_b_2,
    i.imp_line AS imp_line
  FROM imp_first i LEFT JOIN a_last a USING (sid, infoid) LEFT JOIN b_last b USING (sid, infoid)
)
"""
