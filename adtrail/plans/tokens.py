"""Token demo jobs: tag tokens and reduce their values per key, in batch and in windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.functions import tokens as T
from adtrail.functions.fields import floor_time
from adtrail.operators import keyed as K
from adtrail.plans.logs import spread, table_path
from adtrail.sources.tokens import read_token_lines


def tag_tokens_of(lines: DataFrame) -> DataFrame:
    """One row per non-empty token: seq, arrival_ts, token_index, token, key, value."""
    t = lines.select("seq", "arrival_ts", F.posexplode(T.tokens("line")).alias("token_index", "token"))
    return t.select(
        "seq", "arrival_ts", F.col("token_index").cast("int"), "token",
        T.token_key("token").alias("key"), T.token_value("token").alias("value"),
        T.is_prefix("token").alias("is_pre"),
    )


def unique_token_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_token_lines(spark, table_path(data_dir, "token_lines")).dropDuplicates(["seq"])


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of the demo stream with its key and its prefix / suffix value."""
    return tag_tokens_of(unique_token_lines(spark, data_dir)).select("seq", "token_index", "token", "key", "value")


def concat_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token key over the whole stream: token count and values joined by '??' in stream order.

    Values are ordered per (key, minute) first and the minute lists concatenated, so the
    hot key's sort is spread over its minutes.
    """
    lines = spread(read_token_lines(spark, table_path(data_dir, "token_lines")))
    toks = tag_tokens_of(lines)
    order = F.struct("arrival_ts", "seq", "token_index")
    # Copies of a line share seq and token positions, so the per-minute set removes them.
    lists = K.ordered_list(toks, ("key",), order, F.col("value"), bucket=floor_time("arrival_ts", 60), out="values",
                           distinct=True)
    return lists.select(
        "key", F.size("values").cast("bigint").alias("n"), F.array_join("values", T.JOIN_SEP).alias("joined")
    )


# Reference SQL (DuckDB dialect): tokens of each distinct line.
TOKENS_SQL = """
WITH tl AS (SELECT DISTINCT seq, arrival_ts, line FROM token_lines),
toks AS (
  SELECT seq, arrival_ts, (i - 1)::INTEGER AS token_index, ts[i] AS token
  FROM (SELECT *, list_filter(string_split(line, 'w'), lambda t: t <> '') AS ts FROM tl),
       LATERAL (SELECT unnest(generate_series(1, len(ts))) AS i)
),
tagged AS (
  SELECT *, substr(token, 2) AS key,
    substr(token, 2) || CASE WHEN starts_with(token, '#') THEN 'pre' ELSE 'hou' END AS value
  FROM toks
)
"""

TAG_TOKENS_SQL = TOKENS_SQL + "SELECT seq, token_index, token, key, value FROM tagged"

CONCAT_BY_KEY_SQL = TOKENS_SQL + """
SELECT key, count(*) AS n, string_agg(value, '??' ORDER BY arrival_ts, seq, token_index) AS joined FROM tagged GROUP BY key
"""
