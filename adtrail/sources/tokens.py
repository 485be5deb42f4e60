"""The token demo stream: lines of tokens separated by lower-case 'w'.

Input tables have columns seq bigint, arrival_ts timestamp, line string; rows equal in
seq are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_token_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("seq", "arrival_ts", "line")
