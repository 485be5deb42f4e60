"""Message topics: records of several topics whose values hold one or more lines.

Input tables have the Kafka source's columns: key, value (binary), topic, partition,
offset, timestamp, timestampType.  A record may be delivered twice; the copies are equal
in (topic, partition, offset).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ("topic", "partition", "offset")
LINE_ID = ("topic", "partition", "offset", "line_index")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a message table (Parquet) with the Kafka source's columns."""
    return spark.read.parquet(path)


def kafka_source_options(bootstrap_servers: str, topics: Iterable[str], starting_offsets: str = "earliest",
                         **extra: str) -> dict[str, str]:
    """Options for spark.readStream.format("kafka") that subscribe to `topics`."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    opts.update(extra)
    return opts


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str],
                      min_partitions: int | None = None, **extra: str) -> DataFrame:
    """Subscribe to topics on a Kafka cluster (needs the spark-sql-kafka package).

    `min_partitions` splits the topic partitions' offset ranges so that decoding uses at
    least that many tasks even when the topics have fewer partitions.
    """
    if min_partitions:
        extra["minPartitions"] = str(min_partitions)
    return spark.readStream.format("kafka").options(**kafka_source_options(bootstrap_servers, topics, **extra)).load()


def value_text(value: Column | str = "value") -> Column:
    """A message value decoded as UTF-8 text."""
    v = F.col(value) if isinstance(value, str) else value
    return F.decode(v, "UTF-8")


def select_topics(messages: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    if topics is None:
        return messages
    return messages.filter(F.col("topic").isin(list(topics)))


def topic_texts(messages: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """Each record's value as text, the message key dropped."""
    return select_topics(messages, topics).select(
        "topic", "partition", "offset", "timestamp", value_text().alias("text")
    )


def payload_pieces(text: Column) -> Column:
    """The lines of a value: split on '\\n', one trailing '\\r' removed per piece, empty pieces dropped."""
    pieces = F.transform(F.split(text, "\n", -1), lambda p: F.regexp_replace(p, "\r\\z", ""))
    return F.filter(pieces, lambda p: p != F.lit(""))


def split_payload_lines(messages: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per line of every record: topic, partition, offset, line_index, timestamp, line, and the record's `keep` columns.

    line_index is the line's 0-based place among the kept pieces.
    """
    return messages.select(
        "topic", "partition", "offset", "timestamp", *keep,
        F.posexplode(payload_pieces(value_text())).alias("line_index", "line"),
    ).select("topic", "partition", "offset", F.col("line_index").cast("int"), "timestamp", "line", *keep)


def message_lines(messages: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Message lines in the common line frame: arrival_ts, ord, the line identity and the record's `keep` columns."""
    df = split_payload_lines(messages, keep)
    return df.withColumn("arrival_ts", F.col("timestamp")).withColumn(
        "ord", F.struct(F.col("timestamp").alias("arrival_ts"), "topic", "partition", "offset", "line_index")
    )
