"""Sources: raw text log files, message values split into lines, topic options (rows made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.sources import logs as S
from adtrail.sources import messages as M


def test_read_text_logs_takes_a_list_of_files(spark, tmp_path):
    a, b = tmp_path / "search-000.log", tmp_path / "click-000.log"
    a.write_text("s1" + L.SEP + "x\n\nlast\n", encoding="utf-8")
    b.write_text("c1" + L.SEP + "y\n", encoding="utf-8")
    df = S.read_text_logs(spark, [str(a), str(b)])
    rows = sorted((r.source.rsplit("/", 1)[-1], r.line) for r in df.collect())
    assert rows == [("click-000.log", "c1" + L.SEP + "y"), ("search-000.log", ""),
                    ("search-000.log", "last"), ("search-000.log", "s1" + L.SEP + "x")]
    assert df.select("seq").distinct().count() == 4
    assert df.filter(F.col("arrival_ts").isNull()).count() == 0


def test_scan_text_logs_filters_sources_and_drops_copies(spark):
    t = dt.datetime(2025, 11, 3, 8, tzinfo=dt.timezone.utc)
    rows = [(1, t, "a.log", "x"), (1, t, "a.log", "x"), (2, t, "b.log", ""), (3, t, "c.log", "z")]
    df = spark.createDataFrame(rows, "seq long, arrival_ts timestamp, source string, line string")
    got = sorted(r.seq for r in S.scan_text_logs(df, ["a.log", "b.log"]).collect())
    assert got == [1, 2]


def test_message_values_split_into_lines(spark):
    t = dt.datetime(2025, 11, 3, 8, tzinfo=dt.timezone.utc)
    values = [b"l1\nl2\n", b"a\r\nb\r\n\r\n", b"", b"only", "café\n".encode()]
    rows = [("adlog.click", 0, i, t, 0, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, "
                                     "timestampType int, key binary, value binary")
    got = sorted((r.offset, r.line_index, r.line) for r in M.split_payload_lines(df).collect())
    assert got == [(0, 0, "l1"), (0, 1, "l2"), (1, 0, "a"), (1, 1, "b"), (3, 0, "only"), (4, 0, "café")]
    texts = {r.offset: r.text for r in M.topic_texts(df, ["adlog.click"]).collect()}
    assert texts[2] == "" and texts[0] == "l1\nl2\n"


def test_kafka_source_options():
    opts = M.kafka_source_options("broker:9092", ["adlog.search", "adlog.click"])
    assert opts["subscribe"] == "adlog.search,adlog.click"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"


def test_kafka_message_rows_have_no_key(spark):
    from adtrail.streaming.sinks import kafka_messages

    df = spark.createDataFrame([("d1",), ("dé2",)], "detail string")
    msgs = kafka_messages(df, "adlog.detail").collect()
    assert [m.key for m in msgs] == [None, None]
    assert [bytes(m.value).decode("utf-8") for m in msgs] == ["d1", "dé2"]
    assert {m.topic for m in msgs} == {"adlog.detail"}
