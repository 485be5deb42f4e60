"""Rows of the two-sink batch and scores of clicks, on a small made-up log."""

import datetime as dt
import math

import pytest
from conftest import sf_dir
from test_stream_runner import T0, click, search

from adtrail.plans.anomaly import click_anomaly_scoring
from adtrail.streaming import jobs as J


def test_each_sink_gets_the_rows_that_its_filter_keeps(spark):
    rows = J.tumbling_attribution_job(spark, sf_dir("sf0.001")).collect()
    sent = J.sink_fanout(spark, sf_dir("sf0.001")).collect()
    timed = sorted(r.detail for r in rows if r.stime.strip().lstrip("+-").isdigit())
    clicked = sorted(r.detail for r in rows if r.click_a_1 is not None)
    assert timed and clicked
    assert sorted(r.line for r in sent if r.sink == "files") == timed
    assert sorted(r.line for r in sent if r.sink == "topic") == clicked


def test_click_scores(spark, tmp_path):
    lines = [
        (0, search("one", "i")), (60, click("one", "i", "p")),  # an ordinary click
        (130, click("one", "i", "p")),  # the second within ten minutes, in a later one
        (0, search("shared", "i")), (9, search("shared", "j")), (700, click("shared", "i", "p")),
        (50, click("none", "i", "p")),  # no search has its sid
        (300, search("late", "i")), (290, click("late", "i", "p")),  # before its impression
    ]
    rows = [(seq, T0 + dt.timedelta(seconds=s), "f", line) for seq, (s, line) in enumerate(lines)]
    table = spark.createDataFrame([*rows, rows[1]], "seq long, arrival_ts timestamp, source string, line string")
    table.write.parquet(str(tmp_path / "log_lines.parquet"))
    scores = {r.seq: r.score for r in click_anomaly_scoring(spark, str(tmp_path)).collect()}
    signals = {1: 0.0, 2: 0.4, 5: 1.0, 6: 0.7, 8: 0.3}
    assert scores == pytest.approx({seq: 1 - math.exp(-z) for seq, z in signals.items()})
