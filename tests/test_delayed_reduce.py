"""Panes of a made-up token stream, one file per micro-batch, are emitted once and not before their time."""

import datetime as dt

import pytest

from adtrail.streaming import jobs as J
from adtrail.streaming.runner import new_run_dir

T0 = dt.datetime(2025, 11, 3, 8, 0, tzinfo=dt.timezone.utc)
SCHEMA = "seq long, arrival_ts timestamp, line string"
FILES = [[(1, 5.1, "#5w%4"), (2, 5.5, "%5")], [(3, 20, "#7")], [(4, 40, "%8")]]


def test_each_pane_is_emitted_once_after_its_delay(spark, tmp_path):
    folder, run_dir = str(tmp_path / "lines"), new_run_dir(spark, "delayed-test")

    def emitted(finish):
        lines = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        rows = J.run_delayed_reduce(spark, lines, run_dir, lateness_s=10, finish=finish).emitted_rows()
        return sorted((r.pane_start.second, r.key, r.joined) for r in rows.collect()) if rows else []

    def add(file):
        rows = [(seq, T0 + dt.timedelta(seconds=s), line) for seq, s, line in file]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)

    add(FILES[0])
    add(FILES[1])
    assert emitted(finish=False) == []  # time is 10 s, and the first pane waits until 17 s
    add(FILES[2])
    first = [(5, "4", "4hou"), (5, "5", "5pre??5hou")]
    assert emitted(finish=False) == first
    everything = [*first, (20, "7", "7pre"), (40, "8", "8hou")]
    assert emitted(finish=True) == everything
    assert emitted(finish=True) == everything
    add([(5, 90, "#9")])
    assert emitted(finish=True) == [*first, (20, "7", "7pre"), (30, "9", "9pre"), (40, "8", "8hou")]


def test_delay_must_be_whole_panes(spark):
    with pytest.raises(ValueError, match="multiple"):
        J.run_delayed_reduce(spark, None, "", pane_s=5, delay_s=12)
