"""Token jobs on a made-up demo stream: line i is '#<i>w%<i-1>', arriving i seconds after T0.

The two halves of a key arrive in adjacent 1-second panes, so the windowed results are known.
"""

import datetime as dt

import pytest

from adtrail.plans import tokens as P
from adtrail.streaming import jobs as J

T0 = dt.datetime(2016, 11, 26, 8, 0, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def token_dir(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("tokens")
    rows = [(i, T0 + dt.timedelta(seconds=i), f"#{i}w%{i - 1}") for i in range(1000)]
    spark.createDataFrame(rows, "seq long, arrival_ts timestamp, line string").coalesce(1).write.parquet(
        str(d / "token_lines.parquet"))
    return str(d)


def naive(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo else ts


def test_concat_by_key(spark, token_dir):
    got = {r.key: (r.n, r.joined) for r in P.concat_by_key(spark, token_dir).collect()}
    assert len(got) == 1001
    assert got["5"] == (2, "5pre??5hou")
    assert got["-1"] == (1, "-1hou")
    assert got["999"] == (1, "999pre")


def test_sliding_reduce_first_window(spark, token_dir):
    rows = [r for r in J.stream_sliding_reduce(spark, token_dir).collect() if naive(r.window_start) == naive(T0)]
    got = {r.key: (r.n, r.n_pre) for r in rows}
    assert len(got) == 13
    assert all(got[str(k)] == (2, 1) for k in range(11))
    assert got["-1"] == (1, 0) and got["11"] == (1, 1)


def test_window_rows_first_window(spark, token_dir):
    rows = [r for r in J.stream_window_rows(spark, token_dir).collect() if naive(r.window_start) == naive(T0)]
    assert len(rows) == 24
    per_pane = {}
    for r in rows:
        per_pane[r.pane_index] = per_pane.get(r.pane_index, 0) + 1
    assert per_pane == {i: 2 for i in range(12)}


def test_delayed_reduce_pane_five(spark, token_dir):
    p5 = naive(T0 + dt.timedelta(seconds=5))
    rows = [r for r in J.stream_delayed_reduce(spark, token_dir).collect() if naive(r.pane_start) == p5]
    assert sorted((r.key, r.joined) for r in rows) == [("4", "4hou"), ("5", "5pre")]
    assert {naive(r.emit_at) for r in rows} == {naive(T0 + dt.timedelta(seconds=17))}


def test_window_join_first_window(spark, token_dir):
    rows = [r for r in J.token_window_job(spark, token_dir).collect() if naive(r.window_start) == naive(T0)]
    got = {r.key: r.joined for r in rows}
    assert got["5"] == "5pre??5hou" and got["-1"] == "-1hou" and got["11"] == "11pre"
