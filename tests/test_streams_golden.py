"""Stream jobs on the small attribution log of test_attribution, delivered as messages
(made up for the test): one message per line, its timestamp the line's arrival time and
the search time equal to the arrival time (except s5, whose time is '-')."""

import datetime as dt

import pytest

from adtrail import layout as L
from adtrail.streaming import jobs as J

from test_attribution import LOG, T0

SEP = L.SEP
T0_MS = 1480147200000


def with_times():
    rows = []
    for seq, t, line in LOG:
        f = line.split(SEP)
        if len(f) == 26 and f[6] == "1480147200000":
            f[6] = str(T0_MS + t * 1000)
        rows.append((seq, t, SEP.join(f)))
    return rows


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("feed")
    rows = [("adlog.mixed", 0, seq, T0 + dt.timedelta(seconds=t), 0, None, line.encode()) for seq, t, line in with_times()]
    schema = "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(d / "feed_messages.parquet"))
    return str(d)


def rel(ts):
    ts = ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return int((ts - T0).total_seconds())


def test_tumbling_100s(spark, feed_dir):
    got = {(r.sid, r.infoid, r.pos): r.click_a_1 for r in J.tumbling_attribution_job(spark, feed_dir).collect()}
    assert got == {("s1", "i1", "1"): "x4", ("s1", "i2", "2"): None, ("s2", "i3", "1"): None, ("s4", "i4", "1"): None,
                   ("s5", "i6", "1"): None, ("s6", "i7", "1"): None, ("s6", "i7", "2"): None}


def test_attribute_once_360s(spark, feed_dir):
    got = {(r.sid, r.infoid): (r.click_a_1, r.click_b_1) for r in J.stream_attribute_once(spark, feed_dir).collect()}
    assert got == {("s1", "i1"): ("x4", None), ("s1", "i2"): (None, "x5"), ("s2", "i3"): ("x13", None),
                   ("s4", "i4"): (None, None), ("s5", "i6"): (None, None), ("s6", "i7"): (None, None)}


def test_sliding_head_slice(spark, feed_dir):
    got = {rel(r.window_start): (r.n_rows, r.lo, r.hi, r.cutoff, r.slice_rows, r.slice_clicked)
           for r in J.stream_head_slice(spark, feed_dir).collect()}
    ms = lambda offset_ms: T0_MS + offset_ms
    assert got[-300] == (4, ms(1000), ms(50000), ms(5900), 3, 2)
    assert got[-240] == (6, ms(1000), ms(91000), ms(10000), 3, 2)
    for start in (-180, -120, -60, 0):
        assert got[start] == (6, ms(1000), ms(91000), ms(10000), 3, 3)
    assert got[60] == (2, ms(91000), ms(91000), ms(91000), 1, 0)
