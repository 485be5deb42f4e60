"""Attribution on a small log built here (all rows made up for the test).

Times are seconds after T0; a click's payload is x<seq>, y<seq>.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.operators import attribution as A
from adtrail.operators import decode as D
from adtrail.sources.logs import with_log_order

SEP = L.SEP
T0 = dt.datetime(2016, 11, 26, 8, 0, 0, tzinfo=dt.timezone.utc)


def search(sid, ads, stime="1480147200000"):
    f = [f"f{i}" for i in range(26)]
    f[5], f[6] = sid, stime
    f[25] = json.dumps([{"adtype": "1", "aduserid": "u", "subid": "0", "infoid": i, "bid": "100", "price": "80",
                         "q": "5", "pos": p, "slot": s} for i, p, s in ads])
    return SEP.join(f)


def click_a(seq, sid, infoid, pos, slot):
    f = [f"f{i}" for i in range(24)]
    f[10], f[11], f[12], f[16], f[20], f[21] = f"x{seq}", f"y{seq}", sid, infoid, pos, slot
    return SEP.join(f)


def click_b(seq, sid, infoid):
    f = [f"f{i}" for i in range(53)]
    f[28], f[51], f[22], f[18] = f"x{seq}", f"y{seq}", sid, infoid
    return SEP.join(f)


LOG = [
    (1, 1, search("s1", [("i1", "1", "1"), ("i2", "2", "1")])),
    (2, 5, search("s2", [("i3", "1", "1")])),
    (3, 10, click_a(3, "s1", "i1", "1", "1")),
    (4, 20, click_a(4, "s1", "i1", "1", "1")),
    (5, 25, click_b(5, "s1", "i2")),
    (6, 30, click_a(6, "s9", "i9", "1", "1")),
    (7, 35, search("s3", [])),
    (8, 40, "a" + SEP + "b" + SEP + "c"),
    (9, 50, search("s4", [("i4", "1", "11")])),
    (10, 55, click_a(10, "s4", "i5", "11", "1")),
    (11, 60, search("s5", [("i6", "1", "1")], stime="-")),
    (12, 91, search("s6", [("i7", "1", "1"), ("i7", "2", "1")])),
    (13, 130, click_a(13, "s2", "i3", "1", "1")),
    (14, 500, click_a(14, "s6", "i7", "1", "1")),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(seq, T0 + dt.timedelta(seconds=t), "made-up.log", line) for seq, t, line in LOG]
    # every record twice: copies must not change any result
    df = spark.createDataFrame(rows + rows, "seq long, arrival_ts timestamp, source string, line string")
    return D.decode(with_log_order(df))


def by_key(df, key, col):
    return {tuple(r[k] for k in key): r[col] for r in df.collect()}


def test_slot_attribution(log):
    recs = D.keyed_records(log, keep=("seq", "arrival_ts", "ord"))
    got = by_key(A.attribute(recs, A.SLOT_KEY), A.SLOT_KEY, "click_a_1")
    assert got == {
        ("s1", "1", "1"): "x4", ("s1", "2", "1"): None, ("s2", "1", "1"): "x13", ("s4", "1", "11"): None,
        ("s5", "1", "1"): None, ("s6", "1", "1"): "x14", ("s6", "2", "1"): None,
    }


def test_item_attribution_two_feeds(log):
    feeds = (L.KIND_CLICK_A, L.KIND_CLICK_B)
    recs = D.keyed_records(log, keep=("seq", "arrival_ts", "ord"), feeds=feeds)
    att = A.attribute(recs, A.ITEM_KEY, feeds=feeds)
    a = by_key(att, A.ITEM_KEY, "click_a_1")
    b = by_key(att, A.ITEM_KEY, "click_b_1")
    assert a == {("s1", "i1"): "x4", ("s1", "i2"): None, ("s2", "i3"): "x13", ("s4", "i4"): None,
                 ("s5", "i6"): None, ("s6", "i7"): "x14"}
    assert b[("s1", "i2")] == "x5" and sum(v is not None for v in b.values()) == 1
    # the item shown twice in s6 keeps its first impression (pos 1)
    assert by_key(att, A.ITEM_KEY, "pos")[("s6", "i7")] == "1"
    details = [r.detail for r in att.collect()]
    assert all(d.count(SEP) == 37 for d in details)


def test_tumbling_windows_lose_clicks_of_the_next_window(log):
    recs = D.keyed_records(log, keep=("seq", "arrival_ts", "ord"))
    att = A.attribute(recs, A.SLOT_KEY, group_extra=[F.window("arrival_ts", "100 seconds").alias("w")])
    got = {(r.sid, r.pos): r.click_a_1 for r in att.collect()}
    assert got[("s1", "1")] == "x4"
    assert got[("s2", "1")] is None
    assert got[("s6", "1")] is None


def test_orphans_and_rejections(log):
    clicks = D.click_a_records(log, keep=("seq",))
    orphans = {r.seq for r in A.orphan_clicks(clicks, D.impressions(log)).collect()}
    assert orphans == {6, 10}
    assert {(r.seq, r.reason) for r in D.rejected(log).collect()} == {(8, "field_count")}


def test_batch_job_writes_detail_lines_and_bounds(spark, tmp_path):
    import os

    from conftest import sf_dir
    from adtrail.plans.batch_jobs import batch_attribution_job, run_batch_attribution_job

    data = sf_dir("sf0.001")
    bounds = run_batch_attribution_job(spark, data, str(tmp_path / "job")).first()
    rows = batch_attribution_job(spark, data)
    lines = spark.read.text(str(tmp_path / "job" / "detail"))
    assert lines.count() == rows.count()
    assert all(r.value.count(SEP) == 37 for r in lines.collect())
    t = rows.select(F.trim("stime").try_cast("long").alias("t")).filter("t is not null").agg(
        F.count("t"), F.min("t"), F.max("t")).first()
    assert (bounds.n_timed, bounds.lo, bounds.hi) == tuple(t)
    assert os.path.isdir(tmp_path / "job" / "detail")


def test_quarantine_table_and_strict_mode(spark, log, tmp_path):
    import pyspark.errors

    from adtrail.plans.records import rejected_lines, write_quarantine

    rej = rejected_lines(log).select("seq", "source", "reason", "line").dropDuplicates(["seq"])
    write_quarantine(rej, str(tmp_path / "quarantine"))
    back = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [(r.seq, r.reason) for r in back] == [(8, "field_count")]
    with pytest.raises(pyspark.errors.PySparkException):
        rejected_lines(log, strict=True).collect()
