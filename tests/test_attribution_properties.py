"""Attribution against a brute-force computation, with a hot key, copies and any partitioning.

Records are made up for the test: one sid carries about a third of all rows.
"""

import datetime as dt
import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.operators import attribution as A

T0 = dt.datetime(2025, 11, 3, 8, tzinfo=dt.timezone.utc)
SCHEMA = ("seq long, arrival_ts timestamp, kind string, ad_index int, sid string, pos string, slot string, "
          "infoid string, stime string, adtype string, aduserid string, price string, bid string, imp_line string, "
          "p1 string, p2 string")


def make_records(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        sid = "hot" if rnd.random() < 0.34 else f"s{rnd.randrange(40)}"
        pos, slot = str(rnd.randrange(1, 4)), str(rnd.randrange(1, 3))
        t = T0 + dt.timedelta(seconds=rnd.randrange(0, 3600))
        if rnd.random() < 0.6:
            for i in range(rnd.randrange(1, 3)):
                rows.append((seq, t, L.KIND_IMPRESSION, i, sid, pos, slot, f"i{seq}", "1", "1", "u", "5", "9",
                             f"line{seq}-{i}", None, None))
        else:
            p1 = None if rnd.random() < 0.1 else f"x{seq}"
            rows.append((seq, t, L.KIND_CLICK_A, None, sid, pos, slot, "i", None, None, None, None, None, None,
                         p1, f"y{seq}"))
    copies = [r for r in rows if rnd.random() < 0.05]
    return rows + copies


def brute_force(rows):
    df = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    out = {}
    imps = df[df.kind == L.KIND_IMPRESSION].sort_values(["arrival_ts", "seq", "ad_index"])
    clicks = df[df.kind == L.KIND_CLICK_A].sort_values(["arrival_ts", "seq"])
    for key, g in imps.groupby(["sid", "pos", "slot"]):
        c = clicks[(clicks.sid == key[0]) & (clicks.pos == key[1]) & (clicks.slot == key[2])]
        last = c.iloc[-1] if len(c) else None
        out[key] = (g.iloc[0].imp_line, None if last is None else last.p1, None if last is None else last.p2)
    return out


@settings(max_examples=4, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 12))
def test_slot_attribution_equals_brute_force(spark, seed, partitions):
    rows = make_records(seed, 600)
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    df = df.withColumn("ord", F.struct("arrival_ts", "seq"))
    got = {(r.sid, r.pos, r.slot): (r.imp_line, r.click_a_1, r.click_a_2) for r in A.attribute(df, A.SLOT_KEY).collect()}
    assert got == brute_force(rows)
