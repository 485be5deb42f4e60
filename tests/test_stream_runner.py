"""The stream runner on made-up message files that arrive one per micro-batch.

A click arriving late but within the allowed lateness is still attributed; every window
is emitted exactly once, into a folder named by its end and row count; a record that comes
after that does not rewrite the folder, but counts in the complete result.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.streaming import jobs as J
from adtrail.streaming.runner import new_run_dir

SEP = L.SEP
T0 = dt.datetime(2025, 11, 3, 8, 0, 0, tzinfo=dt.timezone.utc)


def search(sid, infoid, pos="1", slot="1"):
    f = [f"f{i}" for i in range(26)]
    f[5], f[6] = sid, "1762156800000"
    f[25] = json.dumps([{"adtype": "1", "aduserid": "u", "subid": "0", "infoid": infoid, "bid": "1", "price": "1",
                         "q": "1", "pos": pos, "slot": slot}])
    return SEP.join(f)


def click(sid, infoid, payload, pos="1", slot="1"):
    f = [f"f{i}" for i in range(24)]
    f[10], f[11], f[12], f[16], f[20], f[21] = payload, "p", sid, infoid, pos, slot
    return SEP.join(f)


def message(offset, seconds, *lines):
    return ("adlog.mixed", 0, offset, T0 + dt.timedelta(seconds=seconds), 0, None, "\n".join(lines).encode())


SCHEMA = "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"

FILES = [
    [message(0, 10, search("s1", "i1")), message(1, 150, search("s2", "i2"))],
    # 100 s behind the newest record, within the allowed lateness: still counted
    [message(2, 50, click("s1", "i1", "late-ok"))],
    # makes both windows due
    [message(3, 1000, search("s3", "i3"))],
    # window [0, 100) is already emitted and stays as it was
    [message(4, 60, click("s1", "i1", "too-late"))],
]


def test_windows_emitted_once_with_late_rows(spark, tmp_path):
    staged = str(tmp_path / "input")
    for rows in FILES:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(staged)
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(staged)
    run_dir = new_run_dir(spark, "runner-test")
    run = J.run_tumbling_attribution(spark, stream, run_dir, lateness_s=300, finish=True)

    emitted = spark.read.parquet(f"{run_dir}/emitted_rows").collect()
    got = sorted((r.window_start.replace(tzinfo=None), r.sid, r.click_a_1) for r in emitted)
    assert got == [
        (dt.datetime(2025, 11, 3, 8, 0, 0), "s1", "late-ok"),
        (dt.datetime(2025, 11, 3, 8, 1, 40), "s2", None),
        (dt.datetime(2025, 11, 3, 8, 16, 40), "s3", None),
    ]
    folders = sorted(os.listdir(f"{run_dir}/windows"))
    assert [f for f in folders if f.startswith("label=")] == [
        "label=2025_11_03_08_01_40_1", "label=2025_11_03_08_03_20_1", "label=2025_11_03_08_18_20_1",
    ]
    first = spark.read.text(f"{run_dir}/windows/label=2025_11_03_08_01_40_1").collect()
    assert [r.value.split(SEP)[34] for r in first] == ["late-ok"]
    lines = [r.value for r in spark.read.text(f"{run_dir}/windows").collect()]
    assert len(lines) == 3 and all(x.count(SEP) == 37 for x in lines)
    assert {(r.sid, r.click_a_1) for r in run.result().collect()} == {("s1", "too-late"), ("s2", None), ("s3", None)}


def sliding_run(spark, tmp_path, columns, **how):
    spark.createDataFrame(FILES[0] + FILES[1], SCHEMA).write.parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in")
    run = J.attribution_run(spark, new_run_dir(spark, "sliding-test"), ("sid", "infoid"), columns, 360, 60, **how)
    return run.run(J.message_records(stream))


def test_rows_are_copied_into_windows_after_the_shuffle(spark, tmp_path):
    rows = sliding_run(spark, tmp_path, ["window_start", "sid", "click_a_1", "detail"]).result()
    starts = {(r.sid, (r.window_start.replace(tzinfo=dt.timezone.utc) - T0).total_seconds(), r.click_a_1) for r in rows.collect()}
    assert starts == {("s1", -60 * k, "late-ok") for k in range(6)} | {("s2", 120 - 60 * k, None) for k in range(6)}
    assert "Expand" not in rows._jdf.queryExecution().executedPlan().toString()


def test_due_windows_are_not_kept_whole(spark, tmp_path):
    kept = []
    sliding_run(spark, tmp_path, ["window_start", "window_end", "detail"], emit=lambda rows, epoch: kept.append(rows.is_cached))
    assert kept and not any(kept)


def test_resume_over_several_files_a_slice(spark, tmp_path):
    """Both made-up files cover the whole time, and each has the click on a search of the other."""
    files = [
        [message(0, 5, search("s1", "i1")), message(1, 20, click("s2", "i2", "c2")), message(2, 1100, search("s3", "i3"))],
        [message(3, 6, search("s2", "i2")), message(4, 10, click("s1", "i1", "c1")), message(5, 1100, search("s4", "i4")),
         message(6, 7200, search("s5", "i5"))],
    ]
    for rows in files:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed_messages.parquet")
    got = J.stream_checkpoint_resume(spark, str(tmp_path)).collect()
    assert sorted((r.sid, r.click_a_1) for r in got) == [("s1", "c1"), ("s2", "c2"), ("s3", None), ("s4", None), ("s5", None)]


def test_text_is_stored_only_for_results_with_details(spark, tmp_path):
    run = sliding_run(spark, tmp_path, ["window_start", "stime"])
    assert run.result().count() == 12
    assert spark.read.parquet(run.store).filter("imp_line IS NOT NULL").count() == 0
