"""The live job: the same rows however its input is cut into files, micro-batches and runs."""

import time

import oracle
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from adtrail.streaming import live


def check(rows, data_dir, sql):
    only_spark, only_sql, n, _ = oracle.diff(rows, oracle.duck(data_dir), sql)
    assert not only_spark and not only_sql
    return n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_micro_batch_matches_reference_sql(spark, folder):
    assert check(live.live_attribution_job(spark, sf_dir(folder)), sf_dir(folder), live.LIVE_ATTRIBUTION_SQL)
    assert check(live.late_window_corrections(spark, sf_dir(folder)), sf_dir(folder), live.LATE_WINDOW_CORRECTIONS_SQL)


def received_in_order(spark, n):
    """The messages in n parts by receipt; records received in one moment may fall into two parts."""
    msgs = spark.read.parquet(f"{sf_dir('sf0.001')}/delayed_messages.parquet")
    rows = msgs.orderBy("received_ts", "topic", "partition", "offset").toArrow()
    cuts = [len(rows) * k // n for k in range(n + 1)]
    return msgs.schema, [spark.createDataFrame(rows.slice(a, b - a), msgs.schema).coalesce(1) for a, b in zip(cuts, cuts[1:])]


def test_a_job_stopped_and_restarted_publishes_every_window_once(spark, tmp_path):
    schema, parts = received_in_order(spark, 7)
    folder, job = str(tmp_path / "in"), live.LiveAttribution(spark, str(tmp_path / "job"))
    for part in parts[:2]:
        part.write.mode("append").parquet(folder)
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    query = job.start(stream(), every="1 second")  # keeps running, and takes in files as they come
    for k in (2, 3):
        parts[k].write.mode("append").parquet(folder)
        deadline = time.time() + 120
        while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < k):
            time.sleep(0.5)
    assert query.isActive
    query.stop()
    for part in parts[4:]:
        part.write.mode("append").parquet(folder)
        live.LiveAttribution(spark, job.run_dir).start(stream()).awaitTermination()
    job.finish()
    n = check(job.published(), sf_dir("sf0.001"), live.LIVE_ATTRIBUTION_SQL)
    check(job.late_corrections(), sf_dir("sf0.001"), live.LATE_WINDOW_CORRECTIONS_SQL)
    details = sorted(r.detail for r in job.published().collect())
    assert sorted(r.value for r in spark.read.text(f"{job.run_dir}/windows").collect()) == details
    messages = spark.read.parquet(f"{job.run_dir}/outbox")
    assert sorted(r.v for r in messages.select(F.decode("value", "UTF-8").alias("v")).collect()) == details and len(details) == n


def test_records_of_the_closing_moment_still_count():
    clock = live.Clock(waiting=[0])
    clock.take({100: 7, 300: 9, 200: 9}, 9)
    assert [clock.closed_at(e) for e in (50, 100, 101, 300, 301)] == [7, 7, 9, 9, None]
    clock.waiting = [0, 150]
    assert clock.ready(100, complete=False) == [0] and clock.ready(100, complete=True) == [0, 150]
    clock.take({100: 10, 400: 11}, 11)
    assert clock.closed_at(100) == 7 and clock.closed_at(400) == 11
