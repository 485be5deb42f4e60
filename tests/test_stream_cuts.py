"""Stream jobs give the same rows however their table is cut into files and micro-batches."""

import oracle
import pytest
from conftest import sf_dir

from adtrail.streaming import jobs as streams


@pytest.fixture(scope="module")
def cut_tables(spark, tmp_path_factory):
    """Each table as four files, the latest records in the first one."""
    out = tmp_path_factory.mktemp("cut")
    for table, time in (("log_lines", "arrival_ts"), ("feed_messages", "timestamp"), ("token_lines", "arrival_ts")):
        rows = spark.read.parquet(f"{sf_dir('sf0.001')}/{table}.parquet")
        arrow = rows.orderBy(time, ascending=False).toArrow()
        step = -(-len(arrow) // 4)
        for k in range(0, len(arrow), step):
            spark.createDataFrame(arrow.slice(k, step), rows.schema).coalesce(1).write.mode("append").parquet(f"{out}/{table}.parquet")
    return str(out)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.source_line_stream, streams.SOURCE_LINE_STREAM_SQL),
        (streams.stream_late_record_report, streams.STREAM_LATE_RECORD_REPORT_SQL),
        (streams.stream_dedup_clicks, streams.STREAM_DEDUP_CLICKS_SQL),
        (streams.click_only_stream, streams.CLICK_ONLY_STREAM_SQL),
        (streams.stream_malformed_quarantine, streams.STREAM_MALFORMED_QUARANTINE_SQL),
        (streams.tumbling_attribution_job, streams.TUMBLING_ATTRIBUTION_JOB_SQL),
        (streams.stream_tumbling_attribution, streams.STREAM_TUMBLING_ATTRIBUTION_SQL),
        (streams.stream_sliding_attribution, streams.STREAM_SLIDING_ATTRIBUTION_SQL),
        (streams.stream_attribute_once, streams.STREAM_ATTRIBUTE_ONCE_SQL),
        (streams.token_window_job, streams.TOKEN_WINDOW_JOB_SQL),
    ],
)
def test_one_file_per_micro_batch_newest_first(spark, monkeypatch, cut_tables, job, sql):
    replay = streams.table_stream
    monkeypatch.setattr(streams, "table_stream", lambda spark, folder, table, _=None: replay(spark, folder, table, 1))
    only_spark, only_sql, *_ = oracle.diff(job(spark, cut_tables), oracle.duck(sf_dir("sf0.001")), sql)
    assert not only_spark and not only_sql
