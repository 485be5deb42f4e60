"""Plan shapes that matter at scale: one scan per attribution, no all-pairs joins."""

import pytest

from conftest import sf_dir
from adtrail.plans import anomaly, approx, batch_jobs, keyed_jobs, records, reports


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [batch_jobs.batch_attribution_job, batch_jobs.attribute_by_item,
                                batch_jobs.attribute_two_feeds, reports.repeated_click_report,
                                reports.orphan_click_rate_by_hour])
def test_reads_the_log_once(spark, fn):
    plan = executed_plan(fn(spark, sf_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1, plan


@pytest.mark.parametrize("fn", [batch_jobs.batch_attribution_job, keyed_jobs.drop_orphan_clicks,
                                keyed_jobs.collect_by_key, reports.hot_key_report, reports.head_slice, approx.heavy_hitter_ads_approx,
                                anomaly.click_anomaly_scoring, reports.hourly_traffic, records.union_streams])
def test_no_all_pairs_join(spark, fn):
    plan = executed_plan(fn(spark, sf_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_attribution_scan_reads_only_needed_columns(spark):
    plan = executed_plan(batch_jobs.batch_attribution_job(spark, sf_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "source" not in scan.split("[", 1)[1].split("]", 1)[0]
