"""The stored table of typed records, and the attribution made from it alone."""

import oracle
import pytest
from conftest import sf_dir

from adtrail.plans import batch_jobs, log_store


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_match_reference_sql(spark, folder):
    only_spark, only_sql, n, _ = oracle.diff(log_store.log_store_job(spark, sf_dir(folder)), oracle.duck(sf_dir(folder)), log_store.LOG_STORE_SQL)
    assert n and not only_spark and not only_sql


def test_attribution_from_the_table_needs_no_shuffle(spark, tmp_path):
    records = log_store.typed_records(log_store.decoded_logs(spark, sf_dir("sf0.01")))
    log_store.store_records(records, "stored_for_test", str(tmp_path / "t"), buckets=4)
    rows = log_store.stored_attribution(spark.table("stored_for_test"))
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    only_spark, only_sql, n, _ = oracle.diff(rows, oracle.duck(sf_dir("sf0.01")), batch_jobs.BATCH_ATTRIBUTION_SQL)
    assert n and not only_spark and not only_sql
