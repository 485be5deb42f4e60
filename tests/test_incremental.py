"""Attribution added hour by hour equals one run over all lines."""

import oracle
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from adtrail.operators import attribution as A
from adtrail.operators import decode as D
from adtrail.plans import incremental
from adtrail.plans.incremental import ROW, AttributionStore, add_hour
from adtrail.sources import messages as M


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_match_reference_sql(spark, folder):
    rows = incremental.incremental_attribution_job(spark, sf_dir(folder))
    only_spark, only_sql, n, _ = oracle.diff(rows, oracle.duck(sf_dir(folder)), incremental.INCREMENTAL_ATTRIBUTION_SQL)
    assert n and not only_spark and not only_sql


def test_the_last_rows_equal_one_run_and_a_repeated_hour_changes_nothing(spark, tmp_path):
    msgs = M.read_messages(spark, f"{sf_dir('sf0.001')}/delayed_messages.parquet")
    hours = sorted({r[0] for r in msgs.select(F.expr("unix_seconds(date_trunc('hour', received_ts))")).collect()})
    store = AttributionStore(spark, str(tmp_path / "store"))
    for hour in hours:
        add_hour(store, msgs, hour)
    whole = A.attribute(D.keyed_records(D.decode(M.message_lines(msgs)), keep=("ord",)), A.SLOT_KEY).select(*A.SLOT_KEY, *ROW)
    assert sorted(map(str, store.current().collect())) == sorted(map(str, whole.collect()))
    before = sorted(map(str, store.changes().collect()))
    add_hour(store, msgs, hours[1])
    assert sorted(map(str, store.changes().collect())) == before
