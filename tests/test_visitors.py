"""Visitor reports against reference SQL, a session across slices of time, and the laws of segments."""

import datetime as dt

import numpy as np
import pytest

import oracle
from adtrail.plans import visitors
from conftest import sf_dir

REPORTS = {
    "sessions": (visitors.visitor_session_job, visitors.VISITOR_SESSION_SQL),
    "next searches": (visitors.next_search_report, visitors.NEXT_SEARCH_SQL),
    "exposure": (visitors.exposure_frequency_report, visitors.EXPOSURE_FREQUENCY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, name, folder):
    fn, sql = REPORTS[name]
    only_spark, only_sql, n_spark, n_sql = oracle.diff(fn(spark, sf_dir(folder)), oracle.duck(sf_dir(folder)), sql)
    assert not only_spark and not only_sql, (n_spark, n_sql, only_spark, only_sql)
    assert n_spark


def test_sessions_reach_over_slices_and_end_after_a_pause(spark):
    start = dt.datetime(2025, 11, 3, 8, 0)
    minutes = [0, 5, 34, 64, 94.5, 95, 95]  # made up: pauses of 5, 29, 30, 30.5, 0.5 and 0 minutes
    rows = [(k, start + dt.timedelta(minutes=m), "v", "t") for k, m in enumerate(minutes)]
    found = visitors.in_sessions(spark.createDataFrame(rows, "seq long, arrival_ts timestamp, visitor string, term string"))
    got = [(r.seq, r.nth, r.session_start, r.before and r.before.seq) for r in found.orderBy("seq").collect()]
    late = start + dt.timedelta(minutes=94.5)
    assert got == [(0, 1, start, None), (1, 2, start, 0), (2, 3, start, 1), (3, 4, start, 2), (4, 5, late, None), (5, 6, late, 4), (6, 7, late, 5)]


def test_segments_find_groups_and_equal_rows_share_one(spark):
    rng = np.random.default_rng(3)
    centres = [(0.0, 0.0), (50.0, 0.0), (0.0, 70.0)]
    rows = [(i, round(float(x + rng.normal()), 1), float(y), 7.0) for i, (x, y) in enumerate(centres * 40)]
    found = visitors.segment(spark.createDataFrame(rows, "id int, a double, b double, same double"), ["a", "b", "same"], k=3).collect()
    assert len(found) == len(rows)
    assert len({(r.id % 3, r.segment) for r in found}) == 3
    points = np.array([(r.a, r.b) for r in found])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    of = np.array([r.segment for r in found])
    for r, p in zip(found, points, strict=True):
        assert r.cost == pytest.approx(float(((p - points[of == r.segment].mean(axis=0)) ** 2).sum()), abs=1e-9)


def test_every_visitor_has_a_segment(spark):
    found = visitors.visitor_segments(spark, sf_dir("sf0.01")).toPandas()
    n = oracle.duck(sf_dir("sf0.01")).execute(visitors.VISITOR_SEARCHES_SQL + "SELECT count(DISTINCT visitor) FROM vs").fetchone()[0]
    assert len(found) == found.visitor.nunique() == n
    assert found.segment.between(0, 7).all()
    assert (found.groupby(list(visitors.FEATURES)).segment.nunique() == 1).all()


def test_no_rows_have_no_segments(spark):
    assert visitors.segment(spark.createDataFrame([], "id int, a double"), ["a"]).count() == 0
