"""Approximate aggregates against exact answers, and the click model's held-out quality."""

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

import oracle
from conftest import sf_dir
from adtrail.plans import approx, model
from adtrail.plans.logs import DECODED_LOG_LINES_SQL


def test_heavy_hitters_bound(spark):
    # made-up skewed keys: 'a' 3%, 'b' 0.2%, 'c' 0.07%, the rest spread thin
    n = 40_000
    keys = ["a"] * 1200 + ["b"] * 80 + ["c"] * 28
    keys += [f"k{i}" for i in range(n - len(keys))]
    df = spark.createDataFrame(pd.DataFrame({"key": keys})).repartition(8)
    k = 4000  # N / (k + 1) < 0.05% of N, and each partition (5,000 rows) still overflows k
    got = {r.key: r.est for r in approx.heavy_hitters(df, 0.001, k).collect()}
    exact = pd.Series(keys).value_counts()
    assert {"a", "b"} <= set(got)
    for key, est in got.items():
        assert exact[key] - n / (k + 1) <= est <= exact[key]
        assert exact[key] >= 0.0005 * n


def test_distinct_searches_within_five_percent(spark):
    data = sf_dir("sf0.1")
    got = {r.hour: (r.n_searches, r.n_sids_est) for r in approx.distinct_searches_approx(spark, data).collect()}
    con = oracle.duck(data)
    exact = con.execute(DECODED_LOG_LINES_SQL + """
        SELECT date_trunc('hour', arrival_ts)::TIMESTAMP, count(*), count(DISTINCT f[6]) FROM dec
        WHERE kind = 'search' AND reason IS NULL GROUP BY 1""").fetchall()
    for hour, n, d in exact:
        assert got[hour][0] == n
        assert abs(got[hour][1] - d) <= 0.05 * d


def test_bid_quantiles_rank_error(spark):
    data = sf_dir("sf0.01")
    got = approx.bid_quantiles_approx(spark, data).collect()
    con = oracle.duck(data)
    bids = con.execute(DECODED_LOG_LINES_SQL + """
        SELECT adtype, bid::BIGINT AS bid FROM imps WHERE regexp_full_match(bid, '[0-9]+')""").df()
    for r in got:
        b = bids[bids.adtype == r.adtype]["bid"]
        assert r.n == len(b)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = (b < v).sum(), (b <= v).sum()
            assert v in set(b)
            assert lo - 0.01 * r.n <= q * r.n <= hi + 0.01 * r.n


@pytest.mark.parametrize("data", ["sf0.1"])
def test_ctr_model_beats_position_ranking(spark, data):
    scored = model.ctr_model(spark, sf_dir(data))
    from adtrail.plans.batch_jobs import batch_attribution_job

    labels = batch_attribution_job(spark, sf_dir(data)).select(
        "sid", "pos", "slot", F.col("click_a_1").isNotNull().cast("double").alias("label"))
    held = scored.filter("held_out").join(labels, ["sid", "pos", "slot"]).withColumn(
        "by_pos", -F.col("pos").try_cast("double"))
    ev = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    auc_model = ev.setRawPredictionCol("p_click").evaluate(held)
    auc_pos = ev.setRawPredictionCol("by_pos").evaluate(held.fillna({"by_pos": -1e9}))
    assert auc_model >= auc_pos
    m = held.agg(F.avg("p_click"), F.avg("label")).first()
    assert abs(m[0] - m[1]) <= 0.1 * m[1]
    all_rows = scored.agg(F.count("*"), F.min("p_click"), F.max("p_click"), F.avg(F.col("held_out").cast("double"))).first()
    assert all_rows[0] == labels.count() and 0 <= all_rows[1] <= all_rows[2] <= 1
    assert 0.1 <= all_rows[3] <= 0.35
