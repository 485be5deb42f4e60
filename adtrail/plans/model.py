"""Click-through model: each impression's click probability from its position and ad fields.

Labels come from the slot attribution (clicked when click_a_1 is set).  Features use only
the kept impression's own fields.  Rows are split by a hash of the sid into a fixed 80%
training part and a 20% held-out part, so all impressions of a search fall on one side.
The model is Spark MLlib's logistic regression over one-hot encoded categorical fields
(slot, pos, slot x pos, ad type, sub id, client fields) and a few numeric ones (quality
score, log bid, log price, list position); training and scoring are distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail import layout as L
from adtrail.plans.batch_jobs import slot_attribution

HELD_OUT_BUCKETS = 2  # of 10: 20% held out
CATEGORICAL = ("slot", "pos", "slot_pos", "adtype", "subid", "platform", "channel")
NUMERIC = ("q_num", "log_bid", "log_price")


def _features(rows: DataFrame) -> DataFrame:
    fields = F.split(F.col("imp_line"), L.SEP, -1)
    num = lambda c: F.coalesce(c.try_cast("double"), F.lit(0.0))
    return rows.select(
        "sid", "pos", "slot",
        F.col("click_a_1").isNotNull().cast("double").alias("label"),
        (F.pmod(F.xxhash64("sid"), F.lit(10)) < HELD_OUT_BUCKETS).alias("held_out"),
        F.concat_ws("/", "slot", "pos").alias("slot_pos"),
        "adtype",
        F.get(fields, F.lit(L.IMP_AD_OFFSET + 2)).alias("subid"),
        F.get(fields, F.lit(17)).alias("platform"),
        F.get(fields, F.lit(4)).alias("channel"),
        num(F.get(fields, F.lit(L.IMP_AD_OFFSET + 6))).alias("q_num"),
        F.log1p(F.greatest(num(F.col("bid")), F.lit(0.0))).alias("log_bid"),
        F.log1p(F.greatest(num(F.col("price")), F.lit(0.0))).alias("log_price"),
    )


def ctr_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-3)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def ctr_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click probability of every attributed impression, learned on the 80% training part."""
    feats = _features(slot_attribution(spark, data_dir))
    feats = feats.checkpoint() if spark.sparkContext.getCheckpointDir() else feats
    model = ctr_pipeline().fit(feats.filter(~F.col("held_out")))
    scored = model.transform(feats)
    return scored.select(
        "sid", "pos", "slot", "held_out", vector_to_array("probability")[1].alias("p_click")
    )
