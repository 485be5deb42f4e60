"""Document quality by co-training a text classifier and a metadata classifier.

The text classifier sees a text's words and how it is written, the metadata classifier where it is from
and how long it is. Each labels the documents it is sure about for the other, round by round. Labels kept out of
training then calibrate both, and the calibrated views together score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.tables import materialise, offsets, read_table, steps

#: What is counted in a text, as a share of its length.
PATTERNS = {
    "capitals": r"\p{Lu}",
    "digits": r"\pN",
    "white space": r"\s",
    "signs": r"[^\s\pL\pN]",
    "runs of signs": r"[^\s\pL\pN]{2,}",
    "lone signs": r"\s[^\s\pL\pN]+\s",
    "sentence ends": r"\pL[.!?](\s|$)",
    "lines": r"\n",
}
WORDS = 256  # places that words are hashed to
SCORES = "doc_id long, text_score double, metadata_score double, score double, keep boolean"
ROUNDS = 2
SURE = 0.95
#: Expected number of labelled documents to learn from; more are sampled by a hash of doc_id.
LABELLED = 100_000


def word_shares(texts: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """For each text the square roots of its words' shares, by hash of the word in lower case."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    coded = words.flatten().dictionary_encode()
    place = np.array([zlib.crc32(w) % WORDS for w in coded.dictionary.cast(pa.large_binary()).to_pylist()], np.int64)
    sizes = np.diff(offsets(words))
    at = np.repeat(np.arange(len(sizes)), sizes) * WORDS + place[coded.indices.to_numpy()]
    counts = np.bincount(at, minlength=len(sizes) * WORDS).reshape(-1, WORDS)
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def text_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        texts = batch["text"]
        size = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
        shares = [pc.count_substring_regex(texts, p).to_numpy() / size for p in PATTERNS.values()]
        raw = texts.cast(pa.large_binary()).to_pylist()
        packed = np.array([len(zlib.compress(t, 1)) / (len(t) + 20) for t in raw])  # low where a text repeats itself
        rows = np.hstack([np.stack([*shares, packed, np.log1p(size)], axis=1), word_shares(texts)]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] != "text"), pa.array(list(rows))], [*(n for n in batch.schema.names if n != "text"), "wording"])


def fit(rows: DataFrame, features: str) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=features, labelCol="label", regParam=1e-4, maxIter=20).fit(rows.select(features, F.col("label").cast("double").alias("label")))


def chance(model: LogisticRegressionModel, rows: DataFrame, name: str) -> DataFrame:
    scored = model.setProbabilityCol("_chance").setRawPredictionCol("_raw").setPredictionCol("_class").transform(rows)
    return scored.withColumn(name, vector_to_array("_chance")[1]).drop("_chance", "_raw", "_class")


def logit(p: str) -> Column:
    held = F.greatest(F.least(F.col(p), F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(held / (1 - held))


def score_quality(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("source", "lang"), size: str = "n_chars", rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, text_score, metadata_score, score, keep) of every document.

    `labels` holds doc_id and quality (0 or 1). The scores are probabilities of quality 1, and keep is
    true from 0.5. Null text counts as empty, null metadata as a value of its own. Of a document
    labelled twice the higher label counts; a repeated document gets a row each time. Without any
    label a ValueError is raised; with labels of one kind all documents get that kind's score.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("int").alias("label"))
    n = known.count()
    plain = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"category{i}") for i, c in enumerate(categories)]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.log1p(F.coalesce(F.col(size), F.lit(0)).cast("double")).alias("amount"), *plain)
    schema = "doc_id long, amount double, " + "".join(f"category{i} string, " for i in range(len(categories))) + "wording array<float>"
    rows = materialise(texts.mapInArrow(text_features, schema), "document-features").withColumn("wording", array_to_vector("wording"))
    hasher = FeatureHasher(inputCols=["amount", *(f"category{i}" for i in range(len(categories)))], outputCol="origin", numFeatures=1024)
    rows = hasher.transform(rows).select("doc_id", "wording", "origin")

    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    joined = rows.join(known, "doc_id", "left").withColumn("part", F.when(F.col("label").isNotNull(), F.pmod(place, F.lit(5))))
    joined = materialise(joined, "labelled-features")
    sample = joined.where((F.col("label").isNotNull()) & (place < int(1_000_000 * min(1, LABELLED / max(n, 1)))))
    learn, check = sample.where("part > 0"), sample.where("part = 0")
    if learn.isEmpty() or check.isEmpty():  # a handful of labels
        learn = check = sample
    if sample.isEmpty():
        if joined.isEmpty():
            return docs.sparkSession.createDataFrame([], SCORES)
        raise ValueError("no document is labelled")
    views = {"wording": learn, "origin": learn}
    for k in range(rounds + 1):
        models = {view: fit(own, view) for view, own in views.items()}
        if k < rounds:
            for view, other in (("wording", "origin"), ("origin", "wording")):
                told = chance(models[other], joined.where("label IS NULL"), "p").where((F.col("p") >= SURE) | (F.col("p") <= 1 - SURE))
                views[view] = learn.select(view, "label").union(told.select(view, F.round("p").cast("int").alias("label")))

    def both(part: DataFrame) -> DataFrame:
        seen = chance(models["origin"], chance(models["wording"], part, "text_score"), "metadata_score")
        return seen.withColumn("views", array_to_vector(F.array(logit("text_score"), logit("metadata_score"))))

    result = chance(fit(both(check), "views"), both(joined), "score")
    return result.select("doc_id", "text_score", "metadata_score", "score", (F.col("score") >= 0.5).alias("keep"))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents of the corpus."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
