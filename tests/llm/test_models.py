"""Quality, language-model scores and nearest neighbours against exact or held-out results."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtrail.llm.maxent import score_texts
from adtrail.llm.neighbours import nearest
from adtrail.llm.quality import score_quality


def test_quality_on_held_out_labels(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(5)) + "."
    junk = lambda: " | ".join(word().upper() + "!!" for _ in range(40))
    rows = [(i, good() if i % 3 else junk(), f"s{i % 3 and i % 5}", "en", 100, "x") for i in range(300)]
    odd = [(900, None, None, None, None, "x"), (None, "", "s1", "en", 0, "x"), (901, "a" * 200_000, "new", "xx", 5, None)]
    schema = "doc_id long, text string, source string, lang string, n_chars long, label string"
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(1, 0), (None, 1), (2, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(spark.createDataFrame(rows + odd, schema), labels).collect()}
    assert len(got) == 303
    assert sum(got[i].keep == (i % 3 > 0) for i in range(150, 300)) >= 148
    assert all(0 <= r.score <= 1 for r in got.values())
    assert score_quality(spark.createDataFrame([], schema), labels).count() == 0
    with pytest.raises(ValueError, match="labelled"):
        score_quality(spark.createDataFrame(rows, schema), labels.where("false"))


def test_quality_that_only_words_tell(spark):
    rng = random.Random(9)
    kinds = [[f"{x}{c}{d}e" for c in "bcdfg" for d in "aeiou"] for x in "mn"]  # equally long, with equal signs
    rows = [(i, " ".join(rng.choices(kinds[i % 2], k=60)), "s", "en", 299) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    got = score_quality(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long"), labels)
    assert got.where("doc_id >= 300 AND keep = (doc_id % 2 = 1)").count() >= 297


def test_scores_equal_the_unigram_and_beat_it_on_held_out_text(spark):
    rng = random.Random(7)
    kinds = [[f"{x}{i}{end}" for i in range(30)] for x, end in (("a", "ing"), ("b", "tion"))]
    rows = [(i, " ".join(w for _ in range(40) for w in (rng.choice(kinds[i % 2]),)), i % 5 == 0) for i in range(200)]
    rows += [(500, None, False), (501, " \tThe  the\nÉ é ", True), (None, "", False), (502, "x" * 100_000, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hold boolean")
    got = score_texts(docs, F.col("hold")).collect()
    split = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    counts = Counter(w for _, t, hold in rows if not hold for w in split(t))
    total, v = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    texts = {d: t for d, t, _ in rows}
    for r in got:
        tokens = split(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + v + 1)) for w in tokens), rel_tol=1e-9)
    held = [r for r in got if r.held_out and r.doc_id < 500]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.1 * sum(r.n_tokens for r in held)
    assert score_texts(docs.where("false"), F.col("hold")).count() == 0


def test_neighbours_of_distinct_and_repeated_vectors(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 12)).astype(np.float32)
    x[900:960] = x[5]  # one very common vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(5, x[5].tolist(), "x"), (2000, None, "x"), (2100, [0.0] * 12, "x"), (2200, [float("nan")] * 12, "x"), (2300, [None] * 12, "x"), (2400, [1.0], "x"), (None, x[1].tolist(), "x")]
    schema = "vec_id long, embedding array<float>, node string"
    got = nearest(spark.createDataFrame(rows + odd, schema), F.col("vec_id") % 50 == 0, 10).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 50))
    hits = 0
    for q, near in found.items():
        distance = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        assert np.allclose([s for _, s in near], distance[[v for v, _ in near]], rtol=1e-12)
        distance[q] = np.inf
        hits += len({v for v, _ in near} & set(np.lexsort((np.arange(1500), distance))[:10].tolist()))
    assert hits >= 0.95 * 10 * len(found)
    assert [v for v, _ in found[900]] == [5, *range(901, 910)]


def test_fewer_candidates_than_asked(spark):
    schema = "vec_id long, embedding array<float>"
    got = nearest(spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0])], schema), F.col("vec_id") == 0, 10)
    assert [(r.rank, r.vec_id) for r in got.orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest(spark.createDataFrame([], schema), F.col("vec_id") == 0, 10).count() == 0


def test_one_huge_vector_leaves_the_others_their_neighbours(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 12))
    x[7] *= 1e9
    got = nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    want = {(q, int(i)) for q in range(0, 3000, 100) for i in np.argsort(((x - x[q]) ** 2).sum(axis=1))[1:11]}
    assert len(found & want) >= 0.95 * len(want)
