"""The stages on a small corpus of made-up text, and on no documents."""

import random
import zlib

import numpy as np

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SOUNDS = {"aa": ["ba", "do", "ki", "mu", "ra"], "bb": ["sch", "ung", "ein", "ver", "ach"]}


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(5)
    words = lambda lang, n: " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(2, 3))) for _ in range(n))
    item = words("aa", 25)
    rows = [(i, words(lang := rng.choice(["aa", "bb"]), 80), lang, "s", 1) for i in range(60)]
    rows += [(100 + i, rows[3][1], "aa", "t", 1) for i in range(3)]  # copies of document 3
    rows += [(200, words("aa", 20) + " " + item + " " + words("aa", 9), "aa", "s", 1), (201, "?! 12", "aa", "s", 1), (202, None, "bb", None, None), (None, rows[1][1], None, None, None)]
    rows = [(d, t and t + "\nshared menu", lang, s, n) for d, t, lang, s, n in rows]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).persist()
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    assert {200, *range(60), *range(100, 103)} <= set(left["language"]) and 202 not in left["language"]
    assert len(left["line dedup"]) == len(left["language"])
    assert not {100, 101, 102} & set(left["near-duplicates"]) and set(range(60)) <= set(left["near-duplicates"])
    assert 200 not in left["decontamination"]
    assert set(range(60)) <= set(left["packing"]) == set(left["decontamination"])
    assert docs.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"]
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 for r in docs.collect())


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
