"""Removal of repeated passages against a plain version that compares all windows."""

import random
import re

import numpy as np
import pytest

from adtrail.llm import repeats
from adtrail.llm.repeats import without_repeats

DOCS = "doc_id long, text string, removed string, n_words int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_version(rows, window):
    words = [WORD.findall(t or "") for _, t, *_ in rows]
    order = [float("inf") if d is None else d for d, *_ in rows]
    least = {}
    for doc, own in zip(order, words):
        for k in range(len(own) - window + 1):
            key = tuple(own[k : k + window])
            least[key] = min(doc, least.get(key, doc))
    out = []
    for (doc_id, *_), doc, own in zip(rows, order, words):
        gone = {k + j for k in range(len(own) - window + 1) if least[tuple(own[k : k + window])] < doc for j in range(window)}
        out.append((doc_id, len(own), len(gone), [w for k, w in enumerate(own) if k not in gone]))
    return out


def compare(spark, rows, window):
    got = without_repeats(spark.createDataFrame(rows, DOCS).repartition(4, "doc_id"), window)
    assert got.columns == ["doc_id", "text", "removed", "n_words", "n_removed"]
    assert sorted(str((r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or ""))) for r in got.collect()) == sorted(map(str, plain_version(rows, window)))


@pytest.mark.parametrize("window", [1, 3, 5, 13, 16])
def test_equals_a_comparison_of_all_windows(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "JUDGED", 500)  # several ranges of hashes
    rng = random.Random(window)
    # Made-up texts of a few words, so that short windows repeat by chance and long ones in planted passages.
    vocabulary = [f"w{k}" for k in range(60)] + ["é", "x\x1cy", "a b"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(n))
    passage, rows = text(30), []
    for k in range(80):
        rows.append((k * 7 % 83, rng.choice([text(rng.randint(0, 60)), text(9) + passage + text(4), passage[: rng.randint(1, 90)], text(5) * 6]), "r", k))
    rows += [(200 + k, rows[3][1], None, None) for k in range(5)]  # copies
    rows += [rows[10], (rows[11][0], rows[3][1], "", 1), (300, None, None, None), (301, "", "", 0), (302, " \n ", "", 0), (None, rows[5][1], "", 0), (None, rows[5][1], "", 0)]
    compare(spark, rows, window)


def test_kept_words_keep_their_white_space(spark):
    rows = [(1, "a b c d", "", 0), (2, "\n x\ty  a b c d\n z ", "", 0)]
    assert [r.text for r in without_repeats(spark.createDataFrame(rows, DOCS), 3).orderBy("doc_id").collect()] == ["a b c d", "\n x\ty  z "]


def test_no_documents_and_no_repeats(spark):
    assert without_repeats(spark.createDataFrame([], DOCS)).count() == 0
    compare(spark, [(1, "only one text here", "", 0)], 2)


def test_a_hash_is_asked_once_for_each_block():
    """However often a window repeats within a block, its hash is sent once."""
    places, hashes = np.arange(1000), np.full(1000, 5, np.uint64)
    docs = np.array([[7, 8], [0, 0], [600, 600]]).tobytes()
    for ask in (repeats.ask_repeated, repeats.ask_owners):
        rows = [r for r in ask(1, docs, places, hashes, 4) if r[2] == repeats.ASKED]
        assert len(rows) == 1 and len(rows[0][4]) == 8
