"""Benchmark items in documents against an exact search with edit distance."""

import random

import numpy as np
import pyarrow as pa
import pytest

from adtrail.llm.decontamination import RECALL, SHARE, Benchmark, edit_distances, edited, find_leaks

DOCS = "doc_id long, text string, item_id string"
ITEMS = "item_id long, text string, doc_id string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j] + 1, row[j + 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distances_equal_the_textbook_ones():
    rng = np.random.default_rng(1)
    a, b, n = rng.integers(0, 4, (200, 9)), rng.integers(0, 4, (200, 9)), rng.integers(1, 10, 200)
    assert edit_distances(a, b, n).tolist() == [distance(x[:k], y[:k]) for x, y, k in zip(a.tolist(), b.tolist(), n, strict=True)]


def test_edited_items_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    items = [rng.choices(words, k=rng.randint(10, 40)) for _ in range(60)]
    docs, want = [], set()
    for i, item in enumerate(items * 3):
        own = list(item)
        for _ in range(len(own) * (i % 3) // 16):  # none, or up to an eighth of the words
            k = rng.randrange(len(own))
            own[k : k + 1] = rng.choice(([], ["new"], [own[k], "more"]))
        text = " ".join([*rng.choices(words, k=30), ", ".join(own).title(), *rng.choices(words, k=30)])
        docs.append((i, text, "x"))
        size = len(item)
        plain = text.lower().replace(",", "").split()
        if min(distance(plain[s : s + size], item) for s in range(len(plain) - size + 1)) <= size // 5:
            want.add((i, i % 60))
    docs += [(1000 + i, " ".join(rng.choices(words, k=200)), "x") for i in range(50)] + [(None, None, None), (1, "", "x"), (2000, "w1 " * 50_000, "x")]
    rows = [(i, " ".join(x), "x") for i, x in enumerate(items)] + [(900, None, "x"), (901, "", "x"), (902, "?!", "x")]
    got = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(rows, ITEMS)).collect()}
    assert got <= want
    assert len(got) >= 0.97 * len(want) > 100


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b c", "x")] * 2, ITEMS)
    assert find_leaks(none, some).count() == 0
    assert find_leaks(spark.createDataFrame([(1, "A, b c d", "x")] * 2, DOCS), some).count() == 4
    assert find_leaks(spark.createDataFrame([(1, "a b c", "x")], DOCS), spark.createDataFrame([], ITEMS)).count() == 0
    assert find_leaks(spark.createDataFrame([(1, "a b c", "x")], DOCS), spark.createDataFrame([(1, None, "x"), (2, " ", "x")], ITEMS)).count() == 0


@pytest.mark.parametrize(("size", "found"), [(20, 0.97), (100, 0.97), (200, 0.97)])
def test_items_with_a_fifth_of_their_words_edited_are_found(size, found):
    rng = np.random.default_rng(size)
    word = lambda k: f"w{k}"
    items = rng.integers(0, 3000, (70, size))
    copies = [edited(x, size // 5, rng) for x in items]
    texts = [" ".join(map(word, [*rng.integers(3000, 6000, 30), *x, *rng.integers(3000, 6000, 30)])) for x in copies]
    benchmark = Benchmark(list(range(len(items))), [" ".join(map(word, x)) for x in items], SHARE, RECALL)
    text, item, *_ = benchmark.search(pa.array(texts, pa.large_string()))
    assert (text == item).sum() >= found * len(items) and (text == item).all()
