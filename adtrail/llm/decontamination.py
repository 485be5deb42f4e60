"""Benchmark items that documents repeat, exactly or with a few words changed.

The random-walk embedding of Chakraborty, Goldenberg and Koucký copies a sequence while it advances
by a random bit for each step and symbol; sequences within a small edit distance come out with a small
Hamming distance. Tables keyed by a few sampled places of the embedding then bring an item and a
window of its size together, and an exact edit distance over words decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.tables import filter_texts, gather, offsets, read_table, steps

SHARE, RECALL = 0.2, 0.99  # edited words of a match at most; matches that share a key
#: Items searched for in one pass over the documents; a larger benchmark takes several passes.
ITEMS_PER_PASS = 20_000
SAMPLED = 2  # places of the embedding in a key
RUNS = (2, 3)  # words in the runs that a window must share with the benchmark
CELLS = 1 << 22  # places embedded at a time, over all windows and tables
#: Pairs of an item and an edited copy, and their words, on which the number of tables is measured.
PAIRS, PAIR_WORDS = 200, 20_000
MATCHES = "doc_id long, item_id long, start_word long, n_words int, edits int"


def word_codes(texts: pa.LargeStringArray, vocabulary: pa.Array | None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's number in the vocabulary (-1: not in it), the text it is from, and the distinct words.

    Words are compared in lower case and by their letters and digits; others are left out.
    """
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    coded = words.flatten().dictionary_encode()
    plain = pc.replace_substring_regex(coded.dictionary, r"[^\pL\pM\pN]+", "")
    vocabulary = pc.unique(plain) if vocabulary is None else vocabulary
    number = pc.fill_null(pc.index_in(plain, vocabulary), -1).to_numpy()
    codes, text = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(offsets(words)))
    some = pc.not_equal(plain, "").to_numpy(zero_copy_only=False)[codes]
    return number[codes[some]].astype(np.int64), text[some], vocabulary


def edit_distances(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Edit distance of each row of a to the row of b, both of n symbols; all pairs advance together."""
    width = a.shape[1]
    before = np.tile(np.arange(width + 1, dtype=np.int32), (len(a), 1)).T.copy()
    out = np.zeros(len(a), np.int32)
    for i in range(width):
        row = np.empty_like(before)
        row[0] = i + 1
        change = before[:-1] + (a[:, i] != b.T)
        for j in range(width):
            row[j + 1] = np.minimum(np.minimum(row[j], before[j + 1]) + 1, change[j])
        before = row
        done = n == i + 1
        out[done] = before[i + 1, done]
    return out


def edited(words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """A copy with words replaced, or (every other time) moved, at `edits` edits at most."""
    if rng.random() < 0.5:
        words = words.copy()
        words[rng.choice(len(words), edits, replace=False)] = rng.integers(1 << 40, 1 << 41, edits)
        return words
    for _ in range(edits // 2):
        a, b = rng.integers(len(words), size=2)
        words = np.insert(np.delete(words, a), b, words[a])
    return words


class Tables:
    """Items of similar length (rows of words, -1 beyond their sizes) by keys of their embeddings.

    Every table has a random walk of its own. There are as many as it takes for items and copies at the
    largest accepted distance to share a key with probability `recall`, as measured on edited items.
    """

    def __init__(self, items: np.ndarray, words: np.ndarray, sizes: np.ndarray, share: float, recall: float):
        self.items, self.words, self.width = items, words, words.shape[1]
        rng = np.random.default_rng(1)
        chosen = rng.choice(len(items), min(PAIRS, max(20, PAIR_WORDS // self.width)))
        copies = np.full((len(chosen), self.width), -1, np.int64)
        for row, k in enumerate(chosen.tolist()):
            copies[row, : sizes[k]] = edited(words[k, : sizes[k]], int(share * sizes[k]), rng)
        self.bits, missed = np.empty((0, 2 * self.width), np.uint64), np.ones(len(chosen))
        while missed.mean() > (1 - recall) / 2:  # half of it, as chance favours the pairs that end the search
            self.bits = np.concatenate([self.bits, more := rng.integers(1, 2**63, (8, 2 * self.width), np.uint64) | np.uint64(1)])
            equal = np.zeros((len(chosen), len(more)))
            for a, b in zip(self.walk(words[chosen], more), self.walk(copies, more), strict=True):
                equal += a == b
            # places beyond twice an item's size are never sampled, and equal in both
            beyond = 2 * (self.width - sizes[chosen])[:, None]
            missed *= np.prod(1 - np.clip((equal - beyond) / (2 * sizes[chosen])[:, None], 0, 1) ** SAMPLED, axis=1)
        self.places = rng.random((len(self.bits), SAMPLED))
        self.factors = rng.integers(1, 2**63, SAMPLED, np.uint64) | np.uint64(1)
        keys = np.concatenate([self.embedded_keys(words[k : k + self.block], sizes[k : k + self.block]) for k in range(0, len(items), self.block)])
        self.order = np.argsort(keys, axis=0)
        self.keys = np.take_along_axis(keys, self.order, axis=0)

    @property
    def block(self) -> int:
        """Rows that are embedded at a time."""
        return max(1, CELLS // self.bits.size)

    def walk(self, rows: np.ndarray, bits: np.ndarray) -> Iterator[np.ndarray]:
        """The embeddings' symbols, place by place, for each row of words and walk (column)."""
        row, last = np.arange(len(rows))[:, None], rows.shape[1]
        symbols = np.concatenate([rows, np.full((len(rows), 1), -1)], axis=1).astype(np.uint64)
        at = np.zeros((len(rows), len(bits)), np.int64)
        for step in range(2 * self.width):
            own = symbols[row, np.minimum(at, last)]
            yield own
            at += ((own + np.uint64(7)) * bits[:, step] >> np.uint64(63)).astype(np.int64)

    def embedded_keys(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each row of words, the hash of the sampled places of its embedding in each table (column)."""
        embedded = np.stack(list(self.walk(rows, self.bits)))
        keys = np.repeat(sizes.astype(np.uint64)[:, None], len(self.bits), axis=1)
        row, table = np.arange(len(rows))[:, None], np.arange(len(self.bits))
        for k in range(SAMPLED):
            place = (self.places[:, k] * 2 * sizes[:, None]).astype(np.int64)
            keys += (embedded[place, row, table] + np.uint64(3)) * self.factors[k]
        return keys

    def candidates(self, windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Rows (window, row of an item) that share a key in some table."""
        own, hits = self.embedded_keys(windows, sizes), [np.empty((2, 0), np.int64)]
        for t in range(len(self.bits)):
            lo, hi = (np.searchsorted(self.keys[:, t], own[:, t], side) for side in ("left", "right"))
            hits.append(np.stack([np.repeat(np.arange(len(windows)), hi - lo), self.order[gather(lo, hi - lo), t]]))
        return np.unique(np.concatenate(hits, axis=1), axis=1)


class Benchmark:
    """Items prepared for the search: `texts` with their ids, at most share * words edits for a match."""

    def __init__(self, ids: list[int], texts: list[str], share: float, recall: float):
        codes, item, self.vocabulary = word_codes(pa.array(texts, pa.large_string()), None)
        self.ids, self.share = pa.array(ids, pa.int64()), share
        self.sizes = np.bincount(item, minlength=len(ids))
        self.filled = np.flatnonzero(self.sizes)
        begins = np.cumsum(self.sizes) - self.sizes
        self.tables = {}  # by the number of binary digits of a size, so that no item is filled up to twice its length
        for digits in {int(n).bit_length() for n in self.sizes[self.filled]}:
            items = self.filled[[int(n).bit_length() == digits for n in self.sizes[self.filled]]]
            sizes = self.sizes[items]
            column = np.arange(sizes.max())
            words = np.where(column < sizes[:, None], codes[np.minimum(begins[items][:, None] + column, len(codes) - 1)], -1)
            self.tables[digits] = Tables(items, words, sizes, share, recall)
        self.runs, self.own_runs = {}, {}  # of all items, and of those of each size
        for q in RUNS:
            runs, at = self.runs_of(codes, item, q)
            self.runs[q] = np.unique(runs)
            for size in np.unique(self.sizes):
                self.own_runs[q, int(size)] = np.unique(runs[self.sizes[item[at]] == size])

    def runs_of(self, codes: np.ndarray, text: np.ndarray, q: int) -> tuple[np.ndarray, np.ndarray]:
        """Runs of q known words inside one text, as numbers, and where they start."""
        n = max(0, len(codes) - q + 1)
        at = np.flatnonzero((np.min([codes[k : k + n] for k in range(q)], axis=0) >= 0) & (text[:n] == text[q - 1 :][:n]))
        return sum(codes[at + k] * len(self.vocabulary) ** (q - 1 - k) for k in range(q)), at

    def search(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        """Columns text, item, first word, words and edits: the best match of each item in each text."""
        codes, text, _ = word_codes(texts, self.vocabulary)
        shared = {}  # runs of words that are some item's, and where they start
        for q, known in self.runs.items():
            runs, at = self.runs_of(codes, text, q)
            some = np.isin(runs, known)
            shared[q] = runs[some], at[some]
        starts, sizes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for size in np.unique(self.sizes[self.filled]).tolist():
            # An edit changes q runs of q words at most, so a match keeps the others.
            enough, edits = np.ones(max(0, len(codes) - size + 1), bool), int(self.share * size)
            for q, (runs, at) in shared.items():
                total = np.zeros(len(codes) + 1, np.int32)
                total[at[np.isin(runs, self.own_runs[q, size])] + 1] = 1
                np.cumsum(total, out=total)
                enough &= total[max(0, size - q + 1) :][: len(enough)] - total[: len(enough)] >= size - q + 1 - q * edits
            own = np.flatnonzero(enough)
            starts.append(own[text[own] == text[own + size - 1]])
            sizes.append(np.full(len(starts[-1]), size))
        starts, sizes, found = np.concatenate(starts), np.concatenate(sizes), []
        digits = np.frexp(sizes)[1]  # as int.bit_length
        for d, tables in self.tables.items():
            own, column = np.flatnonzero(digits == d), np.arange(tables.width)
            for k in range(0, len(own), tables.block):
                start, size = starts[own[k : k + tables.block]], sizes[own[k : k + tables.block]]
                windows = np.where(column < size[:, None], codes[np.minimum(start[:, None] + column, len(codes) - 1)], -1)
                w, i = tables.candidates(windows, size)
                edits = edit_distances(windows[w], tables.words[i], size[w])
                near = edits <= (self.share * size[w]).astype(np.int64)
                found.append(np.stack([text[start[w]], tables.items[i], start[w], size[w], edits])[:, near])
        if not found:
            return [np.empty(0, np.int64)] * 5
        found = np.concatenate(found, axis=1)
        found = found[:, np.lexsort((found[2], found[4], found[1], found[0]))]
        first = np.ones(found.shape[1], bool)
        first[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
        found = found[:, first]
        found[2] -= np.searchsorted(text, found[0])
        return list(found)


def prepared(benchmark: DataFrame, share: float, recall: float) -> Iterator[Broadcast[Benchmark]]:
    """The benchmark's items (item_id, text), broadcast in blocks of ITEMS_PER_PASS."""
    items = iter(benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator())
    while block := list(islice(items, ITEMS_PER_PASS)):
        ids, texts = zip(*block, strict=True)
        yield benchmark.sparkSession.sparkContext.broadcast(Benchmark(list(ids), list(texts), share, recall))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE, recall: float = RECALL) -> DataFrame:
    """One row for each document and benchmark item that it repeats: (doc_id, item_id, start_word, n_words, edits).

    A window of as many words as the item matches if at most `share` of them were edited; the closest
    one is returned, the first among equals. Items and texts that are null or without words match
    nothing. Repeated documents or items give a row each.
    """
    found = docs.sparkSession.createDataFrame([], MATCHES)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    for items in prepared(benchmark, share, recall):
        found = found.unionByName(texts.mapInArrow(lambda batches, own=items: matches(batches, own.value), MATCHES))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE, recall: float = RECALL) -> DataFrame:
    """The documents, all columns, that repeat no benchmark item."""
    for items in prepared(benchmark, share, recall):
        docs = filter_texts(docs, lambda batch, own=items: ~np.isin(np.arange(batch.num_rows), own.value.search(batch["text"])[0]))
    return docs


def matches(batches: Iterator[pa.RecordBatch], items: Benchmark) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        text, item, start, words, edits = items.search(batch["text"])
        columns = [batch["doc_id"].take(pa.array(text)), items.ids.take(pa.array(item)), pa.array(start), pa.array(words, pa.int32()), pa.array(edits, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start_word", "n_words", "edits"])


def leaks_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items repeated in the documents of the corpus."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
