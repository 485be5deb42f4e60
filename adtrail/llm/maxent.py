"""Scores of texts by a hashed maximum-entropy language model with word classes.

A word's probability is that of its class after the two words before it, times its own within the
class. The first factor is a maximum-entropy model over the class before (n-gram), the class before
that (skip), and a hash of both; the second is the word's smoothed share of its class. Frequent words
are classes of their own; the others are classed by their endings, so unseen words have a class too.

Texts are read once and kept as word numbers in blocks with a list of distinct words each. Counts
cover every training text, and reach the blocks by a join on word hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.tables import materialise, offsets, read_table, steps

CLASSES = 64
FREQUENT = 24  # words with a class of their own, the end of a text among them
BUCKETS = 4096  # for the hash of two classes
UPDATES = 20
RATE = 0.5
END = b"\n"  # no word holds white space

BLOCKS = "block long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, low binary, high binary, hashes array<long>, endings array<short>, trained array<long>"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def block_of(batch: pa.RecordBatch) -> dict:
    """Word numbers of a batch of texts (each closed by the end token), and the distinct words by hash, ending and training count."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
    coded = words.flatten().dictionary_encode()
    distinct = [*coded.dictionary.cast(pa.large_binary()).to_pylist(), END]
    codes = coded.indices.to_numpy()
    text = np.repeat(np.arange(len(words)), np.diff(offsets(words)))
    if b"" in distinct:  # white space at the start or end of a text
        some = codes != distinct.index(b"")
        codes, text = codes[some], text[some]
    sizes = np.bincount(text, minlength=len(words)) + 1
    closed = np.full(sizes.sum(), len(distinct) - 1, np.uint32)
    inner = np.ones(len(closed), bool)
    inner[np.cumsum(sizes) - 1] = False
    closed[inner] = codes
    trained = np.bincount(closed[np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), sizes)], minlength=len(distinct))
    return {
        "doc_ids": batch["doc_id"].to_pylist(),
        "held_out": batch["held_out"].to_pylist(),
        "sizes": sizes.tolist(),
        "low": (closed & 0xFFFF).astype("<u2").tobytes(),
        "high": (closed >> 16).astype("<u2").tobytes(),
        "hashes": np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64).view(np.int64),
        "endings": np.array([FREQUENT + zlib.crc32(w[-2:]) % (CLASSES - FREQUENT) for w in distinct], np.int16),
        "trained": trained,
    }


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows with their lists as numpy arrays, but doc_ids, which may be null."""
    for batch in batches:
        for k in range(batch.num_rows):
            cells = {name: batch.column(name)[k] for name in batch.schema.names}
            lists = {n for n, c in cells.items() if isinstance(c, pa.ListScalar) and c.is_valid}
            yield {n: c.values if n == "doc_ids" else c.values.to_numpy(zero_copy_only=False) if n in lists else c.as_py() for n, c in cells.items()}


def word_numbers(row: dict) -> np.ndarray:
    return np.frombuffer(row["low"], "<u2").astype(np.uint32) | np.frombuffer(row["high"], "<u2").astype(np.uint32) << 16


def word_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts for (doc_id, text, held_out)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(steps(batches)):
            row = {"block": TaskContext.get().partitionId() << 32 | k} | block_of(batch)
            yield pa.RecordBatch.from_pylist([row], schema)

    longs = pa.list_(pa.int64())
    types = [pa.int64(), longs, pa.list_(pa.bool_()), longs, pa.binary(), pa.binary(), longs, pa.list_(pa.int16()), longs]
    schema = pa.schema(list(zip([c.split()[0] for c in BLOCKS.split(", ")], types, strict=True)))
    return docs.mapInArrow(build, BLOCKS)


def classes_of(row: dict, frequent: dict[int, int]) -> np.ndarray:
    """Class of each distinct word of a block."""
    classes, hashes = row["endings"].astype(np.int64), row["hashes"]
    keys = np.sort(np.fromiter(frequent, np.int64, len(frequent)))
    own = np.flatnonzero(np.isin(hashes, keys))
    classes[own] = [frequent[h] for h in hashes[own].tolist()]
    return classes


def contexts(classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each token the classes of the two before it, as one number; a text starts after two ends (class 0)."""
    before = np.zeros((2, len(classes)), np.int64)
    place = np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for k in (1, 2):
        before[k - 1, k:] = classes[:-k]
        before[k - 1, place < k] = 0
    return before[1] * CLASSES + before[0]


def count_contexts(blocks: DataFrame, frequent: dict[int, int]) -> DataFrame:
    """(context, class, n) over all training tokens: CLASSES ** 3 rows at most, whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for row in rows_of(batches):
            classes = classes_of(row, frequent)[word_numbers(row)]
            learn = np.repeat(~row["held_out"].astype(bool), row["sizes"])
            total += np.bincount((contexts(classes, row["sizes"]) * CLASSES + classes)[learn], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen // CLASSES), pa.array(seen % CLASSES), pa.array(total[seen])], ["context", "class", "n"])

    counted = blocks.select("sizes", "held_out", "low", "high", "hashes", "endings").mapInArrow(count, "context long, class long, n long")
    return counted.groupBy("context", "class").agg(F.sum("n").alias("n"))


def feature_rows(context: np.ndarray) -> np.ndarray:
    """The weight rows that a context switches on: bias, class before, class two before (skip), hash of both."""
    far, near = context // CLASSES, context % CLASSES
    both = (context.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % BUCKETS
    return np.stack([np.zeros_like(context), 1 + near, 1 + CLASSES + far, 1 + 2 * CLASSES + both])


def log_chances(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural log probability of every class (column) in each context (row)."""
    scores = weights[feature_rows(context)].sum(axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def fit_classes(counted: DataFrame, updates: int = UPDATES) -> np.ndarray:
    """Train the class model: in each update every partition sends the gradient of its contexts.

    Gradients are scaled by the sum of their squares so far (Adagrad). Returns the log probabilities
    of the classes in all CLASSES ** 2 contexts.
    """
    weights = np.zeros((1 + 2 * CLASSES + BUCKETS, CLASSES))
    squares = np.full(weights.shape, 1e-12)
    rows = counted.repartition("context").rdd.mapPartitions(lambda part: [np.array([tuple(r) for r in part], np.int64).reshape(-1, 3)]).cache()
    total = max(1, rows.map(lambda r: int(r[:, 2].sum())).sum())

    def gradient(part: np.ndarray, weights: np.ndarray) -> np.ndarray:
        context, own = np.unique(part[:, 0], return_inverse=True)
        left = np.zeros((len(context), CLASSES))
        np.add.at(left, (own, part[:, 1]), part[:, 2])
        left -= left.sum(axis=1, keepdims=True) * np.exp(log_chances(weights, context))
        out = np.zeros_like(weights)
        for on in feature_rows(context):
            np.add.at(out, on, left)
        return out

    for _ in range(updates):
        shared = rows.context.broadcast(weights)
        step = rows.map(lambda part, w=shared: gradient(part, w.value)).treeReduce(np.add) / total
        squares += step**2
        weights = weights + RATE * step / np.sqrt(squares)
        shared.unpersist()
    rows.unpersist()
    return log_chances(weights, np.arange(CLASSES**2))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts, learned from those that are not held out.

    Returns doc_id, held_out, n_tokens and n_known (tokens seen in training), both with the end of
    the text, train_tokens, base_score (add-one unigram) and score (the model). Words are separated by
    ASCII white space, with A-Z in lower case. Null text counts as empty: its end alone is scored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    blocks = materialise(word_blocks(texts), "word-blocks")
    distinct = F.arrays_zip("hashes", "endings", "trained")
    words = blocks.select("block", F.posexplode(distinct).alias("number", "word")).select("block", "number", F.col("word.hashes").alias("hash"), "word.endings", "word.trained")
    counts = materialise(words.groupBy("hash").agg(F.sum("trained").alias("n"), F.first("endings").alias("ending")).where("n > 0"), "word-counts")

    top = [r["hash"] for r in counts.orderBy(F.desc("n"), "hash").limit(FREQUENT).collect()]
    end = int(np.uint64(xxhash.xxh64_intdigest(END)).astype(np.int64))
    frequent = {h: k for k, h in enumerate([end, *(h for h in top if h != end)][:FREQUENT])}
    in_class = np.zeros((2, CLASSES))
    for r in counts.where(~F.col("hash").isin(list(frequent))).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        in_class[:, r["ending"]] = r["n"], r["v"]
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    table = docs.sparkSession.sparkContext.broadcast(fit_classes(count_contexts(blocks, frequent)).astype(np.float32))

    # Only hashes meet the counts here, and only word numbers, endings and counts meet again in a block.
    hashes = blocks.select("block", F.posexplode("hashes").alias("number", "hash"))
    found = hashes.join(counts.select("hash", "n"), "hash").withColumn("own", F.create_map(*(F.lit(x) for pair in frequent.items() for x in pair))[F.col("hash")])
    known = found.groupBy("block").agg(F.collect_list(F.struct("number", "n")).alias("known"), F.collect_list(F.when(F.col("own").isNotNull(), F.struct("number", "own"))).alias("own"))
    known = known.select("block", F.col("known.number").alias("numbers"), F.col("known.n").alias("counts"), F.col("own.number").alias("frequent"), F.col("own.own").alias("classes"))
    blocks = blocks.drop("trained", "hashes").join(known, "block", "left")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            sizes, numbers, classes = row["sizes"], word_numbers(row), row["endings"].astype(np.int64)
            n = np.zeros(len(classes))
            if row["numbers"] is not None:
                n[row["numbers"]] = row["counts"]
                classes[row["frequent"]] = row["classes"]
            base = np.log10((n + 1) / (size["n"] + size["v"] + 1))
            own = np.where(classes < FREQUENT, 0, np.log10((n + 1) / (in_class.sum(axis=0)[classes] + 1)))
            token = classes[numbers]
            model = own[numbers] + table.value[contexts(token, sizes), token] / np.log(10)
            begins = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(x, begins) for x in ((n > 0).astype(np.int64)[numbers], base[numbers], model)]
            columns = [row["doc_ids"], pa.array(row["held_out"]), pa.array(sizes), pa.array(sums[0]), pa.array(np.full(len(sizes), size["n"])), *map(pa.array, sums[1:])]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCORES.split(", ")])

    return blocks.mapInArrow(score, SCORES)


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents of the corpus, learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(read_table(spark, data_dir, "documents"), held_out)
