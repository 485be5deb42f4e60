"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.components import connected_components
from adtrail.llm.tables import materialise, read_table, steps

BITS = 64
SEED = 42
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 text: a bit is set if over half of the shingles' XXH64 hashes have it."""
    words = text.lower().split()  # of bytes: lower-cases A-Z and splits at ASCII white space alone
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    shingles = zip(*(words[k:] for k in range(shingle_words)), strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], ">u8")
    ones = sum(np.unpackbits(hashes[k : k + COUNTED].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64) for k in range(0, len(hashes), COUNTED))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every document; null or wordless text has fingerprint 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"].cast(pa.large_binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(hashed, "doc_id long, fingerprint long")


def signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def covering_masks(distance: int) -> list[int]:
    """2**(distance + 1) - 1 masks such that any `distance` bits lie outside one of them.

    Every bit has a non-zero vector of distance + 1 binary digits, and the mask of a non-zero vector v
    holds the bits whose vectors have an odd product with v. Some v is orthogonal to the vectors of
    any `distance` bits, so two fingerprints that differ in those bits alone agree on that mask.
    """
    n = 2 ** (distance + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if ((1 + bit % n) & v).bit_count() % 2) for v in range(1, n + 1)]


def linked_fingerprints(found: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect all of the distinct fingerprints (column `fingerprint`) within `distance` bits.

    A fingerprint that shares no masked value with another has no partner. The others are checked
    exactly without comparing pairs: two values within an even distance d have a common centre within
    d / 2 bits of both, and values with a common centre are within d. A centre has at most as many
    neighbours as there are values around it (65 for d = 2), however large a group of copies is.
    """
    value = F.col("fingerprint")
    masked = F.array(*(F.struct(F.lit(k).alias("table"), value.bitwiseAND(F.lit(signed(m))).alias("key")) for k, m in enumerate(covering_masks(distance))))
    keys = found.select("fingerprint", F.inline(masked))
    shared = keys.groupBy("table", "key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high")
    partners = keys.join(shared, ["table", "key"], "left_semi").select("fingerprint").distinct()

    flips = [sum(1 << b for b in bits) for k in range(distance // 2 + 1) for bits in combinations(range(BITS), k)]
    centres = partners.select("fingerprint", F.explode(F.array(*(F.lit(signed(f)) for f in flips))).alias("flip"))
    centres = centres.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre")).agg(F.collect_set("fingerprint").alias("near"))
    near = centres.where(F.size("near") > 1).select(F.array_min("near").alias("b"), F.explode("near").alias("a"))
    return near.where("a <> b").select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document, with component_id the smallest doc_id linked to it.

    Documents link if their fingerprints differ in at most `distance` bits, an even number; links
    carry over. Equal fingerprints become one row before anything is compared. Documents without
    words have fingerprint zero and link like any other. A null doc_id is never a component_id unless
    the whole component has none.
    """
    if distance % 2 or distance < 0:
        raise ValueError("distance must be even")
    rows = materialise(fingerprints(docs, shingle_words), "fingerprints")
    firsts = materialise(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(firsts, distance)).withColumnRenamed("node", "fingerprint")
    members = firsts.join(roots, "fingerprint")
    linked = members.join(members.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("fingerprint", "component_id")
    classes = firsts.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(classes, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of the corpus."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
