"""Token ids stored as directly addressable codes.

An id is split into chunks of eight bits. Level 0 holds every id's lowest chunk; a bitmap marks the
ids that go on, and level 1 holds the next chunk of those alone, and so on. A rank directory counts
the marks before every 512th position, so the place of any id in the next level is one look-up and a
short count: a token or a document is read without decoding what lies before it.

A segment holds the ids of consecutive documents:

    b"DAC1", uint32 number of levels, then for each level
    uint64 chunks, uint8[chunks] values, uint8[ceil(chunks / 8)] bitmap, uint32[ceil(chunks / 512)] ranks

Segments are rows of Parquet files, in ascending order of doc_id, with the ids and lengths of their
documents, so they can be written to and read from any store that Spark reaches.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.subwords import load, tokenizer_path
from adtrail.llm.tables import read_table, steps
from adtrail.streaming.runner import new_run_dir

MAGIC = b"DAC1"
RANK_STEP = 512
SEGMENTS = "part int, before long, doc_ids array<long>, n_tokens array<long>, codes binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def encode_codes(ids: np.ndarray) -> bytes:
    """A segment with the given ids, each below 2**32."""
    ids = np.asarray(ids, np.uint32)
    levels = []
    while True:
        more = ids > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64) if len(more) else np.empty(0, np.int64)
        ranks = (np.cumsum(marks) - marks).astype("<u4")
        levels += [struct.pack("<Q", len(ids)), ids.astype(np.uint8).tobytes(), bitmap.tobytes(), ranks.tobytes()]
        if not more.any():
            return MAGIC + struct.pack("<I", len(levels) // 4) + b"".join(levels)
        ids = ids[more] >> 8


class TokenCodes:
    """Random access to the ids of a segment: `codes[i]`, or `codes.read(start, stop)`."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a segment of token codes")
        self.levels, at = [], 8
        for _ in range(struct.unpack_from("<I", data, 4)[0]):
            n = struct.unpack_from("<Q", data, at)[0]
            bits, ranks = -(-n // 8), -(-n // RANK_STEP)
            values = np.frombuffer(data, np.uint8, n, at + 8)
            bitmap = np.frombuffer(data, np.uint8, bits, at + 8 + n)
            self.levels.append((values, bitmap, np.frombuffer(data, "<u4", ranks, at + 8 + n + bits)))
            at += 8 + n + bits + 4 * ranks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        return int(self.read(i, i + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from start to stop, touching only their own chunks and one rank block a level."""
        out = np.zeros(max(0, stop - start), np.uint32)
        where: np.ndarray | slice = slice(None)
        for k, (values, bitmap, ranks) in enumerate(self.levels):
            if stop <= start:
                break
            out[where] |= values[start:stop].astype(np.uint32) << np.uint32(8 * k)
            block = start // RANK_STEP
            bits = np.unpackbits(bitmap[block * RANK_STEP // 8 : -(-stop // 8)], bitorder="little")
            own = start - block * RANK_STEP
            more = np.flatnonzero(bits[own : own + stop - start])
            start = int(ranks[block]) + int(np.count_nonzero(bits[:own]))
            stop = start + len(more)
            where = more if k == 0 else where[more]
        return out


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Tokenise `docs` (doc_id, text) and write them as segments in ascending order of doc_id.

    Null text counts as empty and gives the end id alone; a null doc_id comes first. Rows with the
    same doc_id stay separate, in order of their text's hash.
    """
    text_hash = F.xxhash64("text")
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id", text_hash).sortWithinPartitions("doc_id", text_hash)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in steps(batches):
            ids, sizes = load(tokenizer).encode(batch["text"], end_id)
            row = [[part], [before], [batch["doc_id"].to_pylist()], [sizes.tolist()], [encode_codes(ids)]]
            yield pa.RecordBatch.from_pydict(dict(zip(["part", "before", "doc_ids", "n_tokens", "codes"], row, strict=True)), schema)
            before += len(ids)

    schema = pa.schema({"part": pa.int32(), "before": pa.int64(), "doc_ids": pa.list_(pa.int64()), "n_tokens": pa.list_(pa.int64()), "codes": pa.binary()})
    ordered.mapInArrow(write, SEGMENTS).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of segments: where its ids start among all ids, how many there are, and their CRC-32.

    One total for each written part reaches the driver, to place the parts one after another.
    """
    segments = spark.read.schema(SEGMENTS).parquet(folder)
    totals = segments.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    starts, total = {}, 0
    for r in sorted(totals.collect()):
        starts[r["part"]], total = total, total + r["n"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, doc_ids, sizes, data in zip(*batch.columns, strict=True):
                codes, sizes = TokenCodes(data.as_py()), sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(codes.read(a, b).astype("<u4", copy=False)) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                first = starts[part.as_py()] + before.as_py()
                columns = [doc_ids.values, pa.array(first + ends - sizes), pa.array(sizes), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.mapInArrow(read, DOCUMENTS)


def tokenise_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents of the corpus as token codes and read every document back from the files."""
    folder = new_run_dir(spark, "token-codes")
    write_tokens(read_table(spark, data_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_tokens(spark, folder)
