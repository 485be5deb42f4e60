"""Best-fit packing of tokenised documents into training sequences, planned on a length histogram.

Only counts of piece lengths are planned, never documents: at most one row for each length reaches
the driver, whatever the size of the corpus. The plan gives each length runs of slots, and every
piece takes the slot of its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.subwords import load, tokenizer_path
from adtrail.llm.tables import materialise, read_table, steps

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces of one length that are ranked together; a more frequent length is dealt over several groups.
RANK_GROUP = 20_000


def token_pieces(docs: DataFrame, tokenizer: str, sequence_length: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """The documents' token ids, each closed by `end_id`, cut into pieces of `sequence_length` ids.

    Takes doc_id and text, whatever other columns there are; null text counts as empty and gives
    one piece with the end id alone. Repeated rows are separate documents. With `with_ids` a column
    `ids` holds each piece's ids.
    """
    schema = PIECES + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            ids, sizes = load(tokenizer).encode(batch["text"], end_id)
            ids = ids.astype("<u4", copy=False)
            pieces = -(-sizes // sequence_length)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * sequence_length
            length = np.minimum(sizes[doc] - start, sequence_length)
            at = (np.cumsum(sizes) - sizes)[doc] + start
            crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
            columns = [batch["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
            if with_ids:  # the pieces lie one after another
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.view("<i4"))))
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def plan_slots(counts: dict[int, int], sequence_length: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs (length, first_rank, count, first_sequence, offset): the pieces of that length with
    ranks first_rank ... first_rank + count - 1 go to as many consecutive sequences, at `offset`.
    Sequences with equal room are handled together as ranges, so the work depends on the number of
    different lengths and not on how many pieces there are.
    """
    runs, rooms, ranges, opened = [], [], {}, 0  # rooms: sorted; ranges: room -> [(first sequence, how many)]
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                first, n = ranges[room].pop()
                if not ranges[room]:
                    del ranges[room], rooms[k]
            else:
                room, first, n = sequence_length, opened, -(-left // (sequence_length // length))
                opened += n
            taken = min(n, left)
            if taken < n:
                ranges.setdefault(room, []).append((first + taken, n - taken))
                if room not in rooms[k : k + 1]:
                    insort(rooms, room)
            runs.append((length, rank, taken, first, sequence_length - room))
            if room > length:
                if room - length not in ranges:
                    insort(rooms, room - length)
                ranges.setdefault(room - length, []).append((first, taken))
            rank, left = rank + taken, left - taken
    return runs


def pack(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Give every piece a sequence_id and an offset in it, for pieces of 1 to `sequence_length` ids.

    Needs doc_id, piece, length and ids_crc32; other columns pass through. The rank of a piece within its length comes
    from two levels, the place of its group and its place in the group, so that a length shared by a
    large part of the corpus is ranked by many tasks. Equal rows may swap slots, which changes nothing.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = np.array(plan_slots(counts, sequence_length), np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    spark = pieces.sparkSession

    groups = {"length": pa.array(list(counts), pa.int64()), "_groups": pa.array([1 + n // RANK_GROUP for n in counts.values()], pa.int64())}
    groups = spark.createDataFrame(pa.table(groups))
    order = ["doc_id", "piece", "ids_crc32"]
    grouped = pieces.join(F.broadcast(groups), "length").withColumn("_rank_group", F.pmod(F.xxhash64(*order), "_groups")).drop("_groups")
    before = grouped.groupBy("length", "_rank_group").agg(F.count("*").alias("n"))
    before = before.withColumn("_before", F.sum("n").over(Window.partitionBy("length").orderBy("_rank_group")) - F.col("n")).drop("n")
    rank = F.row_number().over(Window.partitionBy("length", "_rank_group").orderBy(*order))
    ranked = grouped.withColumn("_in_group", rank).join(before, ["length", "_rank_group"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_in_group") - 1)

    length, first_rank, _, first, offset = runs.T
    shift = int(max([0, *counts.values()])) + 1

    keys = length * shift + first_rank

    @F.arrow_udf("sequence_id long, offset long")
    def slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        own = ranks.to_numpy()
        run = np.searchsorted(keys, lengths.to_numpy() * shift + own, "right") - 1
        return pa.StructArray.from_arrays([pa.array(first[run] + own - first_rank[run]), pa.array(offset[run])], ["sequence_id", "offset"])

    # only lengths and ranks go to Python, not the pieces' ids
    return ranked.withColumn("_slot", slot("length", "_rank")).select(*pieces.columns, "_slot.sequence_id", "_slot.offset")


def packed_documents(docs: DataFrame, tokenizer: str, sequence_length: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenise `docs` and pack them: one row per piece with its sequence and place and, if asked for, its ids."""
    pieces = materialise(token_pieces(docs, tokenizer, sequence_length, end_id, with_ids), "token-pieces")
    return pack(pieces, sequence_length)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the corpus, packed into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
