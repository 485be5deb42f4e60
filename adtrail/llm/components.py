"""Connected components of an edge table by Spark joins."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.tables import materialise

#: Edges that a task joins into trees at a time.
JOINED = 1 << 20


def _with_least(edges: DataFrame) -> DataFrame:
    """(a, b, least): every edge with the smallest of a and its neighbours."""
    return edges.join(edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("least")), "a")


def _relinked(edges: DataFrame) -> DataFrame:
    """Neighbours linked to the smallest one they know: first a node's larger neighbours, then its smaller ones."""
    both = edges.union(edges.select("b", "a"))
    larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    smaller = _with_least(larger)
    return smaller.select("a", F.col("least").alias("b")).union(smaller.select(F.col("b"), "least").where("b <> least")).distinct()


def trees(edges: Iterator[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each node is connected to by these edges, for nodes that have a smaller one."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while top in parent:
            top = parent[top]
        while node != top:
            parent[node], node = top, parent[node]
        return top

    for a, b in edges:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in list(parent)}


def _joined(batches: Iterator[pa.RecordBatch], most: int = JOINED) -> Iterator[pa.RecordBatch]:
    """Edges that connect the same nodes, from each to the smallest one of its tree; `most` or so are joined at a time."""
    held, size = [], 0
    pieces = (batch.slice(k, most) for batch in batches for k in range(0, batch.num_rows, most))
    for batch in chain(pieces, [None]):
        if batch is not None:
            held.append(batch)
            size += batch.num_rows
        if held and (batch is None or size >= most):
            found = trees(pair for x in held for pair in zip(x["a"].to_pylist(), x["b"].to_pylist(), strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], ["a", "b"])
            held, size = [], 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b): root is the smallest node that it is connected to.

    Tasks join the edges they have into trees of depth one. Where a node is in several trees, edges are
    relinked across tasks by joins, and joined again. Few edges meet in one task and need one round; the
    number of rounds grows with the logarithm of the longest chain at most. Each round is written to
    the shared folder, so a lost executor repeats one round at most.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges = materialise(edges.mapInArrow(_joined, "a long, b long"), "components")
        places = edges.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n")).union(edges.select("b", F.lit(1).cast("long")).distinct())
        if places.groupBy("node").agg(F.sum("n").alias("n")).where("n > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        edges = _relinked(edges)
