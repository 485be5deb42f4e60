"""Approximate nearest neighbours of vectors: a neighbour graph by NN-descent, searched greedily.

NN-descent improves a first graph by the rule that a neighbour of a neighbour is likely a neighbour: in
each round Spark joins every node with the nodes around it, and their distances to each other offer
new neighbours to all of them. A query walks the graph from its own node to ever closer ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.tables import materialise, read_table

DEGREE = 24  # neighbours kept for each node, and as many nodes that name it as theirs
ROUNDS = 3
BEAM = 160  # closest nodes that a query keeps and walks on from
STEPS = 20
#: For the first graph: vectors in a block are compared with each other, blocks form around leaders.
BLOCK = 1000
LEADERS = 2048
STARTS = 3
LONGEST = 1e15  # largest component in a graph, in units of the usual one

EDGES = "node long, near long, distance float"


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """(node, vector, ids): equal vectors are one node, named by the smallest of its first `copies` ids.

    Vectors that are null, zero, or hold null or non-finite components take no part, nor do those of
    another length than most (the longer one among equals).
    """
    own = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where("vec_id IS NOT NULL")
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    own = own.where(fine)
    length = own.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), F.desc("n")).first()
    own = own.where(F.size("vector") == (length["n"] if length else 0)).distinct()
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return own.withColumn("place", first).where(F.col("place") <= copies).groupBy("vector").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids"))


def stacked(structs: pa.StructArray, field: str) -> np.ndarray:
    """Rows of shortened() vectors as a matrix."""
    values = structs.field(field).to_pylist()
    rows = np.frombuffer(b"".join(values), short_type(len(values[0]) // 2 - 2))
    return rows["parts"].astype(np.float32) * rows["scale"][:, None]


def short_type(length: int) -> np.dtype:
    return np.dtype([("scale", np.float32), ("parts", np.float16, (length,))])


def shortened(x: np.ndarray) -> list[bytes]:
    """Each row in half precision relative to its own largest component, after that component."""
    rows = np.empty(len(x), short_type(x.shape[1]))
    rows["scale"] = np.abs(x).max(axis=1)
    rows["parts"] = x / np.maximum(rows["scale"], np.finfo(np.float32).tiny)[:, None]
    return [r.tobytes() for r in rows]


def scaled(vectors: list, unit: float) -> np.ndarray:
    """Vectors as rows in single precision, in units of `unit`; very long ones keep their direction only, so that squares stay finite."""
    x = np.stack(vectors) / unit
    return (x * np.minimum(1, LONGEST / np.abs(x).max(axis=1, keepdims=True))).astype(np.float32)


def squared(x: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to each other."""
    size = (x**2).sum(axis=1)
    return np.maximum(size[:, None] + size - 2 * x @ x.T, 0)


def edges(node: np.ndarray, near: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(near), pa.array(distance.astype(np.float32))], ["node", "near", "distance"])


def inside_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The closest members of its block for each node."""
    for batch in batches:
        for row in batch["members"]:
            ids = row.values.field("node").to_numpy()
            if len(ids) > 1:
                distance = squared(stacked(row.values, "short"))
                np.fill_diagonal(distance, np.inf)
                k = min(DEGREE, len(ids) - 1)
                best = np.argpartition(distance, k - 1, axis=1)[:, :k]
                yield edges(np.repeat(ids, k), ids[best.ravel()], np.take_along_axis(distance, best, axis=1).ravel())


def around_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes around the same one that are closer than the farthest neighbour either has."""
    for batch in batches:
        found = []
        for row in batch["members"]:
            ids, limit = row.values.field("node").to_numpy(), row.values.field("reach").to_numpy()
            distance = squared(stacked(row.values, "short"))
            a, b = np.nonzero((distance < limit[:, None]) & (ids[:, None] != ids))
            found.append((ids[a], ids[b], distance[a, b]))
        if found:
            node, near, distance = map(np.concatenate, zip(*found, strict=True))
            order = np.lexsort((near, node))
            first = np.ones(len(order), bool)
            first[1:] = (np.diff(node[order]) != 0) | (np.diff(near[order]) != 0)
            yield edges(*(x[order[first]] for x in (node, near, distance)))


def closest(found: DataFrame, degree: int = DEGREE) -> DataFrame:
    """The `degree` nearest of each node's neighbours."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy("distance", "near"))
    return found.groupBy("node", "near").agg(F.min("distance").alias("distance")).withColumn("rank", rank).where(F.col("rank") <= degree).drop("rank")


def both_ways(graph: DataFrame) -> DataFrame:
    """(node, near): each node's neighbours, and the closest DEGREE nodes that name it as theirs."""
    named = closest(graph.select(F.col("near").alias("node"), F.col("node").alias("near"), "distance"))
    return graph.select("node", "near").union(named.select("node", "near")).distinct()


def neighbour_graph(nodes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(node, near, distance) with DEGREE neighbours of each row of nodes (node, vector)."""
    usual = nodes.agg(F.percentile_approx(F.array_max(F.transform("vector", F.abs)), 0.5)).first()[0] or 1.0
    leaders = nodes.orderBy(F.xxhash64("node")).limit(LEADERS * STARTS).select("vector").toArrow()["vector"].to_pylist()
    leaders = scaled(leaders, usual) if leaders else np.empty((0, 0), np.float32)
    few = max(1, min(LEADERS, nodes.count() // BLOCK))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors in half precision, and the nearest leader in each of the first graph's starts."""
        for batch in batches:
            if batch.num_rows:
                x = scaled([v.values.to_numpy() for v in batch["vector"]], usual)
                own = [leaders[k::STARTS][:few] for k in range(STARTS)]
                blocks = np.stack([np.argmin((y**2).sum(axis=1) - 2 * x @ y.T, axis=1) if len(y) else np.zeros(len(x), np.int64) for y in own], axis=1)
                yield pa.RecordBatch.from_arrays([batch["node"], pa.array(shortened(x), pa.binary()), pa.array(list(blocks))], ["node", "short", "blocks"])

    short = materialise(nodes.select("node", "vector").mapInArrow(shorten, "node long, short binary, blocks array<long>"), "short-vectors")
    member = F.struct("node", "short")
    placed = short.select("node", "short", F.posexplode("blocks").alias("start", "block"))
    parts = placed.groupBy("start", "block").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("parts"))  # large blocks are dealt out
    blocks = placed.join(parts, ["start", "block"]).groupBy("start", "block", F.pmod(F.xxhash64("node"), "parts").alias("part"))
    graph = materialise(closest(blocks.agg(F.collect_list(member).alias("members")).select("members").mapInArrow(inside_blocks, EDGES)), "neighbours")

    for _ in range(rounds):
        reach = graph.groupBy("node").agg(F.when(F.count("*") < DEGREE, float("inf")).otherwise(F.max("distance")).cast("float").alias("reach"))
        known = short.select("node", "short").join(reach, "node")
        around = both_ways(graph).select(F.col("node").alias("centre"), F.col("near").alias("node")).join(known, "node")
        members = around.groupBy("centre").agg(F.collect_list(F.struct("node", "reach", "short")).alias("members"))
        graph = materialise(closest(members.select("members").mapInArrow(around_nodes, EDGES).union(graph)), "neighbours")
    return graph


def euclidean(a: str, b: str) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, beam: int = BEAM) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each row of vectors (vec_id, embedding) that `queries` selects.

    Scores are Euclidean distances in double precision, ties go to the smaller vec_id, and a row is
    not its own neighbour. A repeated row counts once.
    """
    nodes = materialise(distinct_vectors(vectors, k + 1), "distinct-vectors")
    links = materialise(both_ways(neighbour_graph(nodes)), "links")
    valid = vectors.where(queries).select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("vector")).distinct()
    asked = materialise(valid.join(nodes, "vector").select("query_id", F.col("node").alias("start"), F.col("vector").alias("query")), "queries")
    starts = asked.select(F.col("start").alias("query_node"), "query").distinct()

    found = starts.select("query_node", F.col("query_node").alias("node"), F.lit(0.0).alias("distance"), F.lit(False).alias("walked"))
    rank = F.row_number().over(Window.partitionBy("query_node").orderBy("distance", "node"))
    for _ in range(STEPS):
        new = found.where("NOT walked").join(links, "node").select("query_node", F.col("near").alias("node")).distinct()
        new = new.join(found, ["query_node", "node"], "left_anti").join(nodes.select("node", "vector"), "node").join(starts, "query_node")
        new = new.select("query_node", "node", euclidean("query", "vector").alias("distance"), F.lit(False).alias("walked"))
        walked = found.withColumn("walked", F.lit(True)).union(new)
        found = materialise(walked.withColumn("rank", rank).where(F.col("rank") <= beam).drop("rank"), "found")
        if found.where("NOT walked").isEmpty():
            break

    near = asked.select("query_id", F.col("start").alias("query_node")).join(found, "query_node").join(nodes.select("node", "ids"), "node")
    near = near.select("query_id", F.explode("ids").alias("vec_id"), F.col("distance").alias("score")).where("vec_id <> query_id")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
