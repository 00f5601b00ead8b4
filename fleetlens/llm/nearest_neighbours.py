"""Approximate nearest neighbours by cosine, through stable projections indexed by kd-trees.

Vectors are scaled to length one, so the nearest by cosine are the nearest by distance, and are
projected on a few Gaussian directions. For a point at distance ``s`` from a query, the squared
projected distance divided by ``s**2`` follows a chi-square distribution with as many degrees of
freedom as there are directions. A search takes points in growing projected distance ``r``,
verifies them on the original vectors, and stops once a point nearer than the current k-th best
would have shown up within ``r`` with the wanted confidence.

The upper levels of the kd-tree come from a bounded sample and cut the projected space into
cells; each cell is one group of rows with a kd-tree of its own. A query first searches the cell
it lies in, then only those other cells that the chi-square test cannot rule out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_embeddings, stored

FOUND = "query_id long, vec_id long, score double"


def chi_square_share(x: np.ndarray, freedom: int) -> np.ndarray:
    """Chance that a chi-square variable with an even number of degrees of freedom is below x."""
    half = np.minimum(np.asarray(x, dtype=float) / 2, 700.0)
    term, total = np.ones_like(half), np.ones_like(half)
    for i in range(1, freedom // 2):
        term = term * half / i
        total = total + term
    return 1 - np.exp(-half) * total


def projection(dimension: int, directions: int, seed: int = 7) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimension, directions))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; scaling by the largest component first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class Cells:
    """The upper levels of a kd-tree: a complete binary tree of cuts through the projected space."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, directions = depth, points.shape[1]
        count = 2**depth
        self.axis, self.cut = np.zeros(count, dtype=int), np.zeros(count)
        self.low = np.full((2 * count, directions), -np.inf)
        self.high = np.full((2 * count, directions), np.inf)
        members = {1: points}
        for node in range(1, count):
            own = members.pop(node)
            axis = int(np.argmax(own.std(axis=0))) if len(own) else 0
            cut = float(np.median(own[:, axis])) if len(own) else 0.0
            self.axis[node], self.cut[node] = axis, cut
            for child in (2 * node, 2 * node + 1):
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node, axis] = self.low[2 * node + 1, axis] = cut
            above = own[:, axis] > cut
            members[2 * node], members[2 * node + 1] = own[~above], own[above]
        self.low, self.high = self.low[count:], self.high[count:]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell that each point lies in."""
        node = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - 2**self.depth

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared projected distance from a point to each cell."""
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        return (gap * gap).sum(axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Leaves of a kd-tree over the points of one cell, as arrays of row numbers."""
    found, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= size:
            found.append(rows)
            continue
        axis = int(np.argmax(np.ptp(points[rows], axis=0)))
        rows = rows[np.argsort(points[rows, axis], kind="stable")]
        open_nodes += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return found


def _search_cell(
    rows: pa.Table, queries: pa.Table, k: int, directions: int, confidence: float, leaf_rows: int
) -> pa.Table:
    """The best k candidates of one cell for each query sent to it."""
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(rows) and len(queries):
        original, ids = _matrix(rows["embedding"]), rows["vec_id"].to_numpy()
        vectors = unit(original)
        plane = projection(vectors.shape[1], directions)
        points, asked = vectors @ plane, unit(_matrix(queries["embedding"]))
        leaves = _leaves(points, leaf_rows)
        low = np.array([points[x].min(axis=0) for x in leaves])
        high = np.array([points[x].max(axis=0) for x in leaves])
        for query, query_id, bound in zip(
            asked, queries["vec_id"].to_pylist(), queries["bound"].to_pylist(), strict=True
        ):
            at = query @ plane
            gap = np.maximum(0, np.maximum(low - at, at - high))
            reach = (gap * gap).sum(axis=1)
            best_id, best_score = np.empty(0, dtype=ids.dtype), np.empty(0)
            for leaf in np.argsort(reach):
                if bound is not None and chi_square_share(reach[leaf] / max(bound, 1e-12), directions) >= confidence:
                    break
                near = leaves[leaf][ids[leaves[leaf]] != query_id]
                best_id = np.concatenate([best_id, ids[near]])
                best_score = np.concatenate([best_score, (vectors[near] * query).sum(axis=1)])
                first = np.lexsort((best_id, -best_score))[:k]
                best_id, best_score = best_id[first], best_score[first]
                if len(first) == k:
                    worst = max(0.0, 2 - 2 * float(best_score[-1]))
                    bound = worst if bound is None else min(bound, worst)
            out["query_id"] += [query_id] * len(best_id)
            out["vec_id"] += best_id.tolist()
            out["score"] += best_score.tolist()
    return pa.table(
        {"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
         "score": pa.array(out["score"], pa.float64())}
    )


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors with a direction: not null, all components finite, not zero."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
    )


def find_nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    directions: int = 8,
    confidence: float = 0.98,
    cell_rows: int = 4096,
    sample_rows: int = 20000,
    max_depth: int = 10,
    leaf_rows: int = 128,
) -> DataFrame:
    """The k nearest vectors by cosine for each query, out of all of ``vectors`` but itself.

    ``queries`` has the columns vec_id and embedding; a vector with a query's own vec_id is no
    candidate for it. The cuts between cells are fitted on about ``sample_rows`` vectors and number
    at most ``2**max_depth``, which bounds what is sent to all tasks. Every vector is indexed; a
    cell with more than ``cell_rows`` rows is searched in several blocks. Of equal vectors only the
    k + 1 smallest ids are indexed, because the others can never be among the k nearest.

    Vectors that are null, zero, or hold null or non-finite components take no part. Vectors with
    different numbers of components cannot be compared; each number has an index of its own, and a
    query meets all vectors that have as many as it. Ties go to the smaller vec_id. An empty table
    gives no rows. Returns query_id, rank (from 1), vec_id, score (the cosine in double precision).
    """
    spark = vectors.sparkSession
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = stored(
        usable_vectors(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"),
        "vectors",
    )
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for dimension, count in rows.groupBy(F.size("embedding")).count().collect():
        same_size = F.size("embedding") == dimension
        nearest = _nearest_of_one_size(
            rows.where(same_size), usable_vectors(queries).where(same_size), count, dimension,
            k, directions, confidence, cell_rows, sample_rows, max_depth, leaf_rows,
        )
        found = found.unionByName(nearest)
    return found


def _nearest_of_one_size(
    rows: DataFrame,
    asked: DataFrame,
    count: int,
    dimension: int,
    k: int,
    directions: int,
    confidence: float,
    cell_rows: int,
    sample_rows: int,
    max_depth: int,
    leaf_rows: int,
) -> DataFrame:
    """``find_nearest`` among ``count`` usable vectors that all have ``dimension`` components."""
    spark = rows.sparkSession
    plane = projection(dimension, directions)

    share = min(1.0, sample_rows / count)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    sampled = sample.select("embedding").toArrow()
    depth = min(max_depth, max(0, math.ceil(math.log2(count / cell_rows))))
    points = unit(_matrix(sampled["embedding"])) @ plane if len(sampled) else np.empty((0, directions))
    cells = spark.sparkContext.broadcast(Cells(points, depth))

    def place(batches):
        for batch in batches:
            if len(batch):
                cell = cells.value.of(unit(_matrix(batch["embedding"])) @ plane)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    def farther(batches):
        for batch in batches:
            if not len(batch):
                continue
            at = unit(_matrix(batch["embedding"])) @ plane
            row, cell = [], []
            for i, (home, bound) in enumerate(zip(batch["cell"].to_pylist(), batch["bound"].to_pylist(), strict=True)):
                reach = cells.value.distances(at[i])
                near = (
                    np.ones(len(reach), dtype=bool)
                    if bound is None
                    else chi_square_share(reach / max(bound, 1e-12), directions) < confidence
                )
                near[home] = False
                cell += np.flatnonzero(near).tolist()
                row += [i] * int(near.sum())
            sent = batch.select(["vec_id", "embedding", "bound"]).take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(cell, pa.int64())], [*sent.schema.names, "cell"])

    schema = "vec_id long, embedding array<double>, cell long"
    placed = stored(rows.mapInArrow(place, schema), "cells")
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * cell_rows)).alias("blocks"))
    dealt = placed.join(F.broadcast(blocks), "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))

    def search(sent: DataFrame) -> DataFrame:
        copies = sent.join(F.broadcast(blocks), "cell").withColumn(
            "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        )
        return (
            dealt.groupBy("cell", "block")
            .cogroup(copies.select("vec_id", "embedding", "bound", "cell", "block").groupBy("cell", "block"))
            .applyInArrow(lambda a, b: _search_cell(a, b, k, directions, confidence, leaf_rows), FOUND)
        )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    homes = asked.mapInArrow(place, schema)
    near = stored(search(homes.withColumn("bound", F.lit(None).cast("double"))), "near")
    bounds = (
        near.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") == k)
        .select(F.col("query_id").alias("vec_id"), F.greatest(F.lit(0.0), 2 - 2 * F.col("score")).alias("bound"))
    )
    far = search(
        homes.join(bounds, "vec_id", "left")
        .select("vec_id", "embedding", "cell", "bound")
        .mapInArrow(farther, "vec_id long, embedding array<double>, bound double, cell long")
    )
    return (
        near.unionByName(far)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector of the embeddings table."""
    vectors = read_embeddings(spark, data_dir)
    return find_nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
