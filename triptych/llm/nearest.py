"""Approximate nearest neighbours by inner product, through a tree of k-means clusters.

The tree is fitted on a bounded sample. Vectors get one more component that makes all
lengths equal, after which the largest inner product is the smallest distance. A query
walks the tree best branch first with a priority queue and visits as many leaves as
calibration showed to be needed for the wanted recall, and more until they hold enough vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triptych.llm.stored import stored
from triptych.sources.storage import read_table

#: Vectors that the tree is fitted on, children of a node, and sample vectors in a leaf, at most.
SAMPLE, BRANCHES, LEAF = 20_000, 8, 64
#: Part of the true neighbours that calibration wants found, and the queries it tries.
RECALL, TRIED = 0.97, 300
#: Vectors and queries that meet in one task.
BLOCK = 4096


class Tree:
    """A hierarchical k-means tree over vectors of equal length."""

    def __init__(self, vectors: np.ndarray):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a node's number, or -1 - leaf
        self.leaves = 0
        self._split(vectors, np.random.Generator(np.random.PCG64(3)))

    def _split(self, vectors: np.ndarray, draw: np.random.Generator) -> int:
        if len(vectors) <= LEAF or (np.ptp(vectors, axis=0) == 0).all():
            self.leaves += 1
            return -self.leaves
        centres = vectors[draw.choice(len(vectors), min(BRANCHES, len(vectors)), replace=False)].copy()
        for _ in range(12):
            near = _distances(vectors, centres).argmin(1)
            for c in range(len(centres)):
                if (near == c).any():
                    centres[c] = vectors[near == c].mean(0)
        near = _distances(vectors, centres).argmin(1)
        used = np.unique(near)
        if len(used) == 1:
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(centres[used])
        self.children.append([])
        self.children[node] = [self._split(vectors[near == c], draw) for c in used]
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        out, todo = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))] if self.centres else []
        while todo:
            node, rows = todo.pop()
            near = _distances(vectors[rows], self.centres[node]).argmin(1)
            for c, child in enumerate(self.children[node]):
                if child < 0:
                    out[rows[near == c]] = -1 - child
                else:
                    todo.append((child, rows[near == c]))
        return out

    def nearest_leaves(self, query: np.ndarray, n: int, held: np.ndarray, least: int) -> list[int]:
        """The first ``n`` leaves, best branch first, and more until they hold ``least`` of the vectors that ``held`` counts by leaf."""
        if not self.centres:
            return [0]
        found, queue, inside = [], [(0.0, 0)], 0
        while queue and (len(found) < n or inside < least):
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
                inside += held[-1 - node]
            else:
                for distance, child in zip(_distances(query[None], self.centres[node])[0].tolist(), self.children[node], strict=True):
                    heapq.heappush(queue, (distance, child))
        return found


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(1) - 2 * vectors @ centres.T


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    return np.c_[vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))]


def _visits(tree: Tree, sample: np.ndarray, raw: np.ndarray, k: int) -> int:
    """Leaves to visit so that ``RECALL`` of the sample's true neighbours are in them."""
    home, seen = tree.leaf_of(sample), []
    for i in range(0, len(raw), max(1, len(raw) // TRIED)):
        scores = raw @ raw[i]
        scores[i] = -np.inf
        near = np.argpartition(-scores, min(k, len(scores) - 1))[:k]
        order = np.empty(tree.leaves, np.int64)
        order[tree.nearest_leaves(np.append(raw[i], 0), tree.leaves, np.zeros(tree.leaves, int), 0)] = np.arange(tree.leaves)
        seen.append(order[home[near]])
    return int(np.quantile(np.concatenate(seen), RECALL)) + 1


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and inner products of its ``k`` best vectors, ties to the smaller id."""
    rough = queries @ vectors.T
    least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    for query, scores, limit in zip(queries, rough, least, strict=True):
        near = np.flatnonzero(scores >= limit - 1e-9 * (1 + abs(limit))) if np.isfinite(limit) else np.arange(len(ids))
        exact = (vectors[near] * query).sum(1)  # summed alike for all, so equal vectors tie
        order = np.lexsort((ids[near], -exact))[:k]
        yield ids[near][order], exact[order]


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 20) -> DataFrame:
    """Search ``vectors(vec_id, embedding)`` for the ``k`` nearest of each row that meets the condition ``queries``.

    Nearness is the inner product. All other rows are candidates, equal vectors included;
    ties go to the smaller vec_id. Null and zero vectors and those with null or non-finite
    components take no part, nor do those of another size than most. Vec_ids are distinct.
    Other columns are ignored. Returns ``query_id, rank, vec_id, score`` with ranks from 1.
    """
    spark = vectors.sparkSession
    sound = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0)").select("vec_id", "embedding")
    sizes = sound.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(F.expr("sqrt(aggregate(embedding, double(0), (a, x) -> a + double(x) * double(x)))")).alias("longest")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sound = sound.where(F.size("embedding") == sizes["size"]).withColumn("same", F.xxhash64("embedding"))
    # of equal vectors, only the first k + 1 can be among anyone's k nearest
    first = Window.partitionBy("same", "embedding").orderBy("vec_id")
    candidates = sound.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).drop("place")
    longest = float(sizes["longest"])
    sample = _matrix(candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks())
    lengthened = _lengthened(sample, longest)
    tree = Tree(lengthened)
    visits = _visits(tree, lengthened, sample, k)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaf_of(_lengthened(_matrix(batch.column("embedding")), longest)) if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), pa.array(leaf)], names=["vec_id", "embedding", "leaf"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.nearest_leaves(np.append(q, 0), visits, held, k + 1) for q in _matrix(batch.column("embedding"))] if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column("same"), batch.column("embedding"), pa.array(leaves, pa.list_(pa.int64()))], names=["same", "embedding", "leaves"])

    kind = dict(vectors.dtypes)["embedding"]
    homes = stored(candidates.select("vec_id", "embedding").mapInArrow(assign, f"vec_id long, embedding {kind}, leaf long"), "leaves")
    held = np.zeros(tree.leaves, np.int64)  # the sample bounds the number of leaves
    for r in homes.groupBy("leaf").count().collect():
        held[r["leaf"]] = r["count"]
    asked = sound.where(queries)
    distinct = asked.groupBy("same").agg(F.min("vec_id").alias("vec_id")).join(asked.select("vec_id", "embedding"), "vec_id")
    visited = stored(distinct.select("same", "embedding").mapInArrow(route, f"same long, embedding {kind}, leaves array<bigint>").select("same", "embedding", F.explode("leaves").alias("leaf")), "visits")

    # a leaf with many vectors or queries is dealt out in blocks
    parts = (homes.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
             .join(visited.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks")), "leaf"))
    left = (homes.join(parts, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))).select("leaf", "block", "query_block", "vec_id", "embedding"))
    right = (visited.join(parts, "leaf").withColumn("query_block", F.pmod(F.xxhash64("same"), F.col("query_blocks")))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select("leaf", "block", "query_block", "same", "embedding"))

    def compare(own: pa.Table, asking: pa.Table) -> pa.Table:
        same, ids, scores = [], [], []
        if len(own) and len(asking):
            found = _best(_matrix(asking["embedding"].combine_chunks()), _matrix(own["embedding"].combine_chunks()), own["vec_id"].to_numpy(), k + 1)
            for name, (near, score) in zip(asking["same"].to_pylist(), found, strict=True):
                same += [name] * len(near)
                ids.append(near)
                scores.append(score)
        joined = lambda x, kind: pa.array(np.concatenate(x) if x else [], kind)
        return pa.table({"same": pa.array(same, pa.int64()), "vec_id": joined(ids, pa.int64()), "score": joined(scores, pa.float64())})

    keys = ["leaf", "block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "same long, vec_id long, score double")
    nearest = Window.partitionBy("same").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    # equal queries have the same list, each without itself
    lists = best.groupBy("same").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    own = asked.select(F.col("vec_id").alias("query_id"), "same").join(lists, "same").select("query_id", F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k).alias("near"))
    return own.select("query_id", F.posexplode("near").alias("at", "one")).select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth row of ``embeddings``."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
