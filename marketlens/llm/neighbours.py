"""Approximate nearest neighbours by inner product, from a forest of hash prefixes.

Every tree gives each vector a long string of hash characters. Its vectors are sorted by that string, so all
that share a prefix with a query stand side by side. A search starts at the longest prefixes and moves up in all
trees at once, to shorter ones, until enough candidates have come together; those are compared exactly.

Vectors are dealt into blocks that fit a task, each with a forest of its own, and the queries visit every
block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 64
CHARACTERS = 4
CANDIDATES = 1000
BLOCK, QUERIES = 16_384, 16_384


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted hash strings of some vectors, and the search in them.

    A character is the axis, with its sign, that a vector is nearest to after a random rotation. For largest inner
    products the vectors get one more component that gives all the same length, and queries a zero there.
    """

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 0):
        self.vectors = vectors
        rng = np.random.default_rng(seed)
        dim = vectors.shape[1] + 1
        shape = (trees, CHARACTERS, dim, dim)
        self.rotations = np.linalg.qr(rng.standard_normal(shape))[0][..., :128].astype(np.float32)
        squares = (vectors**2).sum(axis=1)
        codes = self._codes(np.column_stack([vectors, np.sqrt(squares.max() - squares)]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        """The strings by tree and vector, first character in the highest byte."""
        codes = np.zeros((len(self.rotations), len(vectors)), dtype=np.int64)
        vectors = vectors.astype(np.float32)
        for t, tree in enumerate(self.rotations):
            for rotation in tree:
                turned = vectors @ rotation
                axis = np.abs(turned).argmax(axis=1)
                codes[t] = codes[t] << 8 | axis << 1 | (turned[np.arange(len(vectors)), axis] < 0)
        return codes

    def search(self, queries: np.ndarray, wanted: int = CANDIDATES):
        """For each query the positions of its candidates: at least `wanted`, or all vectors."""
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        low, high = (np.empty((CHARACTERS, *codes.shape), dtype=np.int64) for _ in range(2))
        for up in range(CHARACTERS):
            prefix = codes >> 8 * up << 8 * up
            for t, tree in enumerate(self.codes):
                low[up, t] = np.searchsorted(tree, prefix[t])
                high[up, t] = np.searchsorted(tree, prefix[t] + (1 << 8 * up))
        for q in range(len(queries)):
            for up in range(CHARACTERS):
                if (high[up, :, q] - low[up, :, q]).sum() >= wanted:
                    found = np.zeros(len(self.vectors), dtype=bool)
                    for order, a, b in zip(self.order, low[up, :, q], high[up, :, q]):
                        found[order[a:b]] = True
                    found = np.flatnonzero(found)
                    if len(found) >= wanted:
                        break
            else:
                found = np.arange(len(self.vectors))
            yield found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _distinct(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and for each row the position of its like among them."""
    places: dict[bytes, int] = {}
    of = np.array([places.setdefault(row.tobytes(), len(places)) for row in table + 0.0])  # -0.0 becomes 0.0
    return table[np.unique(of, return_index=True)[1]], of


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = TREES, wanted: int = CANDIDATES) -> DataFrame:
    """The `k` nearest found for each query: query_id, rank (from 1), vec_id, score (the inner product).

    Both tables have vec_id and `embedding`. Nearest first, ties to the smaller vec_id. Vectors that aren't
    `usable`, or of another length than the query, take no part, nor do those with the query's own id.
    Repeated rows of a query count once; repeated vectors are ranked each. Null ids take no part.
    """

    def prepared(df: DataFrame) -> DataFrame:
        known = df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        return known.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("dim"))

    rows, asked = prepared(vectors), prepared(queries).distinct()
    blocks = -(-vectors.count() // BLOCK) or 1
    parts = -(-queries.count() // QUERIES) or 1
    # Keys are ints on both sides, or equal ones would hash to different partitions.
    # Every (block, part) is one task: a block's vectors go to each part of the queries, and the other way round.
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(parts)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("query", F.xxhash64("embedding"))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "query", "vec_id", "score"]
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if own.num_rows and asked.num_rows:
            ids, table, points = own["vec_id"].to_numpy(), _matrix(own["embedding"]), _matrix(asked["embedding"])
            # Copies count as one candidate, or a vector with many of them would end the search before others are found.
            table, of = _distinct(table)
            forest = Forest(table, trees)
            for query_id, query, point, at in zip(asked["vec_id"].to_numpy(), asked["query"].to_numpy(), points, forest.search(points, wanted + 1)):
                chosen, scores = np.zeros(len(table), dtype=bool), np.zeros(len(table))
                chosen[at], scores[at] = True, table[at] @ point
                at = np.flatnonzero(chosen[of] & (ids != query_id))
                score = scores[of[at]]
                if len(at) > k:  # all that tie with the last one stay for the sort
                    near = score >= np.partition(score, -k)[-k]
                    at, score = at[near], score[near]
                best = np.lexsort((ids[at], -score))[:k]
                for column, values in zip(found, (np.full(len(best), query_id), np.full(len(best), query), ids[at][best], score[best])):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(c)) for c in found], names=names)

    keys = ["dim", "block", "part"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, query long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
