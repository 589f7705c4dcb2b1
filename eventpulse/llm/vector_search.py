"""Exact search for the vectors with the largest inner product.

The threshold algorithm of Fagin, Lotem and Naor: a block of vectors keeps, for
each dimension, a list of its vectors sorted by that component. A query reads
all lists from the end that favours it, scores every vector it meets in full,
and stops when even a vector with the best unread component of each list could
not reach its kth result. Blocks of queries meet blocks of vectors as a grid,
so a task holds one bounded block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048
#: Entries read from each list before the first look at the bound; doubled after each.
FIRST_DEPTH = 32
#: Whole numbers below this are exact as doubles, sums in any order included.
EXACT = 2 ** 53


class SortedLists:
    """The lists of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that ties go to smaller ids
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k``, leaving out the query's own id."""
        rows, used = len(self.ids), np.flatnonzero(query)
        up = query[used] < 0  # a negative weight favours small components
        met = np.zeros(rows, bool)
        best, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        read, depth = 0, FIRST_DEPTH if len(used) else rows
        while True:
            depth = min(depth, rows)
            new = np.zeros(rows, bool)
            if len(used):
                new[self.order[read:depth, used[up]]] = True
                new[self.order[rows - depth:rows - read, used[~up]]] = True
            else:
                new[:] = True
            fresh = np.flatnonzero(new & ~met & (self.ids != query_id))
            met |= new
            best = np.concatenate([best, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ query])
            if len(best) > k:
                top = np.lexsort((best, -scores))[:k]
                best, scores = best[top], scores[top]
            if depth == rows:
                break
            unread = np.where(up, self.values[depth, used], self.values[rows - 1 - depth, used])
            # A vector that only equals the kth may still have a smaller id.
            if len(best) == k and unread @ query[used] < scores.min():
                break
            read, depth = depth, depth * 2
        top = np.lexsort((best, -scores))
        return self.ids[best[top]], scores[top]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy())


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10,
                     block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` largest integer inner products of each query, ties to smaller ids.

    Both tables hold ``vec_id`` and ``vector`` (array of long, no NULLs). A
    query meets vectors of its own length, except those with its own id.
    Returns ``query_id, rank, vec_id, score``; fewer rows if there are fewer
    vectors. Scores are exact as long as they fit a long.
    """
    def blocks(table: DataFrame, size: int) -> int:
        return max(1, -(-table.count() * 9 // (size * 8)))  # hashing fills blocks unevenly

    vector_blocks, query_blocks = blocks(vectors, block_vectors), blocks(queries, block_queries)

    def dealt(table: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        """Each row once for every block of the other table."""
        return table.select(
            "vec_id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(names[0]),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(names[1]))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out: list[pd.DataFrame] = []
        if len(found) and len(asked):
            held, wanted = _matrix(found["vector"]), _matrix(asked["vector"])
            bound = held.shape[1] * max(1, abs(held).max()) * max(1, abs(wanted).max())
            exact = np.float64 if bound < EXACT else np.int64
            lists = SortedLists(found["vec_id"].to_numpy(), held.astype(exact))
            for query_id, query in zip(asked["vec_id"], wanted.astype(exact)):
                ids, scores = lists.search(query_id, query, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    grid = ["length", "vectors", "queries"]
    near = (dealt(vectors, vector_blocks, query_blocks, ("vectors", "queries")).groupBy(*grid)
            .cogroup(dealt(queries, query_blocks, vector_blocks, ("queries", "vectors")).groupBy(*grid))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled_vectors(embeddings: DataFrame, vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.
    Vectors that are NULL or hold a NULL or non-finite component are left out."""
    parts = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(parts.isNotNull() & finite & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform(parts, lambda x: F.floor(x * scale)).alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = scaled_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return largest_products(vectors, vectors.where("vec_id % 100 = 0"))
