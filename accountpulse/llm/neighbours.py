"""Approximate nearest neighbours with a permutation index.

Vectors that lie close to each other see the same reference points ("pivots")
near them, in a similar order. Each vector is represented by its nearest pivots in
order, and posted with its rank in the inverted files of these pivots. A query
gathers the postings of its own nearest pivots, which gives the footrule distance
of the two orders; the nearest share of a block by that distance is then ranked by
the exact inner product. Rows are indexed and searched in blocks of bounded size.

Orders of pivots tell angles, but long vectors have large products at wider angles,
too. So vectors and pivots get one more coordinate that brings all to one length,
which makes the smallest angle to a query the largest product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS, NEAREST, SHARE = 256, 64, 0.2
_BLOCK_ROWS, _BLOCK_QUERIES = 8192, 2048


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(rows, -1)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]


def _level(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more coordinate that brings each to ``length``."""
    rest = np.sqrt(np.maximum(length**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.append(vectors, rest[:, None], axis=1)


class PermutationIndex:
    """Inverted files of a block of distinct vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, nearest: int):
        length = max(np.linalg.norm(x, axis=1).max(initial=0) for x in (vectors, pivots))
        self.vectors, self.pivots = vectors, _level(pivots, length)
        self.nearest = min(nearest, len(pivots))
        order = _nearest_pivots(_level(vectors, length), self.pivots, self.nearest)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        ends = np.searchsorted(order.reshape(-1)[by_pivot], np.arange(len(pivots) + 1))
        self.files = [by_pivot[a:b] // self.nearest for a, b in zip(ends[:-1], ends[1:], strict=True)]
        self.ranks = [(by_pivot[a:b] % self.nearest).astype(np.float32) for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def candidates(self, query: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` vectors of the smallest footrule distance; a pivot missing from one order ranks last."""
        if count >= len(self.vectors):
            return np.arange(len(self.vectors))
        order = _nearest_pivots(np.append(query, 0.0)[None, :], self.pivots, self.nearest)[0]
        gain = np.concatenate([self.nearest - np.abs(self.ranks[p] - i) for i, p in enumerate(order)])
        # Against a distance in which all pivots are missing, each common one gains what both ranks save.
        saved = np.concatenate([self.nearest - self.ranks[p] for p in order])
        total = np.bincount(np.concatenate([self.files[p] for p in order]), gain + saved, len(self.vectors))
        return np.argpartition(-total, count)[:count]


def _search(vec_ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int, share: float):
    """The ``k`` nearest rows of a block for each query, never the query's own row."""
    order = np.lexsort([vec_ids])
    vec_ids, vectors = vec_ids[order], vectors[order]
    _, first, where = np.unique(vectors.view(f"V{8 * vectors.shape[1]}").reshape(-1), return_index=True, return_inverse=True)
    rows = np.argsort(where, kind="stable")  # the rows of each distinct vector, by id
    ends = np.searchsorted(where[rows], np.arange(len(first) + 1))
    index = PermutationIndex(vectors[first], pivots, NEAREST)
    count = max(10 * k, int(len(first) * share))
    found = []
    for query_id, query in zip(query_ids.tolist(), queries, strict=True):
        near = index.candidates(query, count)
        scores = np.einsum("ij,j->i", index.vectors[near], query)
        near = near[np.lexsort([vec_ids[first[near]], -scores])[: k + 1]]
        copies = np.concatenate([rows[ends[i] : min(ends[i + 1], ends[i] + k + 1)] for i in near])
        copies = copies[vec_ids[copies] != query_id]
        scores = np.einsum("ij,j->i", vectors[copies], query)
        best = np.lexsort([vec_ids[copies], -scores])[:k]
        found.append((np.full(len(best), query_id), vec_ids[copies[best]], scores[best]))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product, as far as the index finds them.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to
    the smaller id, and a row is no neighbour of its own id. Vectors that are null,
    empty, all zero or hold null or non-finite values take no part; all others must
    have one length. ``share`` of each block is ranked exactly: a larger share finds
    more and costs more. Pivots come from up to 1,024 vectors with the smallest id hashes.
    """

    def clean(df: DataFrame) -> DataFrame:
        value = F.col("vector")
        odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.where("vec_id is not null").where(~odd & F.exists(value, lambda x: x != 0))

    vectors, queries = clean(vectors), clean(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(4 * PIVOTS).collect()
    pivots = np.unique(np.array([row.vector for row in sample]), axis=0) if sample else np.zeros((0, 0))
    pivots = np.random.default_rng(0).permutation(pivots)[:PIVOTS]
    sizes = [max(1, -(-df.count() // size)) for df, size in ((vectors, _BLOCK_ROWS), (queries, _BLOCK_QUERIES))]
    blocks = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in sizes]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in sizes]
    rows = vectors.select("*", F.lit(False).alias("asks"), blocks[0].alias("x"), every[1].alias("y"))
    asked = queries.select("*", F.lit(True).alias("asks"), every[0].alias("x"), blocks[1].alias("y"))

    def search(table: pa.Table) -> pa.Table:
        asks, ids = np.asarray(table["asks"]), np.asarray(table["vec_id"])
        if asks.all() or not asks.any():
            return schema.empty_table()
        matrix = _matrix(table["vector"], len(ids))
        found = _search(ids[~asks], matrix[~asks], ids[asks], matrix[asks], pivots, k, share)
        return pa.table([pa.array(x) for x in found], schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    near = rows.union(asked).groupBy("x", "y").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of each embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
