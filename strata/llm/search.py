"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 256
DOCUMENT_ROWS = 16_384
QUERY_ROWS = 4_096

FOUND = "query_id long, vec_id long, score long"


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column of whole numbers; shorter vectors end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(1, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``vectors`` for each query, its own id left out, ties to smaller ids.

    The vectors, in order of their ids, make blocks. What a component can add to
    a score is at most the query's weight times the block's largest (or, for a
    negative weight, smallest) value; the sum over components bounds the block.
    Each query visits blocks by falling bound and stops below its k-th score.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    turns = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = turns[active, turn]
        open_still = bounds[active, block] >= best[active, -1]
        active, block = active[open_still], block[open_still]
        if not len(active):
            break
        for b in np.unique(block):
            rows = active[block == b]
            at = slice(starts[b], starts[b] + BLOCK_ROWS)
            scores = queries[rows] @ vectors[at].T
            scores[query_ids[rows][:, None] == ids[at]] = -np.inf
            if scores.shape[1] > k:  # ties at the edge stay in
                edge = np.partition(scores, -k, axis=1)[:, -k, None]
                width = int((scores >= edge).sum(axis=1).max())
                picked = np.argsort(-scores, axis=1, kind="stable")[:, :width]
            else:
                picked = np.tile(np.arange(scores.shape[1]), (len(rows), 1))
            merged = np.hstack([best[rows], np.take_along_axis(scores, picked, axis=1)])
            merged_ids = np.hstack([best_ids[rows], ids[at][picked]])
            keep = np.lexsort((merged_ids, -merged), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(merged, keep, axis=1), np.take_along_axis(merged_ids, keep, axis=1)
    query, rank = np.nonzero(best > -np.inf)
    return query_ids[query], best_ids[query, rank], best[query, rank].astype(np.int64)


def top_products(vectors: DataFrame, queries: DataFrame, k: int, vector_count: int, query_count: int) -> DataFrame:
    """The ``k`` highest inner products of every query, exactly: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` (long, unique) and ``vector`` (array of whole
    numbers small enough that products stay below 2**53). A query never finds its
    own id. With fewer candidates than ``k`` it gets them all.

    The counts set how many tiles the two sides are dealt into; each pair of
    tiles is one task of fixed size, and only its best k per query leave it.
    """
    document_tiles, query_tiles = max(1, ceil(vector_count / DOCUMENT_ROWS)), max(1, ceil(query_count / QUERY_ROWS))

    def tiled(rows: DataFrame, own: str, tiles: int, other: str, others: int) -> DataFrame:
        dealt = rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).alias(own))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        q, v = matrix(asked.column("vector")), matrix(held.column("vector"))
        width = max(q.shape[1], v.shape[1])
        q, v = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, v))
        found = search_blocks(asked.column("vec_id").to_numpy(), q, held.column("vec_id").to_numpy(), v, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    held = tiled(vectors, "d", document_tiles, "q", query_tiles).groupBy("q", "d")
    found = tiled(queries, "q", query_tiles, "d", document_tiles).groupBy("q", "d").cogroup(held).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def document_neighbours(spark: SparkSession, base_dir: str, k: int = 20, scale: int = 64, every: int = 20) -> DataFrame:
    """Best ``k`` neighbours of each vector whose id ``every`` divides, among all vectors.

    Components become ``floor(scale * x)``. Vectors that are null or hold null or
    non-finite components take no part; if an id repeats, its smallest vector counts.
    """
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(F.col("vec_id").isNotNull() & finite).select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))
    vectors = whole.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = vectors.where(F.col("vec_id") % every == 0)
    count = rows.count()
    return top_products(vectors, queries, k, count, ceil(count / every))
