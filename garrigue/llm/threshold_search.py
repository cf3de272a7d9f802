"""Exact top-k inner product search using Fagin's threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2001). Candidates and
queries are hash-partitioned into blocks of bounded size. Each block pair is searched by one task
and the results are merged per query, so nothing is broadcast and duplicate vectors cause no skew.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from garrigue.functions.expressions import quoted
from garrigue.llm.batches import flat, list_lengths
from garrigue.session import materialize, get_shuffle_partitions

_BIGINT = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or return null if any is null or non-finite."""
    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    exclude_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id, rank, vec_id, score``.

    Vectors are integer arrays, and ties are broken by the smaller ``vec_id``. A query with fewer
    than ``k`` candidates returns all of them, or no rows if it has none. Rows with a null id,
    vector or component are ignored. Rows are deduplicated by id, keeping the smallest vector. Short
    and empty vectors are zero-padded. Scores are clamped to the bigint range.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, n_query_blocks = _assign_blocks(
        queries, id_column, vector_column, block_rows
    )
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, id_column, vector_column, block_rows
    )

    def group_by_block_pair(
        df: DataFrame, own_key: str, other_key: str, n_other_blocks: int
    ):
        replicated = df.selectExpr(
            "id",
            "vector",
            f"block AS {own_key}",
            f"explode(sequence(0L, {n_other_blocks - 1}L)) AS {other_key}",
        )
        # Block pairs are small but compute-heavy, so the partition count must not depend on size.
        keys = "query_block", "candidate_block"
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *keys
        ).groupBy(*keys)

    local_top_k = (
        group_by_block_pair(
            queries, "query_block", "candidate_block", n_candidate_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidates, "candidate_block", "query_block", n_query_blocks
            )
        )
        .applyInArrow(
            lambda left, right: _search_block_pair(left, right, k, exclude_own_id),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = local_top_k.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _assign_blocks(
    df: DataFrame, id_column: str, vector_column: str, block_rows: int
) -> tuple[DataFrame, int]:
    valid_rows = df.selectExpr(
        f"bigint({quoted(id_column)}) AS id",
        f"CAST({quoted(vector_column)} AS array<bigint>) AS vector",
    ).where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    vectors = materialize(valid_rows.groupBy("id").agg(F.min("vector").alias("vector")))
    n_blocks = max(math.ceil(vectors.count() / block_rows), 1)
    return (
        vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))),
        n_blocks,
    )


class SearchResult(NamedTuple):
    ids: np.ndarray
    scores: np.ndarray
    n_read: int


class SortedListIndex:
    """An index over a block of vectors, with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._ascending = np.argsort(vectors.T, axis=1)

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> SearchResult:
        """Scan the lists best-first in lockstep until no unseen vector can enter the top k."""
        size = len(self._ids)
        dimensions = np.flatnonzero(query)
        descending = (query[dimensions] > 0)[:, None]
        seen = np.zeros(size, bool) if excluded_id is None else self._ids == excluded_id
        ids, scores = self._ids[:0], np.empty(0, np.int64)
        depth = 0
        while not seen.all():
            ranks = np.arange(depth, min(2 * depth + k, size))
            depth = ranks[-1] + 1
            scanned = self._ascending[
                dimensions[:, None], np.where(descending, size - 1 - ranks, ranks)
            ]
            # An all-zero query has no lists to scan, and all vectors tie.
            is_scanned = np.full(size, len(dimensions) == 0)
            is_scanned[scanned] = True
            new_indices = np.flatnonzero(is_scanned & ~seen)
            seen |= is_scanned
            ids = np.concatenate([ids, self._ids[new_indices]])
            scores = np.concatenate(
                [scores, _as_bigint(self._vectors[new_indices] @ query)]
            )
            ids, scores = _select_top_k(ids, scores, k)
            upper_bound = self._vectors[scanned[:, -1], dimensions] @ query[dimensions]
            # Compare strictly: an unseen vector that ties the kth score could still win on id.
            if len(ids) == k and scores[-1] > max(upper_bound, _BIGINT.min):
                break
        return SearchResult(ids, scores, int(seen.sum()))


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, ~scores))[:k]
    return ids[order], scores[order]


def _as_bigint(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.clip(scores, _BIGINT.min, _BIGINT.max)
    return scores.astype(np.int64)


def _search_block_pair(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    n_dims = max(
        list_lengths(table["vector"]).max(initial=0) for table in (queries, candidates)
    )
    query_matrix = _to_matrix(queries["vector"], n_dims)
    candidate_matrix = _to_matrix(candidates["vector"], n_dims)
    dtype = _select_exact_dtype(query_matrix, candidate_matrix)
    index = SortedListIndex(candidates["id"].to_numpy(), candidate_matrix.astype(dtype))
    chunks = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(queries["id"].to_numpy(), query_matrix.astype(dtype)):
        result = index.search(query, k, query_id if exclude_own_id else None)
        chunks.append(
            np.stack([np.full_like(result.ids, query_id), result.ids, result.scores])
        )
    return pa.table(list(np.hstack(chunks)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < list_lengths(vectors)[:, None]] = flat(vectors)
    return matrix


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype that represents every inner product of these rows exactly."""
    max_abs = (
        max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    )
    max_score = math.prod(max_abs) * left.shape[1]
    return (
        np.float32 if max_score < 2**24 else np.float64 if max_score < 2**53 else object
    )
