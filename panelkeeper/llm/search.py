"""Exact top-k inner product search using score-at-a-time traversal of impact-ordered postings."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from panelkeeper.llm.arrays import expand_run_lengths, find_run_offsets
from panelkeeper.llm.tables import cast_to_long

_IMPACT_LEVELS = 32
# Minimum impact of each tier. Early termination is checked after each tier has been read.
_PROOF_IMPACTS = (8, 4, 3, 2, 1)
# Widens the score bounds to cover rounding error in the floating-point accumulators.
_ROUNDING_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 128


class ImpactIndex:
    """Inverted index over a shard of integer vectors, segmented by dimension and impact.

    An impact is a vector component quantised to a multiple of ``step``. The score contribution of
    unread postings and quantisation error is bounded by the query norm times the norm of the row's
    residual. The index stores these residual norms for each tier.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._lengths = _lengths(vectors)
        self.postings_read = 0
        step = max(1, math.ceil(np.abs(vectors).max(initial=0) / _IMPACT_LEVELS))
        impacts = np.rint(vectors / step).astype(np.int64)
        tolerance = _ROUNDING_TOLERANCE * self._lengths
        self._tiers = []
        for upper, lower in pairwise((_IMPACT_LEVELS + 1, *_PROOF_IMPACTS)):
            is_read = np.abs(impacts) >= lower
            segments = list(
                _iter_segments(
                    np.where(is_read & (np.abs(impacts) < upper), impacts, 0)
                )
            )
            residual_norms = (
                _lengths(vectors - np.where(is_read, impacts * step, 0)) + tolerance
            )
            self._tiers.append((segments, residual_norms))
        self._step = float(step)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query id with the ids and exact scores of its top ``k`` rows.

        A query terminates early once enough rows are pruned that rescoring the remaining
        candidates takes fewer multiplications than reading the next tier.
        """
        scores = np.zeros((len(self._ids), len(queries)))
        if skip_own:
            scores[self._ids[:, None] == query_ids] = -np.inf
        if (np.outer(self._lengths, _lengths(queries)) + scores >= 2.0**63).any():
            raise OverflowError("these vectors are too long for scores of 64 bits")
        tier_sizes = [
            sum(len(rows) for *_, rows in segments) for segments, _ in self._tiers
        ]
        for (segments, residual_norms), next_tier_size in zip(
            self._tiers, [*tier_sizes[1:], math.inf]
        ):
            weights = np.ascontiguousarray(queries.T) * self._step
            is_active_dim = weights.any(axis=1)
            for dimension, impact, rows in segments:
                if is_active_dim[dimension]:
                    scores[rows] += weights[dimension] * impact
                    self.postings_read += len(rows) * len(queries)
            candidate_mask = self._possible(
                np.ascontiguousarray(scores.T), queries, residual_norms, k
            )
            is_done = candidate_mask.sum(axis=1) * queries.shape[1] <= next_tier_size
            for query_idx in np.flatnonzero(is_done):
                rows = np.flatnonzero(candidate_mask[query_idx])
                exact_scores = self._vectors[rows] @ queries[query_idx]
                top_indices = np.lexsort((self._ids[rows], -exact_scores))[:k]
                yield query_ids[query_idx], self._ids[rows[top_indices]], exact_scores[
                    top_indices
                ]
            if is_done.all():
                return
            query_ids = query_ids[~is_done]
            queries = queries[~is_done]
            scores = scores.compress(~is_done, axis=1)

    def _possible(
        self,
        scores: np.ndarray,
        queries: np.ndarray,
        residual_norms: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a per-query mask of rows whose upper bound reaches the top-k score threshold."""
        is_candidate = scores > -np.inf
        if k >= len(self._ids):
            return is_candidate
        top_rows = np.argpartition(scores, -k, axis=1)[:, -k:]
        exact_scores = np.einsum("qkd,qd->qk", self._vectors[top_rows], queries)
        exact_scores = np.where(
            np.take_along_axis(is_candidate, top_rows, axis=1), exact_scores, -np.inf
        )
        upper_bounds = scores + np.outer(_lengths(queries), residual_norms)
        return is_candidate & (upper_bounds >= exact_scores.min(axis=1, keepdims=True))


def quantise(embedding: Column, scale: float) -> Column:
    """Return the integer vector ``floor(scale * x)``, or null if any component is null or non-finite."""
    doubles = embedding.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    skip_own: bool = False,
    shard_rows: int = 4096,
    block_queries: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` rows as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column. Each task indexes one shard of
    about ``shard_rows`` rows and searches it for one block of about ``block_queries`` queries, so
    neither side has to fit in memory. ``skip_own`` excludes matches with the query's own id.

    Ties are broken by ascending ``vec_id``. Rows with a null id, vector or component are dropped,
    short vectors are zero-padded, and other columns are ignored. Rows are deduplicated by id,
    keeping the lexicographically greatest vector. Vectors whose scores could overflow 64 bits
    raise an error. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_shards = max(1, math.ceil(vectors_df.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries_df.count() / block_queries))

    def assign_cells(
        df: DataFrame, hash_col: str, buckets: int, replica_col: str, replicas: int
    ) -> DataFrame:
        vector = col("vector").cast("array<long>")
        return df.filter(col("vec_id").isNotNull()).select(
            cast_to_long("vec_id"),
            when(forall(vector, lambda x: x.isNotNull()), vector).alias("vector"),
            lit(hash_col == "block").alias("is_query"),
            pmod(F.hash("vec_id"), lit(buckets)).alias(hash_col),
            explode(sequence(lit(0), lit(replicas - 1))).alias(replica_col),
        )

    def search_cell(cell: pa.Table) -> pa.Table:
        matches = np.concatenate(
            [np.empty((3, 0), np.int64), *_search_cell(cell, k, skip_own)], axis=1
        )
        return pa.table(list(matches), names=["query_id", "vec_id", "score"])

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        assign_cells(vectors_df, "shard", num_shards, "block", num_blocks)
        .unionByName(assign_cells(queries_df, "block", num_blocks, "shard", num_shards))
        .repartition(min(num_shards * num_blocks, 100_000), "shard", "block")
        .groupBy("shard", "block")
        .applyInArrow(search_cell, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _search_cell(cell: pa.Table, k: int, skip_own: bool) -> Iterator[np.ndarray]:
    cell = cell.drop_null()
    ids = cell["vec_id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return
    vector_array = cell["vector"].combine_chunks()
    vector_sizes = vector_array.value_lengths().to_numpy()
    vectors = np.zeros((len(ids), max(1, vector_sizes.max())), np.int64)
    vectors[expand_run_lengths(vector_sizes)] = vector_array.flatten().to_numpy()
    index = ImpactIndex(*_deduplicate_by_id(ids[~is_query], vectors[~is_query]))
    query_ids, queries = _deduplicate_by_id(ids[is_query], vectors[is_query])
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        for query_id, vec_ids, scores in index.search(
            query_ids[batch], queries[batch], k, skip_own
        ):
            yield np.stack([np.full(len(scores), query_id), vec_ids, scores])


def _deduplicate_by_id(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((*vectors.T[::-1], ids))
    max_indices = order[find_run_offsets(ids[order])[1:] - 1]
    return ids[max_indices], vectors[max_indices]


def _iter_segments(impacts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(dimension, impact, rows)`` for each segment, by descending absolute impact."""
    rows, dimensions = np.nonzero(impacts)
    values = impacts[rows, dimensions]
    sort_keys = (-np.abs(values) * 2 + (values < 0)) * impacts.shape[1] + dimensions
    order = np.argsort(sort_keys, kind="stable")
    for start, end in pairwise(find_run_offsets(sort_keys[order]).tolist()):
        yield int(dimensions[order[start]]), int(values[order[start]]), rows[
            order[start:end]
        ]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)
