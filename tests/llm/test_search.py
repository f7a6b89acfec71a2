"""Test impact-ordered top-k search against brute-force search."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from panelkeeper.llm.search import ImpactIndex, quantise, top_k
from tests.llm.corpus import table, with_conflicting_columns
from tests.market import collect_sorted_rows


def vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, vector array<long>", rows)
    )


def brute_force_search(rows, queries, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in rows if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("spread", [0.6, 32, 1e7])
def test_index_is_exact_across_ties_and_magnitudes(spread):
    matrix = np.rint(np.random.default_rng(1).normal(0, spread, (600, 16))).astype(
        np.int64
    )
    matrix[100:200], matrix[7] = matrix[0], 0
    ids = np.arange(600)[::-1]
    results = ImpactIndex(ids, matrix).search(ids[:40], matrix[:40], k=5, skip_own=True)
    actual = [
        (query_id, rank, *hit)
        for query_id, *hits in results
        for rank, hit in enumerate(zip(*hits), 1)
    ]
    rows = list(zip(ids.tolist(), matrix.tolist()))
    assert sorted(actual) == brute_force_search(rows, rows[:40], 5)


def test_early_termination_skips_low_impact_postings():
    matrix = np.rint(np.random.default_rng(2).laplace(0, 20, (2000, 32))).astype(
        np.int64
    )
    index = ImpactIndex(np.arange(2000), matrix)
    assert len(list(index.search(np.arange(50), matrix[:50], k=5, skip_own=True))) == 50
    assert index.postings_read < 0.6 * 50 * np.count_nonzero(matrix)


def test_sharded_search_with_query_blocks_matches_brute_force(spark):
    rows = list(
        enumerate(np.random.default_rng(3).integers(-3, 4, (200, 6)).tolist(), -20)
    )
    result_df = top_k(
        vectors(spark, rows), vectors(spark, rows[::10]), 5, True, 60, block_queries=10
    )
    assert collect_sorted_rows(result_df) == brute_force_search(rows, rows[::10], 5)


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [2, 1]), (2, [3]), (3, []), (4, [1, 1, 9])]
    df = vectors(
        spark,
        [*valid_rows, (2, [3]), (2, [0]), (5, None), (6, [1, None]), (None, [9, 9])],
    )
    assert collect_sorted_rows(top_k(df, df, 5, skip_own=True)) == brute_force_search(
        valid_rows, valid_rows, 5
    )
    assert collect_sorted_rows(top_k(df, df.filter("vec_id = 4"), 1)) == [(4, 1, 4, 83)]
    assert top_k(df, vectors(spark, []), 5).isEmpty()
    assert top_k(vectors(spark, []), df, 5).isEmpty()


def test_raises_when_scores_could_overflow(spark):
    df = vectors(spark, [(1, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_k(df, df, 1).collect()


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = enumerate([[0.5, -0.001], [nan, 1.0], [-inf], [1.0, None], None, []])
    df = table(spark, "id long, x array<float>", rows).withColumn(
        "x", quantise(col("x"), 256)
    )
    assert [row.x for row in df.collect()] == [[128, -1], None, None, None, None, []]
