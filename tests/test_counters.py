"""Tests for the resetting attempt counter against a sequential reference implementation."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import when

from panelkeeper import Policy
from panelkeeper.operators import counters
from panelkeeper.operators.counters import compute_running_attempts
from panelkeeper.streaming.retries import RetryStream
from tests.market import FRIDAY, TUESDAY, A, B, C, frame, collect_sorted_rows


def compute_expected_counters(
    runs: list[tuple], limit: int, initial_counts: dict
) -> list[tuple]:
    state, rows = dict(initial_counts), []
    for day, symbol, run_no, attempts, reason in sorted(runs):
        previous_count = state.get((day, symbol), 0)
        state[day, symbol] = attempts + (
            previous_count if previous_count < limit else 0
        )
        rows.append((day, symbol, run_no, state[day, symbol], reason))
    return rows


def make_random_runs(seed: int, run_numbers: range, per_key: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (
            *key,
            run_no,
            rng.choice([1, 1, 1, 2, 5, 0, -1]),
            rng.choice(["anomaly", "unknown"]),
        )
        for key in ((FRIDAY, A), (TUESDAY, B), (TUESDAY, C))
        for run_no in rng.sample(run_numbers, per_key)
    ]


@pytest.mark.parametrize(("limit", "block"), [(3, 256), (3, 4), (1, 1), (20, 7)])
def test_counters_are_independent_of_block_size(spark, monkeypatch, limit, block):
    monkeypatch.setattr(counters, "RUNS_PER_BLOCK", block)
    runs = make_random_runs(limit, range(-(2**31), 2**31), per_key=90)
    runs_df = frame(spark, "date symbol run_no attempts reason", *runs)
    runs_df = runs_df.withColumn(
        "carried", when(runs_df.symbol == A, 2).when(runs_df.symbol == B, 3)
    )
    expected = compute_expected_counters(runs, limit, {(FRIDAY, A): 2, (TUESDAY, B): 3})
    assert collect_sorted_rows(compute_running_attempts(runs_df, limit)) == expected


def test_skewed_key_is_counted_in_one_shuffle_without_python_udfs(spark, capsys):
    columns = (
        f"DATE'{FRIDAY}' AS date",
        "'x' AS symbol",
        "INT(id) AS run_no",
        "1L AS attempts",
    )
    runs_df = spark.range(200_000).selectExpr(
        *columns, "'anomaly' AS reason", "0L AS carried"
    )
    result_df = compute_running_attempts(runs_df, 3)
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not any(
        node in plan for node in ("Arrow", "Python")
    )
    assert result_df.filter("attempts = run_no % 3 + 1").count() == 200_000


@pytest.mark.parametrize("borders", [(0, 12), (0, 1, 7, 12)])
def test_confirmed_absences_are_independent_of_batch_boundaries(
    spark, tmp_path, borders
):
    runs = make_random_runs(5, range(12), per_key=9)
    log_df = frame(spark, "date symbol run_no attempts reason", *runs)
    log_df = log_df.selectExpr(
        "*", "run_no AS seq", "'retry' AS status", "NULL AS last_seen"
    )
    stream = RetryStream(spark, "unused", str(tmp_path), Policy(max_attempts=4))
    for batch_id, (start, end) in enumerate(pairwise(borders)):
        stream.apply(log_df.filter(log_df.run_no.between(start, end - 1)), batch_id)
    assert collect_sorted_rows(stream.confirmed()) == [
        row for row in compute_expected_counters(runs, 4, {}) if row[3] >= 4
    ]
