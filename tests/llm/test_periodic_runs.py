"""Test periodic run detection against a brute-force reference that checks every period."""

from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkeeper.llm import synchronising_sets
from panelkeeper.llm.arrays import mix, lengths_to_offsets, hash_spans
from panelkeeper.llm.periodic_runs import find_runs
from panelkeeper.llm.receipts import summarize_runs
from panelkeeper.llm.synchronising_sets import (
    find_all_runs,
    find_synchronising_positions,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.market import collect_sorted_rows


def brute_force_periodic_runs(words: list) -> list[tuple[int, int, int]]:
    """Return (start, period, length) for every run that spans at least four periods."""
    periods = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for is_equal, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_equal and size >= 3 * period:
                periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def assert_runs_match_reference(sequences: list[list[int]]) -> None:
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    actual = find_all_runs(
        symbols, lengths_to_offsets(np.array(list(map(len, sequences)), np.int64))
    )
    expected = [
        (n, *run)
        for n, sequence in enumerate(sequences)
        for run in brute_force_periodic_runs(sequence)
    ]
    assert list(map(tuple, actual.T.tolist())) == expected


def make_nested_repetitions(rng: Random, alphabet_size: int, depth: int) -> list[int]:
    """Generate nested repetitions, many of them close to the four-period threshold."""
    if not depth:
        return rng.choices(range(alphabet_size), k=rng.randint(1, 6))
    root = make_nested_repetitions(
        rng, alphabet_size, depth - 1
    ) + make_nested_repetitions(rng, alphabet_size, 0)
    length = rng.choice(
        [4 * len(root) - 1, 4 * len(root), rng.randint(1, 6 * len(root))]
    )
    return make_nested_repetitions(rng, alphabet_size, 0)[1:] + (root * 6)[:length]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(), alphabet=st.sampled_from([1, 2, 3, 50]), count=st.integers(0, 5)
)
def test_nested_repetitions(seed, alphabet, count):
    rng = Random(seed)
    assert_runs_match_reference(
        [
            make_nested_repetitions(rng, alphabet, rng.randint(0, 3))
            for _ in range(count)
        ]
        + [[]]
    )


def test_runs_at_and_just_below_four_periods():
    rng = Random(1)
    roots = [rng.choices(range(3), k=period) for period in range(1, 140)]
    # Nearly all windows of these roots are highly periodic.
    roots += [[0] * period + [1] for period in range(1, 140)]
    assert_runs_match_reference(
        [(root * 4)[:end] for root in roots for end in (None, -1)]
    )


def test_runs_do_not_cross_sequence_boundaries():
    assert_runs_match_reference(
        [[1, 2] * 3] * 9 + [[7]] * 9 + [list(range(20)) * 2] * 9
    )


@pytest.mark.parametrize("bits", [0, 2])
def test_hash_collisions_do_not_affect_results(monkeypatch, bits):
    hash_mask = np.uint64(2**64 - 2 ** (64 - bits))
    monkeypatch.setattr(
        synchronising_sets, "mix", lambda values: mix(values) & hash_mask
    )
    assert_runs_match_reference(
        [make_nested_repetitions(Random(seed), 2, 3) for seed in range(20)]
    )


def test_synchronising_positions_are_sparse_and_locally_consistent():
    shared = np.random.default_rng(1).integers(0, 1000, 5000)
    symbols = np.concatenate([shared, np.zeros(3000, int), shared]).astype(np.uint64)
    window_size = 32
    starts = np.arange(len(symbols) - window_size + 1)
    window_hashes = hash_spans(symbols, starts, starts + window_size)
    positions = find_synchronising_positions(
        window_hashes, window_size, np.array([[5000], [8000], [1]])
    )

    first = positions[positions <= 5000 - 2 * window_size]
    second = positions[positions >= 8000]
    assert first.tolist() == (second - 8000).tolist()
    assert len(first) < 3 * 5000 / window_size and np.diff(first).max() <= window_size
    assert not ((positions >= 5000) & (positions <= 8000 - 2 * window_size)).any()


def test_collapsed_text_matches_reference(spark):
    rng = Random(2)
    separators = [" ", "\n", " \t", "\x0b\x0c\r"]
    sequences = [make_nested_repetitions(rng, 3, 3) for _ in range(30)]
    texts = [
        "".join(f"{'aA🙂'[n]}{rng.choice(separators)}" for n in sequence)
        for sequence in sequences
    ]
    rows = [
        (None, "x " * 6),
        *enumerate(texts + EDGE_CASE_TEXTS),
        (99, "y " * 5),
        (99, "y " * 5),
    ]
    expected = []
    for doc_id, text in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        runs = [
            (start, size, period)
            for start, period, size in brute_force_periodic_runs(words)
            if size >= 6
        ]
        dropped_indices = {
            i
            for start, size, period in runs
            for i in range(start + period, start + size)
        }
        collapsed_text = " ".join(
            word for i, word in enumerate(words) if i not in dropped_indices
        )
        expected.append((doc_id, len(words), runs, collapsed_text))
    assert collect_sorted_rows(find_runs(documents(spark, rows))) == expected


def test_handles_long_texts_min_exponent_and_empty_input(spark):
    page = " ".join(map(str, range(70_001)))
    docs_df = documents(
        spark, [(1, f"head {' '.join([page] * 4)} 0 tail"), (2, "ha " * 300_000)]
    )
    assert collect_sorted_rows(find_runs(docs_df), "runs collapsed") == [
        ([(0, 300_000, 1)], "ha"),
        ([(1, 280_005, 70_001)], f"head {page} tail"),
    ]
    assert collect_sorted_rows(
        find_runs(docs_df, min_exponent=4.5).filter("size(runs) > 0"), "doc_id"
    ) == [(2,)]
    assert summarize_runs(find_runs(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="at least 4 periods"):
        find_runs(docs_df, min_exponent=3)


def test_summary_reports_first_longest_run(spark):
    def hash_texts(*texts: str) -> list[str]:
        return [sha256(text.encode()).hexdigest() for text in texts]

    docs_df = documents(
        spark, [(1, "z " * 6 + "a b c " * 4 + "a " + "x " * 13), (2, None)]
    )
    assert collect_sorted_rows(summarize_runs(find_runs(docs_df))) == [
        (1, 3, 6, 13, 3, 4333, *hash_texts("0,6,1\n6,13,3\n19,13,1\n", "z a b c x")),
        (2, 0, None, None, None, None, *hash_texts("", "")),
    ]
