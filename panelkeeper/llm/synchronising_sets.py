"""Find all runs of at least four periods using string synchronising sets (Kempa and Kociumaka, 2019).

At scale ``t``, position ``i`` is synchronising if the length-``t`` window at ``i`` or ``i + t`` has
the minimum hash of all windows starting in that range. This depends only on the position's
*context*, the next ``2 t`` symbols, so within a run the selected positions repeat with the period.
For periods in ``[t, 2 t)``, every period contains a synchronising position, and four periods
contain two with equal contexts.

Highly periodic windows are excluded because their hashes would all tie. They lie within runs of
smaller periods, the smallest of which are found by direct comparison. Hashes only generate
candidates: every run is verified against the symbols, so collisions can affect running time but
not the result.
"""

from itertools import count

import numpy as np

from panelkeeper.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_run_lengths,
    mix,
    lengths_to_offsets,
)

MIN_EXPONENT = 4

_INITIAL_SCALE = 8
_EXCLUDED_HASH = np.uint32(2**32 - 1)


def find_all_runs(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return all runs as an array with rows (sequence, start, period, length), sorted by the first three.

    Sequence ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``. Symbols must be non-negative.
    """
    lengths = np.diff(offsets)
    # Concatenate longest first, so the sequences long enough for a given scale form a prefix.
    order = np.argsort(-lengths, kind="stable")
    boundaries = lengths_to_offsets(lengths[order] + 1)
    text = np.empty(boundaries[-1] + 1, np.int32)
    text[boundaries] = -1 - np.arange(len(boundaries))
    for seq_idx, start, end in zip(order, boundaries + 1, boundaries[1:]):
        text[start:end] = symbols[offsets[seq_idx] : offsets[seq_idx + 1]]

    runs = np.hstack(
        [_find_runs_with_period(text, period) for period in range(1, _INITIAL_SCALE)]
    )
    window_hashes, scale = text.astype(np.uint64), 1
    while num_eligible := np.count_nonzero(
        lengths >= MIN_EXPONENT * max(scale, _INITIAL_SCALE)
    ):
        window_hashes = window_hashes[: boundaries[num_eligible] + 2 - scale]
        context_hashes = mix(
            window_hashes[:-scale] * GOLDEN_RATIO_64 + window_hashes[scale:]
        )
        if scale >= _INITIAL_SCALE:
            positions = find_synchronising_positions(window_hashes, scale, runs)
            pairs = _find_candidate_pairs(positions, context_hashes[positions], scale)
            runs = np.hstack([runs, _verify_candidate_runs(text, pairs, scale)])
        window_hashes, scale = context_hashes, 2 * scale

    # Deduplicate: multiples of a run's period match the same interval.
    runs = runs[:, np.lexsort(runs[::-1])]
    starts, ends, periods = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    seq_ranks = np.searchsorted(boundaries, starts) - 1
    runs = np.stack(
        [order[seq_ranks], starts - boundaries[seq_ranks] - 1, periods, ends - starts]
    )
    return runs[:, np.lexsort(runs[::-1])]


def find_synchronising_positions(
    window_hashes: np.ndarray, scale: int, runs: np.ndarray
) -> np.ndarray:
    """Select synchronising positions from ``window_hashes``, about two per ``scale`` symbols.

    ``runs`` has rows (start, end, period) and must include all runs with period up to ``scale / 4``.
    """
    starts, ends, periods = runs
    is_periodic = (MIN_EXPONENT * periods <= scale) & (ends - starts >= scale)
    starts, ends, _ = runs[:, is_periodic & (starts < len(window_hashes))]
    run_ids, offsets = expand_run_lengths(ends - starts - scale + 1)
    ranks = (window_hashes >> np.uint64(33)).astype(np.uint32)
    ranks[starts[run_ids] + offsets] = _EXCLUDED_HASH
    sliding_min = ranks
    for level in range(scale.bit_length() - 1):
        sliding_min = np.minimum(sliding_min[: -(2**level)], sliding_min[2**level :])
    endpoint_min = np.minimum(ranks[:-scale], ranks[scale:])
    return np.flatnonzero(
        (endpoint_min <= sliding_min[:-1]) & (endpoint_min != _EXCLUDED_HASH)
    )


def _find_candidate_pairs(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> np.ndarray:
    """Return the candidate pairs for this scale as a sorted array with rows (period, position)."""
    left, candidates = np.arange(len(positions)), []
    for lag in count(1):
        left = left[: np.searchsorted(left, len(positions) - lag)]
        gaps = positions[left + lag] - positions[left]
        is_in_range = gaps < 2 * scale
        is_candidate = (
            is_in_range
            & (gaps >= scale)
            & (context_hashes[left] == context_hashes[left + lag])
        )
        candidates.append(np.stack([gaps[is_candidate], positions[left[is_candidate]]]))
        if not len(left := left[is_in_range]):
            pairs = np.hstack(candidates)
            return pairs[:, np.lexsort(pairs[::-1])]


def _verify_candidate_runs(
    text: np.ndarray, pairs: np.ndarray, scale: int
) -> np.ndarray:
    """Verify candidate pairs against the symbols and return the runs that contain them.

    Pairs from the same run have overlapping contexts, and the run ends within one period of the
    outermost context. Each chain of overlapping pairs is therefore compared once, padded by that
    margin, which keeps each scale linear in time.
    """
    periods, positions = pairs
    is_first = (np.diff(periods, prepend=0) != 0) | (
        np.diff(positions, prepend=0) > 2 * scale
    )
    periods = periods[is_first]
    first = positions[is_first]
    last = positions[np.roll(is_first, -1)]
    scan_starts = np.maximum(first - periods, 0)
    chain_ids, offsets = expand_run_lengths(
        np.minimum(last + 2 * scale + periods, len(text) - periods) - scan_starts
    )
    indices = scan_starts[chain_ids] + offsets
    periods = periods[chain_ids]
    match_starts, match_lengths = _find_true_intervals(
        (text[indices] == text[indices + periods]) & (offsets > 0)
    )
    starts = indices[match_starts]
    periods = periods[match_starts]
    ends = starts + match_lengths + periods
    is_maximal = text[starts - 1] != text[starts - 1 + periods]
    is_maximal &= text[ends] != text[ends - periods]
    return _filter_by_min_exponent(
        starts[is_maximal], ends[is_maximal], periods[is_maximal]
    )


def _find_runs_with_period(text: np.ndarray, period: int) -> np.ndarray:
    starts, match_lengths = _find_true_intervals(text[:-period] == text[period:])
    return _filter_by_min_exponent(
        starts, starts + match_lengths + period, np.full(len(starts), period)
    )


def _find_true_intervals(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal interval of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def _filter_by_min_exponent(
    starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    return np.stack([starts, ends, periods])[:, ends - starts >= MIN_EXPONENT * periods]
