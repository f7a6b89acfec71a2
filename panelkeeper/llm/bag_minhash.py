"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

Each shingle defines a Poisson process over time and the range of possible integer counts. A point
is relevant if it lies within the shingle's actual count, and each signature slot stores the time
of the earliest relevant point hashed to it. The probability that two bags collide in a slot is
therefore exactly their weighted Jaccard similarity.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelkeeper.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    expand_run_lengths,
    mix,
    lengths_to_offsets,
    hash_spans,
)

_MAX_COUNT = 2**31
_SHINGLE_BATCH_SIZE = 2**17
# When few leaves remain, each advances several points per iteration, up to about this many in total.
_MIN_POINTS_PER_STEP = 8192


@dataclass(frozen=True)
class Bags:
    """Distinct shingles and their counts for a batch of texts. Bag ``i`` starts at ``offsets[i]``."""

    shingles: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, shingle_words: int) -> "Bags":
        """Build bags of lowercase word shingles. Too-short texts yield one shingle, blank texts none."""
        texts = Texts.of(pc.utf8_lower(column))
        words = texts.words()
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        text_indices, positions = expand_run_lengths(shingle_counts)
        starts = words.offsets[text_indices] + positions
        ends = starts + np.minimum(word_counts, shingle_words)[text_indices]
        shingles = hash_spans(
            hash_spans(texts.data, words.starts, words.ends), starts, ends
        )
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_boundary = np.ones(len(shingles) + 1, bool)
        is_boundary[1:-1] = shingles[1:] != shingles[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            shingles[boundaries[:-1]],
            np.diff(boundaries),
            np.searchsorted(boundaries, offsets),
        )

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one hash per occurrence and per-bag offsets, preserving multiset intersection sizes."""
        shingle_indices, occurrences = expand_run_lengths(self.counts)
        elements = (
            self.shingles[shingle_indices]
            + occurrences.view(np.uint64) * GOLDEN_RATIO_64
        )
        return elements, lengths_to_offsets(self.counts)[self.offsets]


class _NodeProcesses(NamedTuple):
    """Poisson processes over the count range ``(low, high]``, each at its earliest point."""

    bag: np.ndarray
    count: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray


class _LeafProcesses(NamedTuple):
    """Poisson processes over a single relevant count, each at its next point."""

    bag: np.ndarray
    time: np.ndarray
    seed: np.ndarray


def compute_signatures(bags: Bags, signature_size: int) -> np.ndarray:
    """Compute one row of ``signature_size`` values per bag. Empty bags get infinite values.

    Processes are split only while their points can still lower the signature, so the cost does
    not grow with the counts.
    """
    signatures = np.full((len(bags.offsets) - 1, signature_size), np.inf)
    bag_indices, _ = expand_run_lengths(np.diff(bags.offsets))
    for batch_start in range(0, len(bag_indices), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        times = _bits_to_exponential(mix(bags.shingles[batch]))
        lows = np.zeros_like(bag_indices[batch])
        roots = _NodeProcesses(
            bag_indices[batch],
            bags.counts[batch],
            lows,
            lows + _MAX_COUNT,
            times / _MAX_COUNT,
        )
        _run_processes(roots, signatures)
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH bucket key per signature and band, salted with the band index."""
    band_offsets = np.arange(0, signatures.size + 1, signatures.shape[1] // num_bands)
    hashes = hash_spans(
        mix(signatures.view(np.uint64).ravel()), band_offsets[:-1], band_offsets[1:]
    )
    return hashes.reshape(-1, num_bands) + np.arange(num_bands, dtype=np.uint64)


def _run_processes(nodes: _NodeProcesses, signatures: np.ndarray) -> None:
    """Update ``signatures`` in place until every process passes its bag's maximum signature value."""
    leaves = _LeafProcesses(nodes.bag[:0], np.empty(0), np.empty(0, np.uint64))
    while len(nodes.bag) or len(leaves.bag):
        max_times = signatures.max(axis=1)
        nodes = _split_nodes(nodes, max_times)
        is_leaf = nodes.high - nodes.low == 1
        times = nodes.time[is_leaf]
        new_leaves = _LeafProcesses(nodes.bag[is_leaf], times, ~times.view(np.uint64))
        active_leaves = _filter_processes(leaves, leaves.time < max_times[leaves.bag])
        leaves = _advance_leaves(
            _concat_processes(active_leaves, new_leaves), signatures
        )
        nodes = _filter_processes(nodes, ~is_leaf)
        is_relevant = nodes.high <= nodes.count
        _update_minima(signatures, nodes.bag[is_relevant], nodes.time[is_relevant])


def _split_nodes(nodes: _NodeProcesses, max_times: np.ndarray) -> _NodeProcesses:
    """Split each range in two, keeping the children that are relevant and below ``max_times``.

    One child inherits the point, with probability proportional to its width, and the other
    restarts from that time. The first splits are at 1, 2, 4 and so on, as most counts are small.
    """
    split_point = np.minimum(
        np.maximum(2 * nodes.low, 1), (nodes.low + nodes.high) // 2
    )
    bits = mix(
        nodes.time.view(np.uint64) + split_point.view(np.uint64) * GOLDEN_RATIO_64
    )
    left_inherits = (
        _bits_to_uniform(bits) * (nodes.high - nodes.low) < split_point - nodes.low
    )
    wait_time = _bits_to_exponential(mix(bits))
    children = []
    for low, high, inherits in (nodes.low, split_point, left_inherits), (
        split_point,
        nodes.high,
        ~left_inherits,
    ):
        time = np.where(inherits, nodes.time, nodes.time + wait_time / (high - low))
        is_active = (low < nodes.count) & (time < max_times[nodes.bag])
        children.append(
            _filter_processes(
                _NodeProcesses(nodes.bag, nodes.count, low, high, time), is_active
            )
        )
    return _concat_processes(*children)


def _advance_leaves(leaves: _LeafProcesses, signatures: np.ndarray) -> _LeafProcesses:
    """Update ``signatures`` with each leaf's next points, and advance the leaf past them."""
    num_steps = max(1, _MIN_POINTS_PER_STEP // max(len(leaves.bag), 32))
    seeds = (
        leaves.seed
        + np.arange(1, num_steps + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    )
    times = np.vstack([leaves.time, _bits_to_exponential(mix(seeds))])
    for step in range(num_steps):
        times[step + 1] += times[step]
    _update_minima(signatures, np.tile(leaves.bag, num_steps), times[:-1].ravel())
    return _LeafProcesses(leaves.bag, times[-1], seeds[-1])


def _update_minima(
    signatures: np.ndarray, bag_indices: np.ndarray, times: np.ndarray
) -> None:
    signature_size = signatures.shape[1]
    slots = ((mix(times.view(np.uint64)) >> 32) * signature_size >> 32).view(np.int64)
    np.minimum.at(signatures.ravel(), bag_indices * signature_size + slots, times)


def _filter_processes(
    processes: _NodeProcesses | _LeafProcesses, mask: np.ndarray
) -> _NodeProcesses | _LeafProcesses:
    return processes._make(values[mask] for values in processes)


def _concat_processes(
    left: _NodeProcesses | _LeafProcesses, right: _NodeProcesses | _LeafProcesses
) -> _NodeProcesses | _LeafProcesses:
    return left._make(map(np.concatenate, zip(left, right)))


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> 12).view(np.int64) + 0.5) * 2.0**-52


def _bits_to_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(_bits_to_uniform(bits))
