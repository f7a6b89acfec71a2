"""Similarity digests based on statistically improbable features (Roussev, 2010).

Each 32-byte window is ranked by the rarity of its entropy level. A window is selected as a feature
if it is the rarest in enough overlapping neighbourhoods. Selection depends only on nearby bytes, so
shared passages produce the same features at any offset. Features are stored in a chain of Bloom
filters.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf

from panelkeeper.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    expand_run_lengths,
    to_list_array,
    mix,
    lengths_to_offsets,
    find_run_offsets,
    split_batches,
)
from panelkeeper.llm.tables import null_to_empty

WINDOW_BYTES = 32
ENTROPY_LEVELS = 1001
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160

_MIN_VOTES = WINDOW_BYTES // 4
_FILTER_BITS = 8 * FILTER_BYTES
_BITS_PER_FEATURE = 5
# Bit overlap is significant only if it exceeds chance by this many standard deviations.
_CHANCE_OVERLAP_STDDEVS = 3
_BATCH_BYTES = 2**18
_PAIR_BATCH_SIZE = 2**14
# Entropy a window loses per additional occurrence of a byte, in fixed point (1/1024 of a level).
_BYTE_COUNTS = np.arange(WINDOW_BYTES + 1)
_REDUNDANCY_BY_COUNT = (
    _BYTE_COUNTS
    * np.log(np.maximum(_BYTE_COUNTS, 1))
    / (WINDOW_BYTES * np.log(WINDOW_BYTES))
)
_ENTROPY_DELTAS = np.diff(
    np.rint(_REDUNDANCY_BY_COUNT * (ENTROPY_LEVELS - 1) * 1024)
).astype(np.int32)


def rank_entropy_levels(docs: DataFrame) -> np.ndarray:
    """Rank entropy levels by their window frequency in the ``text`` column, rarest first.

    The lowest 10% of levels rank last, because runs of one or two byte values produce them in
    unrelated texts. Ties go to the lower level. Save the ranks: fingerprints are only comparable
    if built with the same ones. Null texts have no windows, and empty input ranks the levels in
    their natural order.
    """

    def count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_LEVELS + 1, np.int64)
        for batch in split_batches(batches, _BATCH_BYTES):
            counts += np.bincount(
                compute_entropy_levels(Texts.of(batch["text"])), minlength=len(counts)
            )
        levels = np.flatnonzero(counts[:ENTROPY_LEVELS])
        yield pa.record_batch([levels, counts[levels]], ["level", "windows"])

    counts_df = docs.select(null_to_empty("text")).mapInArrow(
        count_levels, "level long, windows long"
    )
    window_counts = np.zeros(ENTROPY_LEVELS)
    for level, count in counts_df.groupBy("level").sum("windows").collect():
        window_counts[level] = count
    window_counts[: ENTROPY_LEVELS // 10] = np.inf
    return np.argsort(np.argsort(window_counts, kind="stable"))


def compute_fingerprint(text: Column, entropy_ranks: np.ndarray) -> Column:
    """Compute a binary similarity digest of the full text, about 10% of its size.

    Null or empty text gives an empty digest, and text shorter than a window gives one feature.
    Ties between equally rare windows go to the first. Identical texts have identical digests.
    """

    @arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return compute_digests(texts, entropy_ranks)

    return digest(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of each digest's features found in the other, averaged over both.

    Null digests are treated as empty. The score is 1 if both are empty and 0 if only one is.
    """

    @arrow_udf("double")
    def score(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(likenesses(left_digests, right_digests))

    return score(left, right)


def compare_texts(
    text: Column, others: Sequence[Column], entropy_ranks: np.ndarray
) -> Column:
    """Fingerprint and compare texts in one UDF, digesting each distinct text once per batch.

    Combines :func:`compute_fingerprint` and :func:`fingerprint_similarity`. Returns a struct of two
    arrays: ``fingerprints``, for ``text`` followed by ``others``, and ``likenesses``, the
    similarity of ``text`` to each of ``others``.
    """

    @arrow_udf("fingerprints array<binary>, likenesses array<double>")
    def compare(rows: pa.Array) -> pa.Array:
        texts = rows.flatten().dictionary_encode(null_encoding="encode")
        digests = compute_digests(texts.dictionary, entropy_ranks).take(texts.indices)
        indices = np.arange(len(digests)).reshape(len(rows), width)
        left_idx = indices[:, 0].repeat(width - 1)
        right_idx = indices[:, 1:].ravel()
        scores = likenesses(digests.take(left_idx), digests.take(right_idx))
        row_offsets = np.arange(len(rows) + 1)
        columns = [
            to_list_array(row_offsets * width, digests),
            to_list_array(row_offsets * (width - 1), scores),
        ]
        return pa.StructArray.from_arrays(columns, ["fingerprints", "likenesses"])

    width = 1 + len(others)
    return compare(array(text, *others))


def compute_entropy_levels(texts: Texts) -> np.ndarray:
    """Return the entropy level of the window ending at each byte; ``ENTROPY_LEVELS`` if partial."""
    data = np.concatenate([np.zeros(WINDOW_BYTES, np.uint8), texts.data])
    matches_before = np.zeros_like(data)
    matches_after = np.zeros_like(data)
    for lag in range(1, WINDOW_BYTES):
        is_match = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += is_match
        matches_after[:-lag] += is_match
    deltas = _ENTROPY_DELTAS.take(matches_after[:-WINDOW_BYTES]) - _ENTROPY_DELTAS.take(
        matches_before[WINDOW_BYTES:]
    )
    levels = np.cumsum(deltas, dtype=np.int32) >> 10
    row_indices, positions = expand_run_lengths(
        np.minimum(np.diff(texts.offsets), WINDOW_BYTES - 1)
    )
    levels[texts.offsets[row_indices] + positions] = ENTROPY_LEVELS
    return levels


def compute_digests(column: pa.Array, entropy_ranks: np.ndarray) -> pa.Array:
    """Compute the similarity digest of each text in an Arrow array."""
    chunks = [pa.array([], pa.binary())]
    for batch in split_batches(
        [pa.record_batch([column.fill_null("")], ["text"])], _BATCH_BYTES
    ):
        padded = pc.ascii_rpad(batch["text"], WINDOW_BYTES, "\0")
        texts = Texts.of(pc.if_else(pc.equal(batch["text"], ""), batch["text"], padded))
        chunks.append(
            _build_bloom_filter_chains(
                *_extract_features(texts, entropy_ranks), len(texts)
            )
        )
    return pa.concat_arrays(chunks)


def likenesses(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the similarity of each pair of digests.

    Each Bloom filter is scored by its best normalised bit overlap with the other chain, and the
    scores are averaged over both chains.
    """
    chains = Texts.of(left), Texts.of(right)
    filters = [
        chain.data.view(np.uint64).reshape(-1, FILTER_BYTES // 8) for chain in chains
    ]
    bit_counts = [
        np.bitwise_count(words).sum(axis=1, dtype=np.int64) for words in filters
    ]
    filter_offsets = [chain.offsets // FILTER_BYTES for chain in chains]
    lengths = [np.diff(offsets) for offsets in filter_offsets]
    best_scores = [np.zeros(len(words)) for words in filters]
    pair_offsets = lengths_to_offsets(lengths[0] * lengths[1])
    for start in range(0, pair_offsets[-1], _PAIR_BATCH_SIZE):
        pairs = np.arange(start, min(start + _PAIR_BATCH_SIZE, pair_offsets[-1]))
        rows = np.searchsorted(pair_offsets, pairs, "right") - 1
        left_idx, right_idx = np.divmod(pairs - pair_offsets[rows], lengths[1][rows])
        left_idx = left_idx + filter_offsets[0][rows]
        right_idx = right_idx + filter_offsets[1][rows]
        overlap = np.bitwise_count(filters[0][left_idx] & filters[1][right_idx]).sum(
            axis=1
        )
        expected = bit_counts[0][left_idx] * bit_counts[1][right_idx] / _FILTER_BITS
        is_significant = (
            overlap
            > expected
            + _CHANCE_OVERLAP_STDDEVS * np.sqrt(expected)
            + _BITS_PER_FEATURE / 2
        )
        for side, filter_idx in enumerate(
            (left_idx[is_significant], right_idx[is_significant])
        ):
            scores = (overlap - expected)[is_significant] / (
                bit_counts[side][filter_idx] - expected[is_significant]
            )
            np.maximum.at(best_scores[side], filter_idx, scores)
    score_sums = np.zeros(len(left))
    for counts, weights, scores in zip(lengths, bit_counts, best_scores):
        row_indices, _ = expand_run_lengths(counts)
        total_weight = np.maximum(np.bincount(row_indices, weights, len(left)), 1)
        score_sums += (
            np.bincount(row_indices, weights * scores, len(left)) / total_weight
        )
    return np.where(lengths[0] + lengths[1] > 0, score_sums / 2, 1.0)


def _extract_features(
    texts: Texts, entropy_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each feature, in order and deduplicated per text."""
    num_bytes = len(texts.data)
    levels = np.append(
        compute_entropy_levels(texts),
        np.full(WINDOW_BYTES - 1, ENTROPY_LEVELS, np.int32),
    )
    position_bits = len(levels).bit_length()
    dtype = np.min_scalar_type((ENTROPY_LEVELS + 1) << position_bits)
    min_keys = (
        np.append(entropy_ranks, ENTROPY_LEVELS).astype(dtype).take(levels)
        << position_bits
    )
    min_keys |= np.arange(len(levels), dtype=dtype)
    # Partial windows act as separators, so the sliding minimum never mixes two texts.
    while len(min_keys) > num_bytes:
        shift = len(levels) - len(min_keys) + 1
        min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
    run_offsets = find_run_offsets(min_keys)
    selected = min_keys[run_offsets[:-1][np.diff(run_offsets) >= _MIN_VOTES]].astype(
        np.int64
    )
    window_ends = selected[selected >> position_bits < ENTROPY_LEVELS] & (
        2**position_bits - 1
    )
    windows = texts.data[window_ends[:, None] + np.arange(1 - WINDOW_BYTES, 1)]
    hashes = np.zeros(len(window_ends), np.uint64)
    for words in windows.view("<u8").T:
        hashes = mix(hashes + GOLDEN_RATIO_64 + words)
    row_indices = texts.owners(window_ends)
    _, unique_idx = np.unique(
        hashes + row_indices.view(np.uint64) * GOLDEN_RATIO_64, return_index=True
    )
    unique_idx.sort()
    return row_indices[unique_idx], hashes[unique_idx]


def _build_bloom_filter_chains(
    row_indices: np.ndarray, hashes: np.ndarray, num_rows: int
) -> pa.Array:
    feature_counts = np.bincount(row_indices, minlength=num_rows)
    offsets = lengths_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_idx = (
        offsets[row_indices]
        + expand_run_lengths(feature_counts)[1] // FEATURES_PER_FILTER
    )
    bits = np.zeros((offsets[-1], _FILTER_BITS), bool)
    for _ in range(_BITS_PER_FEATURE):
        hashes, bit_positions = np.divmod(hashes, _FILTER_BITS)
        bits[filter_idx, bit_positions] = True
    buffers = (offsets * FILTER_BYTES).astype(np.int32), np.packbits(bits)
    return pa.Array.from_buffers(
        pa.binary(), num_rows, [None, *map(pa.py_buffer, buffers)]
    )
