"""Vectorised NumPy and Arrow helpers for processing text batches on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPAN_BATCH_SIZE = 2**14


def mix(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find(sorted_keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, targets)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != targets] = len(sorted_keys)
    return indices


def downcast_ints(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest signed dtype that fits them."""
    return counts.astype(np.min_scalar_type(-1 - int(counts.max(initial=0))))


def pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane with Zstandard, dropping all-zero high-order planes."""
    numbers = np.ascontiguousarray(numbers, "<i8")
    byte_width = max((int(numbers.view("<u8").max(initial=0)).bit_length() + 7) // 8, 1)
    planes = numbers.view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *blocks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    numbers = np.zeros(planes.shape[1], "<i8")
    for byte_index, plane in enumerate(planes):
        numbers.view(np.uint8)[byte_index::8] = plane
    return numbers


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span ``values[start:end]``. Spans must be in ascending order."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        base_offset = starts[batch_start]
        batch_values = values[base_offset : ends[batch][-1]]
        hashes[batch] = _compute_polynomial_hashes(
            batch_values, starts[batch] - base_offset, ends[batch] - base_offset
        )
    return hashes


def _compute_polynomial_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    powers = np.cumprod(np.full(len(values) + 1, GOLDEN_RATIO_64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(powers[:-1], values, out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    mod_inverse = np.uint64(pow(int(powers[-1]), -1, 2**64))
    polynomials = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * mod_inverse
    )
    return mix(polynomials + (ends - starts).astype(np.uint64))


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int,
    column: str = "text",
    max_rows: int = 8192,
) -> Iterator[pa.RecordBatch]:
    """Split batches to fit ``max_bytes`` of text and ``max_rows``. An oversized row is yielded alone."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = min(max(int(rows_within_limit), 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    buffers = pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace into flattened words and per-text offsets. Nulls yield no words."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.not_equal(tokens.values, "")
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    return tokens.values.filter(is_word), offsets - np.searchsorted(
        empty_indices, offsets
    )


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of all words in a batch. The words of text ``i`` start at ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous UTF-8 buffer. Text ``i`` starts at ``offsets[i]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self, word_mask: np.ndarray | None = None) -> WordSpans:
        """Return the byte spans selected by ``word_mask``. By default, split on ASCII whitespace."""
        if word_mask is None:
            word_mask = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[:-1], word_mask[1:], out=is_continuation[1:-1])
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))
