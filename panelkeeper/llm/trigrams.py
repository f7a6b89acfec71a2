"""Tokenize texts with an open vocabulary.

Each word is a token identified by its 64-bit hash, and a word that repeats the previous one gets a
separate token. Each token also has a word shape, which distinguishes all-caps text, symbols and
repeated words from ordinary out-of-vocabulary words.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from panelkeeper.llm.arrays import (
    Texts,
    to_list_array,
    downcast_ints,
    pack,
    hash_spans,
    split_words,
    unpack,
)

START, END = 0, 1

# Character classes. All other bytes, including lowercase letters and non-ASCII, are class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:?!",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        sum(n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ],
    np.uint8,
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 1
SHAPE_COUNT = 2 + 2 * _CHAR_CLASS_COUNT**2 * 2**_CHAR_CLASS_COUNT


@dataclass(frozen=True)
class Stream:
    """Concatenated texts, each padded with two ``START`` and one ``END``, or a subset of them.

    ``codes`` encodes the distinct word ``words[i]`` as ``2 * i + 2``, plus one if it is a repeat.
    A trailing ``START`` sentinel ensures that the final ``END`` also has both neighbours.
    """

    words: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Stream":
        """Build a stream by splitting texts on ASCII whitespace. Nulls are treated as empty."""
        words, offsets = split_words(column)
        encoded = words.dictionary_encode()
        sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
        word_ids = invert_permutation(sort_order)[encoded.indices.to_numpy()]
        padding_offsets = 3 * np.arange(len(column)) + 2
        codes = np.full(len(words) + 3 * len(column) + 1, START, np.int32)
        codes[offsets[1:] + padding_offsets] = END
        codes[np.arange(len(words)) + np.repeat(padding_offsets, np.diff(offsets))] = (
            2 * word_ids + 2
        )
        codes[1:] += (codes[1:] == codes[:-1]) & (codes[1:] > END)
        return cls(encoded.dictionary.take(sort_order), codes)

    @cached_property
    def tokens(self) -> np.ndarray:
        """The token hash for each code. A word and its repeat differ only in the lowest bit."""
        words = Texts.of(self.words)
        hashes = hash_spans(words.data, words.offsets[:-1], words.offsets[1:])
        return _to_per_code_values(hashes.view(np.int64))

    def shapes(self) -> np.ndarray:
        """Return each code's shape id, which encodes its first, last and present character classes."""
        words = Texts.of(self.words)
        char_classes = _CHAR_CLASS_BY_BYTE[words.data]
        class_mask = np.bitwise_or.reduceat(
            np.uint8(1) << char_classes, words.offsets[:-1]
        ).astype(np.int16)
        first = char_classes[words.offsets[:-1]]
        last = char_classes[words.offsets[1:] - 1]
        return _to_per_code_values(
            2
            + 2 * ((class_mask * _CHAR_CLASS_COUNT + first) * _CHAR_CLASS_COUNT + last)
        )

    def middles(self) -> np.ndarray:
        """Return the middle position of every trigram: each text's second START, words and END."""
        return np.flatnonzero((self.codes[:-1] != START) | (self.codes[1:] != START))

    def trigrams(self, middles: np.ndarray) -> np.ndarray:
        """Return a three-row array of the codes before, at and after each position in ``middles``."""
        return np.stack([self.codes[middles + offset] for offset in (-1, 0, 1)])

    def packed_around(
        self, middles: np.ndarray, counts: np.ndarray | int
    ) -> list[bytes]:
        """Serialize the trigrams at ``middles`` (sorted ascending), with a count for each.

        The most frequent words get the lowest codes, to improve compression.
        """
        positions = np.cumsum(np.minimum(np.diff(middles, prepend=-3), 3)) - 2
        codes, dense_counts = np.zeros((2, positions[-1] + 2), np.int64)
        dense_counts[positions] = counts
        for offset in -1, 0, 1:
            codes[positions + offset] = self.codes[middles + offset]
        freqs = np.bincount(codes >> 1)[1:]
        used_ids = np.flatnonzero(freqs)
        used_ids = used_ids[np.argsort(-downcast_ints(freqs[used_ids]), kind="stable")]
        code_map = np.zeros(len(freqs) + 1, np.int32)
        code_map[used_ids + 1] = 2 * np.arange(len(used_ids)) + 2
        words = pc.binary_join(
            to_list_array(np.array([0, len(used_ids)]), self.words.take(used_ids)), " "
        )
        codes = code_map[codes >> 1] + (codes & 1)
        return [
            zstandard.compress(words[0].as_buffer()),
            pack(codes),
            pack(dense_counts),
        ]

    @classmethod
    def unpacked(
        cls, parts: Sequence[bytes]
    ) -> tuple["Stream", np.ndarray, np.ndarray]:
        """Deserialize :meth:`packed_around` output into a stream, middle positions and counts."""
        words = zstandard.decompress(parts[0])
        codes = unpack(parts[1])
        dense_counts = unpack(parts[2])
        word_lists = pc.split_pattern(
            pa.array([words] if words else [], pa.binary()), " "
        )
        middles = np.flatnonzero(dense_counts)
        return cls(word_lists.flatten(), codes), middles, dense_counts[middles]


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, which maps each value to its index in ``order``."""
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.arange(len(order))
    return inverse


def _to_per_code_values(word_values: np.ndarray) -> np.ndarray:
    values = np.repeat(np.insert(word_values, 0, START), 2)
    values[1::2] ^= 1
    return values
