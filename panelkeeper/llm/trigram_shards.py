"""Routing, counting and scoring for the shards of a trigram model.

Trigrams are partitioned by their middle token, which co-locates the counts of a trigram's context
with the continuation counts of its last two tokens. Hot tokens (``busy``) would skew and overflow a
shard, so their trigrams are partitioned by the two-word context instead. Counts that then span
multiple shards (unigrams, and bigrams that start with a hot token) are summed across shards.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from panelkeeper.llm.arrays import (
    GOLDEN_RATIO_64,
    find,
    mix,
    downcast_ints,
    lengths_to_offsets,
    pack,
    find_run_offsets,
    unpack,
)
from panelkeeper.llm.smoothing import (
    AFTER_BUSY,
    BIGRAMS,
    TOKEN_ID_BITS,
    TOKEN_ID_MASK,
    PRECEDED,
    TRIGRAMS,
    WORDS,
    NgramTable,
    SmoothingParams,
    pairs,
    compute_tallies,
)
from panelkeeper.llm.trigrams import END, START, Stream, invert_permutation

_TRIGRAMS_BETWEEN_MERGES = 3_000_000


@dataclass(frozen=True)
class ShardRouting:
    """A model's shard count and its sorted hot tokens, including ``START`` and ``END``."""

    shards: int
    busy: np.ndarray

    def deal(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Partition 64-bit ``keys``, yielding each non-empty shard's id and sorted key indices."""
        shard_ids = downcast_ints((keys >> 1) % self.shards)
        order = np.argsort(shard_ids, kind="stable")
        for start, end in pairwise(find_run_offsets(shard_ids[order])):
            yield int(shard_ids[order[start]]), order[start:end]

    def trigram_keys(self, stream: Stream, middles: np.ndarray) -> np.ndarray:
        """Return the partition key of the trigram centred on each position in ``middles``."""
        tokens = stream.tokens
        codes = stream.codes[middles]
        keys = tokens[codes]
        hot_indices = np.flatnonzero((find(self.busy, tokens) < len(self.busy))[codes])
        keys[hot_indices] = combine_hashes(
            tokens[stream.codes[middles[hot_indices] - 1]], keys[hot_indices]
        )
        return keys


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise into one."""
    return mix(
        mix(first.view(np.uint64) + GOLDEN_RATIO_64) + second.view(np.uint64)
    ).view(np.int64)


class TrigramCounts(NamedTuple):
    """Trigram counts. The three rows of ``trigrams`` index into ``tokens`` and ``shapes``."""

    tokens: np.ndarray
    shapes: np.ndarray
    trigrams: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Counts:
    """Trigram counts for a single shard.

    The first ``busy`` entries of ``tokens`` are the model's hot tokens. ``contexts`` holds sorted
    (middle token id, first token id) pairs, and ``trigrams`` sorted (context id, last token id) pairs.
    """

    busy: int
    tokens: np.ndarray
    shapes: np.ndarray
    contexts: np.ndarray
    trigrams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, routing: ShardRouting, parts: Iterable[TrigramCounts]) -> "Counts":
        """Merge ``parts`` incrementally so that duplicate trigrams do not accumulate in memory."""
        hot_tokens = routing.busy
        empty = np.empty((3, 0), np.int32)
        buffer = [
            TrigramCounts(
                hot_tokens, np.zeros(len(hot_tokens), np.int16), empty, empty[0]
            )
        ]
        num_pending = 0
        for part in parts:
            buffer.append(part)
            num_pending += len(part.counts)
            if num_pending > _TRIGRAMS_BETWEEN_MERGES:
                buffer = [_merge_trigram_counts(buffer, hot_tokens)]
                num_pending = 0
        tokens, shapes, (first, middle, last), counts = _merge_trigram_counts(
            buffer, hot_tokens
        )
        run_offsets = find_run_offsets(pairs(middle, first))
        contexts = pairs(middle[run_offsets[:-1]], first[run_offsets[:-1]])
        trigrams = pairs(
            np.repeat(np.arange(len(contexts), dtype=np.int32), np.diff(run_offsets)),
            last,
        )
        # END has a context like any other token, but no successor, so drop trigrams centred on it.
        is_valid = (tokens != END)[middle]
        return cls(
            len(hot_tokens),
            tokens,
            shapes,
            contexts,
            trigrams[is_valid],
            counts[is_valid],
        )

    @classmethod
    def unpacked(cls, routing: ShardRouting, parts: Sequence[bytes]) -> "Counts":
        """Deserialize the output of :meth:`packed`."""
        arrays = map(unpack, parts)
        tokens = np.cumsum(next(arrays))
        shapes = next(arrays)
        contexts = np.cumsum(next(arrays))
        trigrams = pairs(
            np.repeat(np.arange(len(contexts)), next(arrays)), next(arrays)
        )
        return cls(
            len(routing.busy),
            tokens,
            shapes,
            contexts,
            trigrams,
            downcast_ints(next(arrays)),
        )

    def packed(self) -> list[bytes]:
        """Serialize the counts using a few bytes per trigram."""
        return [
            pack(np.diff(self.tokens, prepend=0)),
            pack(self.shapes * (self._continuations > 0)),
            pack(np.diff(self.contexts, prepend=0)),
            pack(
                np.bincount(
                    self.trigrams >> TOKEN_ID_BITS, minlength=len(self.contexts)
                )
            ),
            pack(self.trigrams & TOKEN_ID_MASK),
            pack(self.counts),
        ]

    @cached_property
    def bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted bigram suffixes of this shard's trigrams and their local continuation counts.

        Contexts that start with a hot token are also included, with a count of 0 if necessary.
        """
        suffixes = self.contexts[self.trigrams >> TOKEN_ID_BITS] & ~TOKEN_ID_MASK
        suffixes |= self.trigrams & TOKEN_ID_MASK
        hot_contexts = self.contexts[self.contexts & TOKEN_ID_MASK < self.busy]
        hot_contexts = np.sort(
            pairs(hot_contexts & TOKEN_ID_MASK, hot_contexts >> TOKEN_ID_BITS)
        )
        bigrams, continuations = np.unique(
            np.concatenate([suffixes, hot_contexts]), return_counts=True
        )
        continuations[find(bigrams, hot_contexts)] -= 1
        return bigrams, downcast_ints(continuations)

    def shared(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, local counts and kinds of the n-grams shared with other shards.

        The kind is zeroed wherever the count is zero, which improves compression.
        """
        bigrams, continuations = (
            array[: self._shared_bigrams] for array in self.bigrams
        )
        first = bigrams >> TOKEN_ID_BITS
        second = bigrams & TOKEN_ID_MASK
        hashes = np.concatenate(
            [self.tokens, combine_hashes(self.tokens[first], self.tokens[second])]
        )
        counts = np.concatenate([self._continuations, continuations])
        kinds = np.concatenate([WORDS + self.shapes, AFTER_BUSY + first])
        return hashes, counts, kinds * (counts > 0)

    def tallies(self) -> np.ndarray:
        """Compute the smoothing tallies for the n-grams that only this shard counts."""
        tallies = compute_tallies(TRIGRAMS, self.counts, self.busy)
        tallies += compute_tallies(
            BIGRAMS, self.bigrams[1][self._shared_bigrams :], self.busy
        )
        tallies[AFTER_BUSY:, PRECEDED] = self._continuations[: self.busy]
        return tallies

    @cached_property
    def _continuations(self) -> np.ndarray:
        continuations = np.bincount(
            self.contexts >> TOKEN_ID_BITS, minlength=len(self.tokens)
        )
        return continuations * (self.tokens != START)

    @property
    def _shared_bigrams(self) -> int:
        return np.searchsorted(self.bigrams[0], self.busy << TOKEN_ID_BITS)


class Shard:
    """A shard prepared for scoring. ``global_counts`` are the totals of its shared n-grams."""

    def __init__(
        self, smoothing: SmoothingParams, counts: Counts, global_counts: np.ndarray
    ):
        self._smoothing = smoothing
        self._busy = counts.busy
        self._contexts = counts.contexts
        vocab_size = len(counts.tokens)
        order = np.argsort(counts.tokens)
        self._tokens = counts.tokens[order]
        self._numbers = np.append(order, vocab_size)
        self._continuations = np.append(global_counts[:vocab_size], 0)
        self._continuations[: counts.busy] = smoothing.after_busy[:, PRECEDED]
        bigrams, continuations = counts.bigrams
        continuations = np.concatenate(
            [
                global_counts[vocab_size:],
                continuations[len(global_counts) - vocab_size :],
            ]
        )
        self._bigrams = NgramTable(
            bigrams,
            continuations,
            smoothing.bigram_discounts,
            vocab_size,
            smoothing.after_busy,
        )
        self._trigrams = NgramTable(
            counts.trigrams,
            counts.counts,
            smoothing.trigram_discounts,
            len(counts.contexts),
        )

    def costs(self, stream: Stream, middles: np.ndarray) -> np.ndarray:
        """Return per-trigram costs in nats, which sum over shards to a text's negative log-likelihood.

        Only the next trigram's shard is guaranteed to have the last token's unigram probability (or
        its bigram probability, after a hot token). That factor is therefore divided out here and
        applied there. If this shard does not have it, it cancels out regardless of its value.
        """
        used_codes = np.flatnonzero(np.bincount(stream.codes))
        # Look up tokens in sorted order for CPU cache locality.
        used_codes = used_codes[np.argsort(stream.tokens[used_codes])]
        token_ids = np.empty(len(stream.tokens), np.int64)
        unigram_probs = np.empty(len(stream.tokens))
        token_ids[used_codes] = used_ids = self._numbers[
            find(self._tokens, stream.tokens[used_codes])
        ]
        unigram_probs[used_codes] = self._smoothing.unigrams(
            self._continuations[used_ids], stream.shapes()[used_codes]
        )
        codes = stream.trigrams(middles)
        (first, middle, last), (middle_probs, last_probs) = (
            token_ids[codes],
            unigram_probs[codes[1:]],
        )

        after_hot = np.flatnonzero(first < self._busy)
        middle_probs[after_hot] = self._bigrams.interpolate(
            first[after_hot], middle[after_hot], middle_probs[after_hot]
        )
        contexts = pairs(middle, first)
        order = np.argsort(contexts)
        middle = middle[order]
        last = last[order]
        last_probs = last_probs[order]
        bigram_probs = self._bigrams.interpolate(middle, last, last_probs)
        trigram_probs = self._trigrams.interpolate(
            find(self._contexts, contexts[order]), last, bigram_probs
        )
        factors = np.empty(len(order))
        factors[order] = trigram_probs / np.where(
            middle < self._busy, bigram_probs, last_probs
        )
        factors[codes[1] == END], middle_probs[codes[1] == START] = 1, 1
        return -np.log(factors * middle_probs)


def _merge_trigram_counts(
    parts: list[TrigramCounts], hot_tokens: np.ndarray
) -> TrigramCounts:
    """Sum the counts in ``parts``, sorted by middle, first and last token. Clears ``parts``.

    Hot tokens get the lowest ids, then the rest by descending frequency, to improve compression.
    """
    offsets = lengths_to_offsets(np.array([len(part.tokens) for part in parts]))
    trigrams = np.hstack(
        [part.trigrams + np.int32(offset) for part, offset in zip(parts, offsets)]
    )
    tokens, inverse = np.unique(
        np.concatenate([part.tokens for part in parts]), return_inverse=True
    )
    shapes = np.zeros(len(tokens), np.int16)
    np.maximum.at(shapes, inverse, np.concatenate([part.shapes for part in parts]))
    counts = np.concatenate([part.counts for part in parts])
    parts.clear()

    trigrams = inverse.astype(np.int32)[trigrams]
    freqs = sum(np.bincount(row, minlength=len(tokens)) for row in trigrams)
    freqs[find(tokens, hot_tokens)] = freqs.max() + 1
    freq_order = np.argsort(-freqs, kind="stable")
    trigrams, freq_order = (
        invert_permutation(freq_order)[trigrams],
        freq_order[: np.count_nonzero(freqs)],
    )
    # Three token ids would not fit in a single sort key, so use the context id for two of them.
    keys = pairs(
        np.unique(pairs(trigrams[1], trigrams[0]), return_inverse=True)[1], trigrams[2]
    )
    order = np.argsort(keys)
    run_starts = find_run_offsets(keys[order])[:-1]
    counts = downcast_ints(np.add.reduceat(counts[order], run_starts, dtype=np.int64))
    return TrigramCounts(
        tokens[freq_order], shapes[freq_order], trigrams[:, order[run_starts]], counts
    )
