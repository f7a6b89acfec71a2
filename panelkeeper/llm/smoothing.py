"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Besides its sharded counts, a model needs only a small table of count statistics (``tallies``). It
has one row per n-gram category: all trigrams, bigrams starting with a regular token, words of each
shape, and bigrams starting with each hot ("busy") token, whose n-grams span multiple shards.
"""

import numpy as np

from panelkeeper.llm.arrays import find, downcast_ints
from panelkeeper.llm.trigrams import SHAPE_COUNT

# Row offset of each n-gram category in the tallies table.
TRIGRAMS = 0
BIGRAMS = 1
WORDS = 2
AFTER_BUSY = 2 + SHAPE_COUNT
# Column indices. The first four columns hold the number of n-grams seen 1 to 4 times. PRECEDED is
# only set for hot tokens and holds their continuation count (distinct preceding tokens).
DISTINCT, TOTAL, PRECEDED, TALLY_COLUMNS = range(4, 8)
# Each shard assigns ids to its tokens and contexts. Two ids are packed into one key.
TOKEN_ID_BITS = 32
TOKEN_ID_MASK = (1 << TOKEN_ID_BITS) - 1

_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack pairs of ids into 64-bit keys that sort by ``high`` first."""
    return (high.astype(np.int64) << TOKEN_ID_BITS) | low


def compute_tallies(
    categories: np.ndarray | int, counts: np.ndarray, num_hot_tokens: int
) -> np.ndarray:
    """Aggregate n-gram counts into statistics per category. Results can be merged by summing."""
    num_rows = AFTER_BUSY + num_hot_tokens
    categories = np.broadcast_to(categories, counts.shape)
    histogram = np.bincount(
        6 * categories + np.minimum(counts, 5), minlength=6 * num_rows
    ).reshape(num_rows, 6)
    tallies = np.zeros((num_rows, TALLY_COLUMNS), np.int64)
    tallies[:, :DISTINCT], tallies[:, DISTINCT] = histogram[:, 1:5], histogram[
        :, 1:
    ].sum(axis=1)
    tallies[:, TOTAL] = np.bincount(categories, counts, num_rows)
    return tallies


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    if count_of_counts.all():
        counts = np.arange(1, 4)
        estimates = (
            counts
            - (counts + 1)
            * count_of_counts[0]
            / (count_of_counts[0] + 2 * count_of_counts[1])
            * count_of_counts[1:]
            / count_of_counts[:-1]
        )
        if (estimates > 0).all():
            return np.append(0.0, estimates)
    return np.array(_FALLBACK_DISCOUNTS)


class SmoothingParams:
    """Smoothing parameters shared by all shards of a model.

    The unigram backoff mass is split across word shapes by their distinct word counts, then
    uniformly over ``vocab_size`` words per shape. This is Chao's (1984) estimate of the total
    vocabulary size, including unseen words. An unseen word is therefore less probable than any
    seen word of the same shape.
    """

    def __init__(self, tallies: np.ndarray):
        shape_tallies = tallies[WORDS:AFTER_BUSY]
        self.after_busy = tallies[AFTER_BUSY:]
        unigrams = shape_tallies.sum(axis=0)
        bigrams = tallies[BIGRAMS] + self.after_busy.sum(axis=0)
        self.trigram_discounts = discounts(tallies[TRIGRAMS, :DISTINCT])
        self.bigram_discounts = discounts(bigrams[:DISTINCT])
        self._discounts = discounts(unigrams[:DISTINCT])
        self._total = unigrams[TOTAL]
        singletons, doubletons, distinct_words = unigrams[[0, 1, DISTINCT]].tolist()
        vocab_size = distinct_words + singletons * (singletons - 1) // (
            2 * (doubletons + 1)
        )
        shape_weights = (shape_tallies[:, DISTINCT] + 1) / (
            distinct_words + SHAPE_COUNT
        )
        self._by_shape = (
            _left_over(unigrams, self._discounts) * shape_weights / vocab_size
        )

    def unigrams(
        self, continuation_counts: np.ndarray, shapes: np.ndarray
    ) -> np.ndarray:
        """Return unigram probabilities for tokens with the given continuation counts and shapes."""
        discounted_counts = (
            continuation_counts - self._discounts[np.minimum(continuation_counts, 3)]
        )
        return (discounted_counts + self._by_shape[shapes]) / self._total


class NgramTable:
    """Sorted n-grams of a single order, with the backoff mass of each context.

    The first contexts may also have n-grams in other shards, in which case ``shared_tallies``
    provides their global statistics.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
        num_contexts: int,
        shared_tallies: np.ndarray | None = None,
    ):
        context_ids = ngrams >> TOKEN_ID_BITS
        ngram_discounts = discounts[np.minimum(counts, 3)]
        totals = np.bincount(context_ids, counts, num_contexts + 1)
        backoff_mass = np.bincount(
            context_ids, ngram_discounts, num_contexts + 1
        ).astype(float, copy=False)
        if shared_tallies is not None:
            totals[: len(shared_tallies)] = shared_tallies[:, TOTAL]
            backoff_mass[: len(shared_tallies)] = _left_over(shared_tallies, discounts)
        self._grams = ngrams
        self._counts = downcast_ints(np.append(counts, 0))
        self._discounts = discounts
        self._left_over = backoff_mass + (totals == 0)
        self._totals = downcast_ints(np.maximum(totals, 1))

    def interpolate(
        self, contexts: np.ndarray, tokens: np.ndarray, backoff_probs: np.ndarray
    ) -> np.ndarray:
        """Return P(token | context), interpolated with the lower-order ``backoff_probs``."""
        counts = self._counts[find(self._grams, pairs(contexts, tokens))]
        discounted_counts = counts - self._discounts[np.minimum(counts, 3)]
        return (
            discounted_counts + self._left_over[contexts] * backoff_probs
        ) / self._totals[contexts]


def _left_over(tallies: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    n1, n2, distinct = (tallies[..., column] for column in (0, 1, DISTINCT))
    return discounts[1] * n1 + discounts[2] * n2 + discounts[3] * (distinct - n1 - n2)
