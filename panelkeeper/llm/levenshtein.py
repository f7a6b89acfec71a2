"""Find misspelled terms by intersecting Levenshtein automata with the trie of a lexicon."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelkeeper.llm.arrays import Texts, expand_run_lengths, find

MAX_EDITS = 2
# An automaton has one state per letter plus a start state, and all must fit in a 32-bit mask.
MAX_TERM_LETTERS = 30 - MAX_EDITS

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_NORMALIZED_CHAR_CODES = np.array(
    [ord(_LEETSPEAK_MAP.get(chr(code), chr(code))) for code in range(128)]
)
_PAIR_BATCH_SIZE = 2**19


def get_max_edit_distance(term: str) -> int:
    """Return the allowed edit distance: 0 for up to three letters, 1 for up to seven, else 2."""
    return min(len(term) // 4, MAX_EDITS)


class LexiconTrie:
    """A trie of terms, stored in breadth-first order so that each node's children are contiguous.

    Terms longer than ``MAX_TERM_LETTERS``, such as a clause in a script without spaces, do not fit
    in an automaton and only support exact matching.
    """

    def __init__(self, terms: Sequence[str]):
        if not all(terms):
            raise ValueError("a term must not be empty")
        long_terms = [term if len(term) > MAX_TERM_LETTERS else None for term in terms]
        self._long_terms = pa.array(long_terms, pa.string())
        terms_by_prefix: dict[str, list[str]] = {"": []}
        for term in (term for term in terms if len(term) <= MAX_TERM_LETTERS):
            for length in range(len(term) + 1):
                terms_by_prefix.setdefault(term[:length], []).append(term)
        prefixes = sorted(terms_by_prefix, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        term_ids = {term: term_id for term_id, term in reversed(list(enumerate(terms)))}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.int64)
        subtrees = [
            [(len(term), get_max_edit_distance(term)) for term in terms_by_prefix[p]]
            for p in prefixes
        ]

        self._alphabet = np.array(sorted(map(ord, set("".join(terms)))), np.int64)
        self._letters = np.searchsorted(
            self._alphabet, [ord(p[-1:] or "\0") for p in prefixes]
        )
        self._children = 1 + np.searchsorted(parents, np.arange(len(prefixes) + 1))
        self._terms = np.array([term_ids.get(prefix, -1) for prefix in prefixes])
        self._own_edits = np.array(
            [get_max_edit_distance(prefix) for prefix in prefixes]
        )
        # Pruning bounds per subtree: the maximum edit distance and a bitmask of matchable lengths.
        self._edits = np.array(
            [max((e for _, e in subtree), default=0) for subtree in subtrees]
        )
        self._lengths = np.array(
            [
                sum({1 << n for size, e in s for n in range(size - e, size + e + 1)})
                for s in subtrees
            ],
            np.uint32,
        )
        self._words_at_once = max(
            64, _PAIR_BATCH_SIZE // max(1, len(terms), len(self._alphabet))
        )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of each word's closest term within the edit limit.

        Ties go to the earlier term, and unmatched words get -1 for both. In words that contain a
        letter, leetspeak characters such as ``0`` and ``$`` are normalized without costing an edit.
        """
        term_ids = np.full(len(words), -1)
        distances = np.full(len(words), -1)
        lengths = np.minimum(pc.utf8_length(words).to_numpy(), 31)
        candidates = np.flatnonzero((self._lengths[0] >> lengths) & 1)
        for start in range(0, len(candidates), self._words_at_once):
            batch = candidates[start : start + self._words_at_once]
            masks = self._letter_masks(words.take(batch), lengths[batch])
            matches = self._intersect(masks, lengths[batch])
            matches = matches[:, np.lexsort(matches[::-1])]
            matched, closest = np.unique(matches[0], return_index=True)
            distances[batch[matched]], term_ids[batch[matched]] = matches[1:, closest]
        exact_ids = (
            pc.index_in(words, self._long_terms.cast(words.type))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(exact_ids < 0, term_ids, exact_ids), np.where(
            exact_ids < 0, distances, 0
        )

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return, per word and alphabet letter, a bitmask of the states entered on that letter."""
        utf32_bytes = Texts.of(words).data.tobytes().decode().encode("utf-32-le")
        codes = np.frombuffer(utf32_bytes, "<u4").astype(np.int64)
        word_ids, positions = expand_run_lengths(lengths)
        has_letter = np.bincount(word_ids, codes >= ord("a"), len(words)) > 0
        should_normalize = (codes < 128) & has_letter[word_ids]
        codes[should_normalize] = _NORMALIZED_CHAR_CODES[codes[should_normalize]]
        width = len(self._alphabet) + 1
        flat_indices = word_ids * width + find(self._alphabet, codes)
        masks = np.bincount(flat_indices, 2 << positions, len(words) * width)
        return masks.astype(np.uint32).reshape(len(words), width)

    def _intersect(self, masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return all matches as an array with three rows: word index, edit distance, term index.

        All automata traverse the trie in lockstep, and each prunes a branch once it has no active
        states. Bit ``i`` of ``states[e]`` is set if the current trie path is within ``e`` edits of
        the word's first ``i`` letters (Wu and Manber, 1992).
        """
        word_ids = np.arange(len(masks))
        nodes = np.zeros(len(masks), np.int64)
        accept_masks = (1 << lengths).astype(np.uint32)
        states = [
            np.full(len(masks), (2 << e) - 1, np.uint32) for e in range(MAX_EDITS + 1)
        ]
        results = [np.empty((3, 0), np.int64)]
        while len(word_ids):
            pair_ids, child_offsets = expand_run_lengths(
                self._children[nodes + 1] - self._children[nodes]
            )
            nodes = self._children[nodes][pair_ids] + child_offsets
            candidates = np.flatnonzero(
                self._lengths[nodes] & accept_masks[word_ids][pair_ids]
            )
            pair_ids, nodes = pair_ids[candidates], nodes[candidates]
            word_ids = word_ids[pair_ids]
            prev_states = [state[pair_ids] for state in states]
            letter_mask, accept_mask = (
                masks[word_ids, self._letters[nodes]],
                accept_masks[word_ids],
            )
            states = [(prev_states[0] << 1) & letter_mask]
            for prev_lower, prev_state in zip(prev_states, prev_states[1:]):
                edit_mask = prev_lower | ((prev_lower | states[-1]) << 1)
                states.append(
                    (((prev_state << 1) & letter_mask) | edit_mask)
                    & (2 * accept_mask - 1)
                )
            terminals = np.flatnonzero(self._terms[nodes] >= 0)
            distances = sum(
                (state[terminals] & accept_mask[terminals]) == 0 for state in states
            )
            matches = np.stack(
                [word_ids[terminals], distances, self._terms[nodes[terminals]]]
            )
            results.append(matches[:, distances <= self._own_edits[nodes[terminals]]])
            active = np.flatnonzero(np.choose(self._edits[nodes], states))
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )
        return np.concatenate(results, axis=1)
