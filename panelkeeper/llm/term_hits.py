"""Find lexicon terms in texts and score each match by context to distinguish abuse from quotation."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelkeeper.llm.arrays import Texts, to_string_array
from panelkeeper.llm.levenshtein import LexiconTrie

# Multipliers applied to a term's abuse weight, depending on its context.
QUOTED = 0.05
REPORTED = 0.25
PLAIN = 1.0
ADDRESSED = 1.5

_CONTEXT_BYTES = 120
_CUE_WINDOW_WORDS = 4
# Cue words for reported speech and second-person address, in English, French, German and
# Spanish.
_REPORTED_SPEECH_CUES = frozenset(
    "called calling insult labelled quote quoted said says slur term word wrote"
    " appelé dit insulte mot terme traité"
    " begriff beleidigung genannt nannte sagte wort"
    " dijo insulto llamado llamó palabra término".split()
)
_SECOND_PERSON_CUES = frozenset(
    "you your yourself tu toi vous du dich dein deine tú eres usted ustedes".split()
)
_OPEN_QUOTE_PATTERN = re.compile(
    r"""(?:(?<![^\s(\[:])["'‘‚„»“](?!\s)|«)(?:[^"”“«»'’‘]|(?<=\w)['’](?=\w))*$"""
)
_CLOSING_QUOTE_PATTERN = re.compile(r"""(?:(?<!\s)["'’‘”“«]|»)(?!\w)""")
_SENTENCE_END_PATTERN = re.compile(r"[.?!]\s")
_WORD_PATTERN = re.compile(r"\w+")
# Characters that may obfuscate a letter inside a word but count as punctuation at either end.
_MASK_CHARS = "!$*@"
_IS_WORD_BYTE = np.array(
    [c > "\x7f" or c.isalnum() or c in _MASK_CHARS for c in map(chr, range(256))]
)


@dataclass(frozen=True)
class TermHits:
    """Lexicon matches for a batch, in order. ``words`` holds the total word count of each text."""

    texts: np.ndarray
    places: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    contexts: np.ndarray
    words: np.ndarray


def find_hits(column: pa.Array, lexicon: LexiconTrie) -> TermHits:
    """Match all words against the lexicon case-insensitively, looking up each distinct word once."""
    texts = Texts.of(pc.utf8_lower(column))
    words = texts.words(_get_word_byte_mask(texts.data))
    boundaries = np.append(
        np.stack([words.starts, words.ends], axis=1), len(texts.data)
    )
    encoded = (
        to_string_array(texts.data, boundaries)
        .take(2 * np.arange(len(words.starts)))
        .dictionary_encode()
    )
    terms, edits = lexicon.match(pc.utf8_trim(encoded.dictionary, _MASK_CHARS))
    codes = encoded.indices.to_numpy()
    hit_indices = np.flatnonzero((terms >= 0)[codes])
    starts = words.starts[hit_indices]
    ends = words.ends[hit_indices]
    text_indices = texts.owners(starts)
    context_starts = np.maximum(starts - _CONTEXT_BYTES, texts.offsets[text_indices])
    context_ends = np.minimum(ends + _CONTEXT_BYTES, texts.offsets[text_indices + 1])

    def decode_spans(span_starts: np.ndarray, span_ends: np.ndarray) -> Iterator[str]:
        return (
            str(texts.data[start:end], "utf-8", "ignore")
            for start, end in zip(span_starts, span_ends)
        )

    scores = np.fromiter(
        map(
            context_score,
            decode_spans(context_starts, starts),
            decode_spans(ends, context_ends),
        ),
        float,
    )
    hit_codes = codes[hit_indices]
    return TermHits(
        text_indices,
        hit_indices,
        terms[hit_codes],
        edits[hit_codes],
        scores,
        np.diff(words.offsets),
    )


def context_score(before: str, after: str) -> float:
    """Return a term's abuse weight multiplier, given the lowercased text before and after it."""
    before = before.rpartition("\n")[2]
    after = after.partition("\n")[0]
    is_in_quotes = _CLOSING_QUOTE_PATTERN.search(after) and _OPEN_QUOTE_PATTERN.search(
        before
    )
    if is_in_quotes or before.lstrip().startswith(">"):
        return QUOTED
    words_before = _WORD_PATTERN.findall(_SENTENCE_END_PATTERN.split(before)[-1])[
        -_CUE_WINDOW_WORDS:
    ]
    words_after = _WORD_PATTERN.findall(
        _SENTENCE_END_PATTERN.split(after, maxsplit=1)[0]
    )[:_CUE_WINDOW_WORDS]
    if not _SECOND_PERSON_CUES.isdisjoint(words_before + words_after):
        return ADDRESSED
    return PLAIN if _REPORTED_SPEECH_CUES.isdisjoint(words_before) else REPORTED


def _get_word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, excluding ASCII separators, U+0080 to U+00BF and U+2000 to U+2FFF."""
    is_word_byte = _IS_WORD_BYTE.take(data)
    for lead_byte, num_bytes in (0xC2, 2), (0xE2, 3):
        is_word_byte[
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)
        ] = False
    return is_word_byte
