"""Token counts and token ids of whole texts, encoded in batches of even size."""

import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer, pre_tokenizers

from panelkeeper.llm.arrays import Texts, lengths_to_offsets, to_string_array
from panelkeeper.llm.tables import null_to_empty

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The first UTF-8 bytes of all white space beyond ASCII.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# The tokenizer needs about a hundred bytes per token, so it gets little at a time.
_BYTES_PER_STRING = 2048
_BYTES_PER_CALL = 128 * 1024


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """A ``tokenizers`` file, by default the one in ``$TOKENIZER_DIR``, set to cut and pad nothing.

    Broadcast it, so that a worker loads it once: each instance leaves a cache behind.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class Encoder:
    """Gives what a tokenizer gives for each whole text, without added special tokens.

    Byte-level BPE never merges across the white space that precedes a word, so a text can be cut
    there. The pieces are taken ``batch_bytes`` at a time, whichever texts they come from, and
    each distinct piece of a batch is encoded once. Other tokenizers get their texts uncut.
    """

    def __init__(self, tokenizer: Tokenizer, batch_bytes: int):
        # A task has one core, and every further thread would keep a cache of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._batch_bytes = batch_bytes
        special = tokenizer.get_added_tokens_decoder()
        splitter = tokenizer.pre_tokenizer
        known = tokenizer.get_vocab()
        self._can_cut = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and tokenizer.normalizer is None
            and all(symbol in known for symbol in splitter.alphabet())
            and not any(t.lstrip or t.rstrip or t.single_word for t in special.values())
            and all(t.content.split() == [t.content] for t in special.values())
        )
        self._token_bytes = np.zeros(max(known.values()) + 1, np.int32)
        self._token_bytes[list(known.values())] = list(map(len, known))
        self._starts_word = np.arange(256) > 32
        self._starts_word[list(_UNICODE_SPACE_LEAD_BYTES)] = False
        for token_id, token in special.items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._starts_word[token.content.encode()[0]] = False

    def lengths(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        texts = Texts.of(column)
        counts = np.zeros(len(texts), np.int64)
        for batch_counts, _, _ in self._batches(texts):
            counts += batch_counts
        return counts

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in one array, and the offsets of the texts in it."""
        texts = Texts.of(column)
        counts = np.zeros(len(texts), np.int64)
        parts = [np.empty(0, np.uint32)]
        for batch_counts, encoded, pieces in self._batches(texts):
            counts += batch_counts
            parts.append(encoded.take(pieces).flatten().to_numpy())
        return np.concatenate(parts), lengths_to_offsets(counts)

    def _batches(
        self, texts: Texts
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Per batch: its tokens by text, the ids of its distinct pieces, and the pieces' order."""
        start, reach = 0, self._batch_bytes
        while start < len(texts.data):
            data = texts.data[start : start + reach]
            borders = texts.offsets - start
            is_cut = self._safe_cuts(data)
            is_cut[borders[(borders >= 0) & (borders <= len(data))]] = is_cut[0] = True
            cuts = np.flatnonzero(is_cut)
            if len(cuts) == 1:
                reach *= 2
                continue
            pieces = to_string_array(data, cuts).dictionary_encode()
            encoded = self._encode_pieces(pieces.dictionary)
            order = pieces.indices.to_numpy()
            tokens_before = lengths_to_offsets(
                np.diff(encoded.offsets.to_numpy())[order]
            )
            counts = np.diff(
                tokens_before.take(np.searchsorted(cuts, borders), mode="clip")
            )
            yield counts, encoded, order
            start, reach = start + cuts[-1], self._batch_bytes

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Marks the positions before which ``data`` can be cut without changing its tokens."""
        is_cut = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
            is_cut[spaces] = self._starts_word[data[1:][spaces]]
        return is_cut

    def _encode_pieces(self, column: pa.Array) -> pa.LargeListArray:
        pieces = Texts.of(column)
        if not self._can_cut:
            return pa.LargeListArray.from_arrays(*self._encode(pieces))
        # A piece that starts at a safe cut may follow any other, so many share one string.
        starts = pieces.offsets[:-1]
        follows = self._safe_cuts(pieces.data)[starts] & (np.diff(pieces.offsets) > 1)
        follows &= np.diff(starts // _BYTES_PER_STRING, prepend=-1) == 0
        _, ids = self._encode(
            Texts(pieces.data, np.append(starts[~follows], len(pieces.data)))
        )
        firsts = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), pieces.offsets
        )
        return pa.LargeListArray.from_arrays(firsts, ids)

    def _encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        column = to_string_array(texts.data, texts.offsets)
        calls = np.flatnonzero(
            np.diff(texts.offsets[:-1] // _BYTES_PER_CALL, prepend=-1)
        )
        lengths, parts = [], []
        for first, last in pairwise([*calls, len(texts)]):
            inputs = column[first:last].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
            lengths += map(len, encodings)
            parts.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), np.uint32)
            )
        return lengths_to_offsets(np.array(lengths)), np.concatenate(parts)


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, batch_bytes: int = 8 * 2**20
) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each row's whole ``text``, without a shuffle.

    Only the lengths leave the Arrow function. A null or empty text has no bytes and no tokens,
    and a very long one is spread over several batches. A null id is passed on, repeated rows
    are each counted, an empty table gives no rows, and other columns are ignored.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))

    @arrow_udf("long")
    def token_count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer.value, batch_bytes)
        for column in columns:
            yield pa.array(encoder.lengths(column))

    return docs.select("doc_id", null_to_empty("text")).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_count("text").alias("n_tokens"),
    )
