"""Test that splitting and batching texts does not change the tokenizer's output."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelkeeper.llm.tokens import Encoder, count_tokens, load_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.market import collect_sorted_rows

WHITESPACE_CHARS = "   \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000"
FRAGMENTS = [*WHITESPACE_CHARS, *"'<é1.日", "'s", "ab", "<|endoftext|>"]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[7, 4096])
def encoder(request, tokenizer_dir) -> Encoder:
    return Encoder(load_tokenizer(), batch_bytes=request.param)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.none() | EDGE_CASE_TEXT, max_size=6))
def test_token_ids_match_unsplit_encoding(encoder, encode, texts):
    column = pa.array(["before", *texts], pa.string())[1:]
    token_ids, offsets = encoder.ids(column)
    expected = list(map(encode, texts))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.lengths(column).tolist() == list(map(len, expected))


def test_counts_tokens_for_edge_case_long_and_duplicate_rows(spark, encode):
    texts = [*EDGE_CASE_TEXTS, prose(Random(1), "de", 30_000), "ab" * 3000]
    rows = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    counts_df = count_tokens(documents(spark, rows), batch_bytes=1000)
    assert counts_df.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert collect_sorted_rows(counts_df) == [
        (i, len((t or "").encode()), len(encode(t))) for i, t in rows
    ]


def test_tokenizer_without_safe_split_points_encodes_whole_texts(spark, tokenizer_dir):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [prose(Random(2))]
    expected = map(
        len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    )
    counts_df = count_tokens(documents(spark, enumerate(texts)), path, batch_bytes=16)
    assert collect_sorted_rows(counts_df, "doc_id n_tokens") == list(
        enumerate(expected)
    )


def test_handles_empty_input(spark, tokenizer_dir):
    assert count_tokens(documents(spark, [])).collect() == []
