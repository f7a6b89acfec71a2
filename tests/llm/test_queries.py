"""Test full-table queries on the sample corpus against its labels or reference implementations."""

import re
import zlib

import numpy as np
import pandas as pd
import pytest

from panelkeeper.llm import queries
from tests.llm.corpus import run_corpus_sql
from tests.sql_check import assert_same_rows


@pytest.fixture(scope="module")
def run(spark, sample_dir):
    """Return a function that runs a query and joins the result to the documents and any labels."""
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labelled_docs_pdf = docs_pdf.merge(labels_pdf, how="left")
    return (
        lambda query: query(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .merge(labelled_docs_pdf, how="outer")
    )


def test_nearest_vectors_match_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries.NEAREST_VECTORS_SQL)
    assert_same_rows(queries.nearest_vectors(spark, sample_dir).toArrow(), expected)


def test_packed_piece_checksums_match_token_ids(run, encode):
    pieces = run(queries.packed_pieces)
    for text, text_pieces in pieces.groupby("text"):
        token_ids = np.array([*encode(text), 1], "<u4")
        assert text_pieces.length.sum() == len(token_ids) * text_pieces.doc_id.nunique()
        for piece in text_pieces.itertuples():
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[piece.start : piece.start + piece.length]
            )
    assert pieces.length.sum() > 0.99 * 2048 * pieces.sequence_id.nunique()


def test_over_limit_flag_uses_strict_inequality(run, tokenizer_dir):
    counts = run(queries.token_counts)
    assert (counts.over_limit == (counts.n_tokens > 512)).all()
    assert (counts.n_bytes == counts.text.str.encode("utf-8").str.len()).all()


def test_language_accuracy_on_held_out_set(run):
    result = run(queries.document_languages)
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.99


def test_quality_filter_matches_labels(run):
    keep_rates = run(queries.document_quality).groupby("quality").keep.mean()
    assert keep_rates[0] <= 0.05 and keep_rates[1] >= 0.99


def test_toxicity_accuracy_on_held_out_set(run):
    result = run(queries.document_toxicity).dropna(subset="toxic").query("held_out")
    assert (result.predicted == (result.score >= 0.3)).all()
    assert (result.predicted == result.toxic).mean() >= 0.93


def test_sampled_source_sizes_are_close_to_targets(run):
    result = run(queries.source_mix)
    assert result["size"].tolist() == [
        len(re.findall(r"[^ \t-\r]+", text)) for text in result.text
    ]
    assert (result.taken <= 2 * result["size"]).all()
    fraction = result.target / result.source_size % 1
    result["variance"] = fraction * (1 - fraction) * result["size"] ** 2
    source_stats = result.groupby("source").agg(
        {"taken": "sum", "target": "max", "variance": "sum"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * result["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs()
        <= 3 * source_stats.variance**0.5
    ).all()


def test_page_text_is_headline_followed_by_source_document(spark, sample_dir):
    def normalize_lines(text: str) -> tuple[str, ...]:
        return tuple(
            " ".join(line.split()) for line in text.split("\n") if line.strip()
        )

    normalized_docs = set(
        map(normalize_lines, pd.read_parquet(f"{sample_dir}/documents.parquet").text)
    )
    pages = queries.page_texts(spark, sample_dir).collect()
    assert len(pages) == len(pd.read_parquet(f"{sample_dir}/pages.parquet"))
    assert all(
        tuple(p.text.split("\n")[1:]) in normalized_docs and p.n_chars == len(p.text)
        for p in pages
    )
