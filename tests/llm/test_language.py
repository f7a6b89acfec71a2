"""Tests for language identification on held-out texts."""

from collections import Counter
from math import exp, sqrt
from random import Random

import pyarrow as pa
import pytest

from panelkeeper.llm import language
from panelkeeper.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, prose
from tests.market import collect_sorted_rows


def make_language_samples(
    seed: int, samples_per_language: int, num_words: int
) -> list[tuple]:
    rng = Random(seed)
    return [
        (i, prose(rng, lang, num_words), lang)
        for i, lang in enumerate([*SYLLABLES] * samples_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (900, "123", "yy"), (901, "no language", None)]
    return fit_language_model(
        documents(spark, make_language_samples(1, 60, 40) + invalid_rows),
        examples_per_side=40,
    )


def test_trains_pairwise_classifiers_only_within_language_families(model):
    germanic, romance = ("de", "en"), ("es", "fr")
    assert model.families == [germanic, romance]
    pairwise_classifiers = {(("de",), ("en",)), (("es",), ("fr",))}
    assert model.weights.keys() == {
        (germanic, romance),
        (romance, germanic),
        *pairwise_classifiers,
    }


@pytest.mark.parametrize(("words", "accuracy"), [(4, 0.95), (60, 1.0)])
def test_held_out_accuracy(spark, model, words, accuracy):
    rows = make_language_samples(2, 50, words)
    mislabelled_df = documents(
        spark, [(doc_id, text.upper(), "wrong") for doc_id, text, _ in rows]
    )
    predictions = collect_sorted_rows(identify_languages(mislabelled_df, model))
    assert sum(
        row[2] == lang for row, (_, lang, _) in zip(rows, predictions)
    ) >= accuracy * len(rows)
    assert all(0 <= score <= 1 for *_, score in predictions)


def brute_force_predict_language(
    model: language.LanguageModel, text: str | None
) -> tuple[str, float]:
    """Predict one text's language and score in pure Python. Assumes two languages per family."""
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    text_bytes = f" {''.join(char.lower()[0] for char in text)} ".encode()
    ngrams = (
        text_bytes[i : i + size]
        for size in (2, 4)
        for i in range(len(text_bytes) - size + 1)
    )
    counts = Counter(
        (int.from_bytes(ngram) * 0x9E3779B1 % 2**32) >> 16 for ngram in ngrams
    )

    def compute_margin(classifier: language.ClassifierSpec) -> float:
        weights = model.weights[classifier]
        total = counts.total()
        return sum(
            float(weights[bucket]) * sqrt(count / total)
            for bucket, count in counts.items()
        )

    family_a, family_b = model.families
    family_margin = (
        compute_margin((family_a, family_b)) - compute_margin((family_b, family_a))
    ) / 2
    lang_a, lang_b = family_a if family_margin >= 0 else family_b
    pairwise_margin = compute_margin(((lang_a,), (lang_b,)))
    score = (
        1 / (1 + exp(-4 * abs(family_margin))) / (1 + exp(-4 * abs(pairwise_margin)))
    )
    return lang_a if pairwise_margin >= 0 else lang_b, score


def test_predictions_match_brute_force(spark, model):
    sample_texts = [
        text
        for num_words in (1, 3, 30)
        for _, text, _ in make_language_samples(5, 10, num_words)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        *map(" ".join, zip(sample_texts, sample_texts[1:])),
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, enumerate(texts)), model)
    )
    expected_languages, expected_scores = zip(
        *(brute_force_predict_language(model, text) for text in texts)
    )
    assert tuple(lang for _, lang, _ in predictions) == expected_languages
    assert [score for *_, score in predictions] == pytest.approx(expected_scores)


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rng = Random(3)
    long_text = f"{prose(rng, 'en', 2000)} {prose(rng, 'es', 100_000)}"
    german = prose(rng, "de")
    rows = [
        (None, german),
        (1, None),
        (2, ""),
        (3, "12 🙂!"),
        (4, long_text),
        (5, german),
        (5, german),
    ]
    predictions = collect_sorted_rows(identify_languages(documents(spark, rows), model))
    assert [lang for _, lang, _ in predictions] == [
        "de",
        "und",
        "und",
        "und",
        "es",
        "de",
        "de",
    ]
    assert [score for *_, score in predictions[1:4]] == [0, 0, 0] and predictions[
        5
    ] == predictions[6]


def test_features_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(
        ["", *(text for _, text, _ in make_language_samples(4, 2, 30)), "é"]
    )
    expected = language.Features.of(texts)
    monkeypatch.setattr(language, "_STEP_BYTES", 7)
    chunked = language.Features.of(texts)
    assert (chunked.columns == expected.columns).all() and (
        chunked.values == expected.values
    ).all()


def test_unknown_script_has_low_confidence(spark, model):
    ((_, lang, score),) = identify_languages(
        documents(spark, [(1, "日本語")]), model
    ).collect()
    assert lang in SYLLABLES and score < 0.5


def test_breaks_ties_by_language_code(spark):
    model = fit_language_model(documents(spark, [(1, "aaaa", "nl"), (2, "bbbb", "de")]))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "z")]), model)
    ) == [(1, "de", 0.5)]


def test_model_is_independent_of_partitioning_and_duplicates(spark, model):
    rows = make_language_samples(1, 60, 40)
    repartitioned_df = documents(spark, rows + rows[:1] * 200).repartition(5)
    refitted_model = fit_language_model(repartitioned_df, examples_per_side=40)
    assert all(
        (refitted_model.weights[classifier] == weights).all()
        for classifier, weights in model.weights.items()
    )


def test_handles_single_language_and_empty_input(spark):
    docs_df = documents(spark, [(1, "word", "tlh")])
    empty_df = documents(spark, [])
    assert collect_sorted_rows(
        identify_languages(docs_df, fit_language_model(docs_df))
    ) == [(1, "tlh", 1.0)]
    assert collect_sorted_rows(
        identify_languages(docs_df, fit_language_model(empty_df))
    ) == [(1, "und", 0.0)]
    assert identify_languages(empty_df, fit_language_model(docs_df)).isEmpty()
