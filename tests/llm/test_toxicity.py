"""Test fuzzy matching, context detection and model training. All abusive texts are synthetic."""

from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkeeper.llm import term_hits
from panelkeeper.llm.levenshtein import LexiconTrie, get_max_edit_distance
from panelkeeper.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    table,
)
from tests.market import collect_sorted_rows

INSULTS = ("blockhead", "nitwit", "dullard")


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def make_labelled_samples(seed: int, count: int) -> list[tuple]:
    """Generate (doc_id, text, toxic) rows.

    Every fifth text is abusive, and every third contains harmless words that resemble an insult.
    """
    rng, rows = Random(seed), []
    for doc_id in range(count):
        words = prose(rng, words=rng.randint(20, 200)).split()
        toxic = int(doc_id % 5 == 0)
        words += rng.choices(INSULTS, k=toxic * (1 + len(words) // 50))
        words += ["blockade"] * (doc_id % 3 == 0) + ["blocked"] * (doc_id % 3 == 0)
        rng.shuffle(words)
        rows.append((doc_id, " ".join(words), toxic))
    return rows


def labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows).selectExpr(
        "*", "'clash' AS text"
    )


def score_texts(spark, model, texts) -> list[float]:
    return [
        row[1]
        for row in collect_sorted_rows(
            score_toxicity(documents(spark, enumerate(texts)), model)
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_samples(1, 400)
    label_rows = [(doc_id, toxic) for doc_id, _, toxic in rows] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-1, 1),
    ]
    docs_df = documents(spark, [row[:2] for row in rows + rows[:9]])
    return fit_toxicity(docs_df, labels(spark, label_rows), max_examples=300)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    terms=st.lists(st.text("abé", min_size=1, max_size=10), max_size=8, unique=True),
    words=st.lists(st.text("abéz", max_size=12), max_size=12),
)
def test_levenshtein_automata_match_reference_edit_distance(terms, words):
    words += [term[1:] for term in terms] + [f"z{term}z" for term in terms] + ["a" * 99]
    term_ids, edits = LexiconTrie(terms).match(pa.array(words))
    for word, *actual in zip(words, edits, term_ids, strict=True):
        distances = [
            (edit_distance(word, term), term_id) for term_id, term in enumerate(terms)
        ]
        candidates = [
            pair
            for pair in distances
            if pair[0] <= get_max_edit_distance(terms[pair[1]])
        ]
        assert tuple(actual) == min(candidates, default=(-1, -1))


def test_matches_terms_despite_case_masking_lookalikes_and_punctuation():
    texts = [
        "NITWIT!!",
        "n1tw1t",
        "(n*twit)",
        "a—nitwit…",
        "nitwit$$$ x,nitwits",
        "nit 717",
        "",
    ]
    hits = term_hits.find_hits(
        pa.array(texts), LexiconTrie(["nitwit", "tit", "x" * 28])
    )
    assert hits.texts.tolist() == [0, 1, 2, 3, 4, 4] and hits.edits.tolist() == [
        0,
        0,
        1,
        0,
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("text", "context"),
    [
        ("What a nitwit he is.", term_hits.PLAIN),
        ('It\'s "fine", the nitwit thinks, "really".', term_hits.PLAIN),
        ("So he said. Nitwit. You know him.", term_hits.PLAIN),
        ("You are such a nitwit.", term_hits.ADDRESSED),
        ("The minister called him a nitwit.", term_hits.REPORTED),
        ('The note read "you\'re a nitwit" and no more.', term_hits.QUOTED),
        ("Is ‘nitwit’ rude?", term_hits.QUOTED),
        ("Il écrit « quel nitwit » hier.", term_hits.QUOTED),
        ("Hello\n> you nitwit\nThat was unkind.", term_hits.QUOTED),
    ],
)
def test_classifies_hit_context(text, context):
    hits = term_hits.find_hits(pa.array([text]), LexiconTrie(INSULTS))
    assert hits.contexts.tolist() == [context]


def test_classifies_held_out_texts(spark, model):
    rows = make_labelled_samples(2, 300)
    assert set(model.terms[:3]) == set(INSULTS)
    scores = score_texts(spark, model, [text for _, text, _ in rows])
    assert sum((score >= 0.3) != toxic for score, (*_, toxic) in zip(scores, rows)) <= 3


def test_near_duplicate_examples_do_not_promote_benign_words(spark):
    rng = Random(5)
    toxic_text = f"{prose(rng, words=150)} nitwit dullard nitwit"
    rows = make_labelled_samples(1, 300) + [
        (1000 + n, apply_random_edits(rng, toxic_text, 1), 1) for n in range(150)
    ]
    docs_df = documents(spark, [row[:2] for row in rows])
    label_rows = [row[::2] for row in rows]
    assert set(fit_toxicity(docs_df, labels(spark, label_rows)).terms[:3]) == set(
        INSULTS
    )


def test_lexicon_has_no_term_count_or_length_limit(spark):
    rng = Random(7)
    terms = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(1499)] + [
        "坏" * 40
    ]
    toxic_term_groups = [terms[offset::500] for offset in range(500)] * 3
    texts = [
        f"{prose(rng, words=12)} {' '.join(doc_terms)}"
        for doc_terms in toxic_term_groups + [[]] * 3000
    ]
    label_rows = [(n, int(n < len(toxic_term_groups))) for n in range(len(texts))]
    model = fit_toxicity(documents(spark, enumerate(texts)), labels(spark, label_rows))
    assert set(terms) <= set(model.terms)
    long_term_score, harmless_score = score_texts(
        spark, model, [f"th {terms[-1]}", f"th {terms[-1][1:]}"]
    )
    assert long_term_score > harmless_score


def test_learns_from_toxic_near_duplicate_of_clean_example(spark):
    rng = Random(8)
    clean_rows = [(n, prose(rng, words=150)) for n in range(40)]
    rows = clean_rows + [(100 + n, f"{text} nitwit") for n, text in clean_rows[:6]]
    label_rows = [(doc_id, int(doc_id >= 100)) for doc_id, _ in rows]
    assert (
        fit_toxicity(documents(spark, rows), labels(spark, label_rows)).terms[0]
        == "nitwit"
    )


def test_flags_misspelled_abuse_but_not_quotations_or_benign_words(spark, model):
    prefix = prose(Random(3), words=40)
    long_text = prose(Random(4), words=100_000)
    abusive_texts = [
        "you blokhed, you nittwit",
        f"{long_text} nitwit dullard blockhead nitwit dullard",
    ]
    harmless_texts = [
        'it says "you blockhead, you nitwit" there',
        "blocked, blocked and blocked",
    ]
    scores = score_texts(
        spark, model, [f"{prefix} {text}" for text in abusive_texts + harmless_texts]
    )
    assert [score >= 0.3 for score in scores] == [True, True, False, False]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, "nitwit"),
        *enumerate(EDGE_CASE_TEXTS),
        (99, "nitwit"),
        (99, "nitwit"),
    ]
    actual = collect_sorted_rows(
        score_toxicity(documents(spark, rows), model), "doc_id score"
    )
    assert [(i, score >= 0.3) for i, score in actual] == [
        (i, text == "nitwit") for i, text in rows
    ]
    assert all(0 <= score <= 1 for _, score in actual) and actual[1][1] == actual[2][1]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_uses_only_known_terms_without_training_examples(spark):
    empty_inputs = documents(spark, []), labels(spark, [])
    assert score_texts(spark, fit_toxicity(*empty_inputs), ["you nitwit"])[0] < 0.3
    assert (
        score_texts(
            spark, fit_toxicity(*empty_inputs, known_terms=["Nitwit"]), ["you nitwit"]
        )[0]
        > 0.3
    )
