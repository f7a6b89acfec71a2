"""Test perplexities against a reference Kneser-Ney model, and the quality filter that uses them."""

import math
import string
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from panelkeeper.llm import kneser_ney, trigram_shards
from panelkeeper.llm.kneser_ney import fit_trigram_models, compute_perplexities
from panelkeeper.llm.quality import score_quality
from panelkeeper.llm.trigram_shards import Counts
from panelkeeper.llm.trigrams import SHAPE_COUNT, Stream
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table
from tests.market import collect_sorted_rows

# Each token is a (word, shape) pair.
START, END = ("", 0), ("", 1)


class ReferenceKneserNey:
    """Dictionary-based implementation of the recursive Kneser-Ney definition."""

    def __init__(self, texts):
        trigrams = Counter(ngram for text in texts for ngram in self.trigrams(text))
        bigrams = Counter(ngram[1:] for ngram in trigrams)
        unigrams = Counter(ngram[1:] for ngram in bigrams)
        self.followers = defaultdict(Counter)
        self.discounts = []
        for counts in unigrams, bigrams, trigrams:
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                n[k] and n[k + 1] and k - (k + 1) * y * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            self.discounts.append(
                [0, *discounts] if min(discounts) > 0 else [0, 0.5, 1, 1.5]
            )
        self.shapes = Counter(shape for ((_, shape),) in unigrams)
        n = Counter(unigrams.values())
        self.possible_words = len(unigrams) + n[1] * (n[1] - 1) // (2 * (n[2] + 1))

    def trigrams(self, text):
        stream = Stream.of(pa.array([text], pa.string()))
        shapes = stream.shapes()[stream.codes[2:-2]].tolist()
        tokens = [
            START,
            START,
            *zip((text or "").encode().split(), shapes, strict=True),
            END,
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram):
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram) - 1]
        shape_prob = (self.shapes[ngram[-1][1]] + 1) / (
            self.shapes.total() + SHAPE_COUNT
        )
        lower_order_prob = (
            self.probability(ngram[1:])
            if ngram[1:]
            else shape_prob / self.possible_words
        )
        if not counts:
            return lower_order_prob
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        discounted_count = counts[ngram[-1]] - discounts[min(counts[ngram[-1]], 3)]
        return (discounted_count + backoff_mass * lower_order_prob) / counts.total()

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.trigrams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


def ids(spark, values):
    return table(spark, "doc_id long", [(value,) for value in values])


def test_sharded_and_salted_joins_match_reference_perplexity(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_TRAINING_WORDS_PER_SHARD", 20)
    monkeypatch.setattr(kneser_ney, "_TOKENS_PER_TASK", 300)
    monkeypatch.setattr(kneser_ney, "_SUMS_BETWEEN_MERGES", 50)
    monkeypatch.setattr(trigram_shards, "_TRIGRAMS_BETWEEN_MERGES", 5)
    rng = Random(1)
    training_rows = [
        (lang, prose(rng, lang)) for lang in ("en", "fr") for _ in range(60)
    ]
    unseen_texts = [
        *EDGE_CASE_TEXTS,
        "th th th",
        "xq " * 900,
        *(prose(rng, "de") for _ in range(20)),
    ]
    eval_rows = training_rows[::6] + [("en", text) for text in unseen_texts]
    models = fit_trigram_models(
        table(spark, "model string, text string", training_rows)
    )
    reference_models = {
        name: ReferenceKneserNey(
            [text for model, text in training_rows if model == name]
        )
        for name in models.shards
    }

    rows = [
        (text_id, *row)
        for text_id, row in enumerate([*eval_rows, ("xx", "a"), (None, "a")])
    ]
    result_df = compute_perplexities(
        table(spark, "text_id long, model string, text string", rows), models
    )

    expected = {
        n: reference_models[model].perplexity(text)
        for n, (model, text) in enumerate(eval_rows)
    }
    assert dict(collect_sorted_rows(result_df, "text_id perplexity")) == pytest.approx(
        expected, rel=1e-5
    )
    english_model = reference_models["en"]
    token_weights = dict.fromkeys(english_model.followers[()], 1)
    token_weights |= {
        (None, s): english_model.possible_words - english_model.shapes[s]
        for s in range(SHAPE_COUNT)
    }
    for context in (START, START), english_model.trigrams(training_rows[0][1])[9][:2]:
        total = sum(
            n * english_model.probability((*context, token))
            for token, n in token_weights.items()
        )
        assert total == pytest.approx(1)


def test_shard_size_and_rows_per_text_stay_bounded_as_training_data_grows(
    spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "_TRAINING_WORDS_PER_SHARD", 3000)
    rng = Random(6)

    # Synthetic, skewed texts in which every third word is the same.
    def make_text() -> str:
        return " ".join(
            f"w{rng.randrange(900)}" if n % 3 else "the" for n in range(300)
        )

    eval_rows = [(text_id, "en", make_text()) for text_id in range(10)]
    for num_texts in 30, 300:
        training_texts = [make_text() for _ in range(num_texts)]
        rows = [("en", text) for text in training_texts]
        models = fit_trigram_models(table(spark, "model string, text string", rows))
        shard_rows = models.counts.filter(f"kind = {kneser_ney._COUNTS}").collect()
        shard_sizes = [
            Counts.unpacked(models.routing["en"], row.parts).counts.sum()
            for row in shard_rows
        ]
        assert (
            len(shard_sizes) == num_texts // 10
            and sum(shard_sizes) == 301 * num_texts
            and max(shard_sizes) < 2 * 3000
        )

        result_df = compute_perplexities(
            table(spark, "text_id long, model string, text string", eval_rows), models
        )
        assert spark.read.parquet(*result_df.inputFiles()).count() == len(eval_rows)
        expected = ReferenceKneserNey(training_texts).perplexity(eval_rows[0][2])
        assert collect_sorted_rows(result_df)[0] == (
            0,
            301,
            pytest.approx(expected, rel=1e-5),
        )


def test_models_rare_words_and_rejects_lowercase_gibberish(spark):
    rng = Random(4)

    # The phrases and the gibberish are synthetic.
    def make_words(count, letters=string.ascii_lowercase):
        return ["".join(rng.choices(letters, k=7)) for _ in range(count)]

    common_phrases, rare_phrases = (
        [" ".join(make_words(4)) for _ in range(300)] for _ in range(2)
    )
    rows = [
        (n, " ".join(rng.choices(common_phrases * 4 + rare_phrases, k=20)))
        for n in range(1000)
    ]
    rare_text = " ".join(rare_phrases[:20])
    rows += [(2000, rare_text), (2001, " ".join(reversed(rare_text.split())))]
    rows += [
        (2002, " ".join(make_words(80))),
        (2003, " ".join(make_words(80, "äöüßéñ"))),
    ]
    scores_df = score_quality(documents(spark, rows), ids(spark, range(900)))
    scores_by_id = {row.doc_id: row for row in scores_df.collect()}

    assert not scores_by_id[2002].keep and not scores_by_id[2003].keep
    assert all(scores_by_id[n].keep for n in range(1000))
    assert scores_by_id[2001].perplexity > 10 * scores_by_id[2000].perplexity


def test_filters_junk_by_per_language_threshold(spark, as_if_large):
    rng = Random(2)
    languages = ["en", "de", None] * 80
    rows = [(n, prose(rng, lang or "fr"), lang) for n, lang in enumerate(languages)]
    # Deliberately corrupted prose, plus short texts in the same length bucket.
    # The phone number in the first short text is fictitious.
    corruptions = [
        str.upper,
        "{} |".format,
        "{}###".format,
        lambda word: f"{word} " * 15,
    ]
    junk_texts = [" ".join(map(corrupt, prose(rng).split())) for corrupt in corruptions]
    rows += [(500, "Call 555-0100", "en"), (501, "th er", "en"), (502, "th", "en")]
    docs_df = documents(
        spark, rows + [(1000 + n, text, "en") for n, text in enumerate(junk_texts)]
    )
    scores = collect_sorted_rows(
        score_quality(docs_df, ids(spark, range(150)), quantile=0.9)
    )

    assert [doc_id for doc_id, *_, keep in scores if not keep] == [
        500,
        1000,
        1001,
        1002,
        1003,
    ]
    assert (
        len({threshold for doc_id, *_, threshold, _ in scores if 500 <= doc_id <= 502})
        == 1
    )
    for language in "en", "de", None:
        trusted_scores = sorted(row[2:4] for row in scores[:150] if row[1] == language)
        perplexity, threshold = trusted_scores[44]
        assert threshold == pytest.approx(2 * perplexity, rel=0.0011)

    as_if_large()
    assert (
        collect_sorted_rows(
            score_quality(docs_df.repartition(5), ids(spark, range(150)), 0.9)
        )
        == scores
    )


def test_filters_short_junk_by_length_bucket_quantile(spark):
    rng = Random(5)
    lengths = [80] * 300 + [1, 2, 5, 10] * 10
    rows = [(n, prose(rng, words=num_words)) for n, num_words in enumerate(lengths)]
    # Synthetic, deliberately corrupted prose.
    junk_rows = [(1000, "th | er |"), (1001, "TH!!"), (1002, "er### th###")]
    scores_df = score_quality(
        documents(spark, rows + junk_rows), ids(spark, range(320))
    )

    assert [
        n for n, keep in collect_sorted_rows(scores_df, "doc_id keep") if not keep
    ] == [1000, 1001, 1002]


def test_handles_edge_case_rows(spark):
    rng = Random(3)
    rows = [(n, prose(rng)) for n in range(40)]
    edge_cases = [
        (50, None),
        (51, " \n"),
        (52, prose(rng, words=150_000)),
        (53, "mot", "fr"),
    ]
    duplicates = [(None, rows[0][1]), (54, rows[0][1]), (54, rows[0][1])]
    scores_df = score_quality(
        documents(spark, rows + edge_cases + duplicates),
        ids(spark, [*range(40), 0, None]),
    )
    scores_by_id = defaultdict(list)
    for row in scores_df.collect():
        scores_by_id[row.doc_id].append((row.keep, row.perplexity, row.threshold))

    assert [scores_by_id[n][0][0] for n in (50, 51, 52)] == [False, False, True]
    assert scores_by_id[53] == [(True, None, None)]
    assert (
        scores_by_id[None] == scores_by_id[0]
        and scores_by_id[54] == scores_by_id[0] * 2
    )


def test_handles_empty_trusted_set_and_empty_input(spark):
    docs_df = documents(spark, [(1, "ANY!! THING!!")])
    assert collect_sorted_rows(score_quality(docs_df, ids(spark, []))) == [
        (1, "en", None, None, True)
    ]
    assert score_quality(documents(spark, []), ids(spark, [1])).isEmpty()
