"""Score text toxicity by fuzzy matching against a learned lexicon."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)

from panelkeeper.llm.arrays import split_batches
from panelkeeper.llm.duplicates import duplicate_classes
from panelkeeper.llm.levenshtein import MAX_EDITS, LexiconTrie
from panelkeeper.llm.tables import cast_to_long, null_to_empty, releases_tables, stored
from panelkeeper.llm.term_hits import PLAIN, TermHits, find_hits
from panelkeeper.sources.scratch import staged

_BATCH_BYTES = 4 * 2**20
_WORD_PATTERN = r"(?<![\pL\pM\pN])[\pL\pM]{2,}+(?![\pL\pM\pN])"
_STEM_LENGTHS = range(4, 8)
_MIN_TOXIC_EXAMPLES = 2
# A term's precision must be at least halfway from the base rate to 1, and it needs a minimum share
# of the evidence in examples containing it. The latter excludes words from heavily copied texts.
_MIN_LIFT, _MIN_CREDIT = 0.5, 0.02
# Most words are not toxic terms, so many low-support candidates occur in toxic texts by chance.
_WORDS_PER_TERM = 100
# Prior precision of a match at edit distance 0, 1 and 2, before any examples are observed.
_EDIT_DISTANCE_WEIGHTS = np.array([1.0, 0.95, 0.8])
_PASSAGE_WORDS = 50
_FEATURE_NAMES = ("bias", "abuse", "density", "worst_passage", "mentions")
# Coefficients used when there is no training data. Regularisation shrinks towards these values.
_PRIOR_COEFFICIENTS = np.array([-4.0, 1.0, 2.0, 1.0, 0.0])


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, their weights by edit distance, and logistic regression coefficients."""

    terms: list[str]
    weights: np.ndarray
    coefficients: np.ndarray


@releases_tables
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of up to ``max_examples`` labelled ids, sampled by id hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The lexicon contains ``known_terms`` plus all
    words that are predictive of toxic examples. Misspellings are down-weighted by how often they
    occur in non-toxic examples, so ordinary words that resemble a term do not count.

    Rows with a null id or label are ignored, and an id or text with both labels is treated as
    toxic. Verified near-duplicates with the same label are deduplicated, keeping the lowest id.
    With no toxic examples (e.g. empty input), the lexicon contains only the known terms.
    """
    label = F.max((col("toxic").cast("int") > 0).cast("long")).alias("toxic")
    doc_labels = (
        labels.select(cast_to_long("doc_id"), "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(label)
    )
    sampled = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = stored(
        docs.select(cast_to_long("doc_id"), null_to_empty("text")).join(
            sampled, "doc_id"
        )
    )
    classes = (
        duplicate_classes(texts)
        .distinct()
        .join(texts.select("doc_id", "toxic"), "doc_id")
    )
    canonical_ids = classes.groupBy("class_id", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    texts = texts.join(broadcast(canonical_ids.select("doc_id")), "doc_id", "left_semi")
    known_support = dict.fromkeys(sorted(term.lower() for term in known_terms), np.inf)
    with staged(docs.sparkSession, texts.groupBy("text").agg(label)) as examples:
        num_examples, num_toxic = examples.agg(
            F.count("*"), count_if(col("toxic") == 1)
        ).first()
        base_rate = (num_toxic + 0.1) / (num_examples + 1)
        term_support = _select_toxic_terms(examples, base_rate) | known_support
        terms = list(term_support)
        support = np.array(list(term_support.values()), float)
        lexicon = LexiconTrie(terms)
        clean_counts, toxic_counts = _count_matches(examples, lexicon, len(terms))
        # Featurize each example with leave-one-out weights to avoid target leakage.
        leave_one_out_weights = np.stack(
            [
                _compute_term_weights(
                    np.maximum(clean_counts - 1, 0), toxic_counts, base_rate, support
                ),
                _compute_term_weights(
                    clean_counts,
                    np.maximum(toxic_counts - 1, 0),
                    base_rate,
                    support - 1,
                ),
            ]
        )
        coefficients = _fit_logistic_regression(
            *_featurize_examples(examples, lexicon, leave_one_out_weights)
        )
    return ToxicityModel(
        terms,
        _compute_term_weights(clean_counts, toxic_counts, base_rate, support),
        coefficients,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), and ``abuse`` and ``mentions`` weights.

    Scoring uses only the full ``text`` and needs no shuffle. Null or empty texts get the same
    score as any text with no matches. Null ids are passed through, duplicate rows are scored
    separately, empty input produces no rows, and other columns are ignored.
    """
    lexicon = LexiconTrie(model.terms)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            hits = find_hits(batch["text"], lexicon)
            abuse, mentions, features = _extract_features(
                hits, model.weights[hits.terms, hits.edits]
            )
            columns = [
                batch["doc_id"],
                _predict_probability(features, model.coefficients),
                abuse,
                mentions,
            ]
            yield pa.record_batch(columns, ["doc_id", "score", "abuse", "mentions"])

    texts = docs.select(cast_to_long("doc_id"), null_to_empty("text"))
    return texts.mapInArrow(
        score_batches, "doc_id long, score double, abuse double, mentions double"
    )


def _select_toxic_terms(examples: DataFrame, base_rate: float) -> dict[str, float]:
    """Select terms and map each to its support: the count of toxic examples with it or its stem.

    A word is predictive if it or one of its stems is, which pools the inflected forms of a term.
    Each toxic example splits one vote among its predictive words. A term must average at least
    ``_MIN_CREDIT`` of a vote, which caps the number of terms at 50 per example.
    """

    def expand_with_stems(word: Column) -> Column:
        stems = (concat(left(word, lit(n)), lit("-")) for n in _STEM_LENGTHS)
        num_stems = greatest(length(word) - _STEM_LENGTHS[0], lit(0))
        return F.slice(array(word, *stems), 1, 1 + num_stems)

    extracted_words = regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    words = examples.select(
        xxhash64("text").alias("example"),
        "toxic",
        array_distinct(extracted_words).alias("words"),
    )
    lift = ((col("support") + base_rate) / (col("examples") + 1) - base_rate) / (
        1 - base_rate
    )
    # Stems are more likely than words to match by chance, so they need one extra example.
    min_support = _MIN_TOXIC_EXAMPLES + col("cue").endswith("-").cast("int")
    cue = explode(array_distinct(flatten(transform("words", expand_with_stems)))).alias(
        "cue"
    )
    predictive_cues = (
        words.select("toxic", cue)
        .groupBy("cue")
        .agg(F.count("*").alias("examples"), F.sum("toxic").alias("support"))
        .filter((col("support") >= min_support) & (lift >= _MIN_LIFT))
    )
    vote = col("support") / F.sum("support").over(Window.partitionBy("example"))
    selected_terms = (
        words.filter(col("toxic") == 1)
        .select("example", explode("words").alias("word"))
        .withColumn("cue", explode(expand_with_stems(col("word"))))
        .join(predictive_cues, "cue")
        .groupBy("example", "word")
        .agg(F.max("support").alias("support"))
        .withColumn("vote", vote.cast("decimal(10, 9)"))
        .groupBy("word", "support")
        .agg(F.sum("vote").alias("votes"), avg("vote").alias("credit"))
        .filter(col("credit") >= _MIN_CREDIT)
        .orderBy(desc("votes"), "word")
    )
    return {row.word: row.support for row in selected_terms.collect()}


def _count_matches(
    examples: DataFrame, lexicon: LexiconTrie, num_terms: int
) -> np.ndarray:
    """Count the examples with a match, indexed by label, term and edit distance."""
    shape = (2, num_terms, MAX_EDITS + 1)

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            hits = find_hits(batch["text"], lexicon)
            text_indices, *match_columns = np.unique(
                np.stack([hits.texts, hits.terms, hits.edits]), axis=1
            )
            yield pa.record_batch(
                [batch["toxic"].take(text_indices), *match_columns],
                ["toxic", "term", "edits"],
            )

    matches = examples.mapInArrow(find_matches, "toxic long, term long, edits long")
    counts = np.zeros(shape)
    for toxic, term, edits, count in (
        matches.groupBy(*matches.columns).count().collect()
    ):
        counts[toxic, term, edits] = count
    return counts


def _compute_term_weights(
    clean_counts: np.ndarray,
    toxic_counts: np.ndarray,
    base_rate: float,
    support: np.ndarray,
) -> np.ndarray:
    """Compute a weight from 0 to 1 per term and edit distance, based on match precision."""
    precision = (toxic_counts + _EDIT_DISTANCE_WEIGHTS) / (
        toxic_counts + clean_counts + 1
    )
    spelling_weights = np.clip((precision - base_rate) / (1 - base_rate), 0, 1) ** 2
    false_positive_odds = _WORDS_PER_TERM * base_rate**support
    confidence = np.where(
        support >= _MIN_TOXIC_EXAMPLES, 1 / (1 + false_positive_odds), 0
    )
    return spelling_weights * confidence[:, None]


def _featurize_examples(
    examples: DataFrame, lexicon: LexiconTrie, weights_by_label: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix and labels of all examples in a deterministic order."""
    names = [*_FEATURE_NAMES, "toxic"]

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            hits = find_hits(batch["text"], lexicon)
            toxic = batch["toxic"].to_numpy()
            weights = weights_by_label[toxic[hits.texts], hits.terms, hits.edits]
            yield pa.record_batch(
                [*_extract_features(hits, weights)[-1].T, toxic.astype(float)], names
            )

    table = examples.mapInArrow(
        featurize_batches, ", ".join(f"{name} double" for name in names)
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in names])
    *features, toxic = (column.to_numpy() for column in table.columns)
    return np.stack(features, axis=1), toxic


def _extract_features(
    hits: TermHits, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's abuse weight, non-abusive mention weight and feature vector."""
    num_texts = len(hits.words)
    abuse_weights = weights * hits.contexts
    abuse = np.bincount(hits.texts, abuse_weights, num_texts).astype(float)
    mentions = np.bincount(
        hits.texts, weights * (hits.contexts < PLAIN), num_texts
    ).astype(float)
    positions = hits.places + hits.texts * _PASSAGE_WORDS
    worst_passage = np.zeros(num_texts)
    prefix_sums = np.append(0, np.cumsum(np.round(abuse_weights * 2**20))) / 2**20
    passage_sums = (
        prefix_sums[np.searchsorted(positions, positions + _PASSAGE_WORDS)]
        - prefix_sums[:-1]
    )
    np.maximum.at(worst_passage, hits.texts, passage_sums)
    density = np.sqrt(100 * abuse / (hits.words + _PASSAGE_WORDS))
    features = (
        np.ones(num_texts),
        np.log1p(abuse),
        density,
        np.log1p(worst_passage),
        np.log1p(mentions),
    )
    return abuse, mentions, np.stack(features, axis=1)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using damped Newton steps and a unit-variance Gaussian prior."""
    coefficients = _PRIOR_COEFFICIENTS.copy()
    for _ in range(100):
        predicted = _predict_probability(features, coefficients)
        gradient = (
            features.T @ (predicted - labels) + coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (features.T * (predicted * (1 - predicted))) @ features + np.eye(
            len(_PRIOR_COEFFICIENTS)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def _predict_probability(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((features * coefficients).sum(axis=1) / 2)) / 2
