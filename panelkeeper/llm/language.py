"""Two-stage language identification: one-vs-rest by family, then one-vs-one within the family."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from panelkeeper.llm.arrays import Texts, find_run_offsets, split_batches
from panelkeeper.llm.tables import cast_to_long, null_to_empty
from panelkeeper.operators.frames import create_literal_df

UNDETERMINED_LANGUAGE = "und"
# ISO 639-1 codes of closely related languages.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}
# Limits the model size, which is 256 kB per classifier.
MAX_CLASSIFIERS = 1000

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_NGRAM_BYTES = (2, 4)
_BATCH_BYTES, _STEP_BYTES = 2**18, 2**19
# Augment the training data with short excerpts, since short texts are the hardest to classify.
_EXCERPT_CHARS = (16, 48, 144)
_COST, _EPOCHS = 4.0, 5
# Scales a margin into a confidence; the margin of a support vector maps to 0.98.
_SIGMOID_SCALE = 4.0


@dataclass(frozen=True)
class Features:
    """Hashed byte n-gram features as a sparse COO matrix with one L2-normalized row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    @classmethod
    def of(cls, column: pa.Array) -> "Features":
        """Extract case-insensitive features from at most 65,536 texts."""
        space = pa.scalar(" ", column.type)
        empty = pa.scalar("", column.type)
        texts = Texts.of(
            pc.binary_join_element_wise(space, pc.utf8_lower(column), space, empty)
        )
        keys, counts = _count_ngrams(texts, 0)
        for start in range(_STEP_BYTES, len(texts.data), _STEP_BYTES):
            chunk_keys, chunk_counts = _count_ngrams(texts, start)
            keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, chunk_counts))
        rows = keys >> _FEATURE_BITS
        frequencies = counts / np.bincount(rows, counts)[rows]
        return cls(rows, keys & (_NUM_FEATURES - 1), np.sqrt(frequencies), len(texts))

    def only(self, row_mask: np.ndarray) -> "Features":
        """Return a copy of the matrix with all rows outside ``row_mask`` set to zero."""
        entry_mask = row_mask[self.rows]
        return Features(
            self.rows[entry_mask],
            self.columns[entry_mask],
            self.values[entry_mask],
            self.count,
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def vectors(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(
            np.searchsorted(self.rows, np.arange(self.count + 1))
        ):
            yield self.columns[start:end], self.values[start:end]


# The languages in a binary classifier's positive class, and those in its negative class.
ClassifierSpec = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageModel:
    """Linear SVMs: one-vs-rest for each family, and one-vs-one for each pair within a family."""

    families: list[tuple[str, ...]]
    weights: dict[ClassifierSpec, np.ndarray]

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence score for each text."""
        languages = np.full(len(column), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(column))
        if not self.families:
            return languages, scores
        features = Features.of(column)
        has_letter = pc.match_substring_regex(column, r"\pL").to_numpy(
            zero_copy_only=False
        )
        family_ids, family_scores = self._choose_family(features)
        for family_id, family in enumerate(self.families):
            if (in_family := has_letter & (family_ids == family_id)).any():
                lang_indices, lang_scores = self._hold_duels(
                    family, features.only(in_family)
                )
                languages[in_family] = np.array(family, object)[lang_indices[in_family]]
                scores[in_family] = (family_scores * lang_scores)[in_family]
        return languages, scores

    def _choose_family(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        if len(self.families) == 1:
            return np.zeros(features.count, int), np.ones(features.count)
        classifiers = _build_family_classifiers(self.families)
        margins = np.stack(
            [features.margins(self.weights[spec]) for spec in classifiers]
        )
        second_best, best = np.sort(margins, axis=0)[-2:]
        return margins.argmax(axis=0), _margins_to_confidence((best - second_best) / 2)

    def _hold_duels(
        self, family: tuple[str, ...], features: Features
    ) -> tuple[np.ndarray, np.ndarray]:
        """Predict by one-vs-one voting, breaking ties by the highest worst-case confidence."""
        margins = np.full((len(family), len(family), features.count), np.inf)
        for i, j in combinations(range(len(family)), 2):
            margins[i, j] = features.margins(self.weights[(family[i],), (family[j],)])
            margins[j, i] = -margins[i, j]
        confidences = _margins_to_confidence(margins.min(axis=1))
        lang_indices = ((margins > 0).sum(axis=1) + confidences).argmax(axis=0)
        return lang_indices, confidences[lang_indices, np.arange(features.count)]


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    examples_per_side: int = 1000,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, fitting each classifier in a single task.

    Each classifier uses at most ``examples_per_side`` distinct texts per class, sampled by hash.
    A language not listed in ``families`` forms its own family. Rows with a null language or no
    letters are ignored, and a model trained on no rows predicts ``und`` for every text.
    """
    labelled = docs.select(col("lang").cast("string"), null_to_empty("text")).filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    )
    lang_counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_CLASSIFIERS + 1)
    )
    # Sampling keeps most texts out of the shuffle; the 25% headroom still fills each class.
    sample_rates = {
        lang: 1.25 * examples_per_side / count for lang, count in lang_counts.collect()
    }
    known_families = [
        tuple(sorted(sample_rates.keys() & set(members)))
        for members in families.values()
    ]
    singletons = [
        (lang,) for lang in sample_rates.keys() - set().union(*known_families)
    ]
    groups = sorted(filter(None, known_families + singletons))
    pair_classifiers = [
        ((a,), (b,)) for group in groups for a, b in combinations(group, 2)
    ]
    classifiers = _build_family_classifiers(groups) + pair_classifiers
    if len(classifiers) > MAX_CLASSIFIERS:
        raise ValueError(f"these languages need more than {MAX_CLASSIFIERS} machines")
    assignments = (
        {
            "lang": lang,
            "rate": sample_rates[lang] / len(class_langs),
            "machine": classifier_id,
            "sign": sign,
        }
        for classifier_id, spec in enumerate(classifiers)
        for sign, class_langs in zip((1, -1), spec)
        for lang in class_langs
    )
    assignment_schema = "lang string, rate double, machine long, sign int"
    assignments = create_literal_df(docs.sparkSession, assignments, assignment_schema)
    sample_window = Window.partitionBy("machine", "sign").orderBy("draw")
    weights_df = (
        labelled.join(broadcast(assignments), "lang")
        .filter(col("draw") < col("rate"))
        .dropDuplicates(["machine", "sign", "draw"])
        .repartition(max(1, 2 * len(classifiers)), "machine")
        .withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= examples_per_side)
        .groupBy("machine")
        .applyInArrow(_train_classifier, "machine long, weights binary")
    )
    weights = dict.fromkeys(classifiers, np.zeros(_NUM_FEATURES, np.float32))
    for classifier_id, weight_bytes in weights_df.collect():
        weights[classifiers[classifier_id]] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(groups, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``keep_cols``, ``lang_pred`` and ``score`` (0 to 1) for each row.

    Prediction uses only the full ``text`` and requires no shuffle. A text that is null or has no
    letters is labelled ``und`` with score 0. Ties resolve to the first language code. Null ids and
    duplicate rows are preserved, and all other columns are dropped.
    """
    input_df = docs.select(
        cast_to_long("doc_id"), *keep_cols, null_to_empty("text").alias("lang_pred")
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES, "lang_pred"):
            *passthrough, texts = batch.columns
            languages, scores = model.predict(texts)
            columns = [*passthrough, pa.array(languages, texts.type), scores]
            yield pa.record_batch(columns, [*batch.schema.names, "score"])

    return input_df.mapInArrow(
        predict_batches, input_df.withColumn("score", lit(0.0)).schema.toNullable()
    )


def _count_ngrams(texts: Texts, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted (row, feature) keys and their counts for the byte chunk at ``start``."""
    data = texts.data[start : start + _STEP_BYTES + max(_NGRAM_BYTES)]
    lengths = np.diff(np.clip(texts.offsets - start, 0, len(data)))
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
    ngrams, keys = data.astype(np.uint32), []
    for offset in range(1, max(_NGRAM_BYTES)):
        ngrams = (ngrams[:-1] << 8) | data[offset:]
        if offset + 1 in _NGRAM_BYTES:
            buckets = (ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
            is_valid = row_ids[:-offset] == row_ids[offset:]
            is_valid[_STEP_BYTES:] = False
            keys.append(((row_ids[offset:] << _FEATURE_BITS) | buckets)[is_valid])
    keys = np.sort(np.concatenate(keys))
    run_offsets = find_run_offsets(keys)
    return keys[run_offsets[:-1]].astype(np.intp), np.diff(run_offsets)


def _build_family_classifiers(families: list[tuple[str, ...]]) -> list[ClassifierSpec]:
    all_langs = [lang for family in families for lang in family]
    classifiers = [
        (family, tuple(lang for lang in all_langs if lang not in family))
        for family in families
    ]
    return classifiers if len(classifiers) > 1 else []


def _train_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("sign", "ascending"), ("draw", "ascending")])
    rng = np.random.default_rng(0)
    vectors, labels = [], []
    for batch in split_batches(examples.to_batches(), _BATCH_BYTES):
        texts = batch["text"].to_pylist()
        excerpts = [
            text[(start := rng.integers(max(1, len(text) - length))) : start + length]
            for length in _EXCERPT_CHARS
            for text in texts
        ]
        vectors += Features.of(pa.array(texts + excerpts)).vectors()
        labels += batch["sign"].to_pylist() * (1 + len(_EXCERPT_CHARS))
    weights = _fit_linear_svm(vectors, labels, rng).astype(np.float32)
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _fit_linear_svm(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    rng: np.random.Generator,
) -> np.ndarray:
    """Minimize the hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(_NUM_FEATURES)
    alphas = [0.0] * len(labels)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(labels)).tolist():
            columns, values = vectors[i]
            margin_violation = 1 - labels[i] * float(weights[columns] @ values)
            new_alpha = min(max(alphas[i] + margin_violation, 0.0), _COST)
            if new_alpha != alphas[i]:
                weights[columns] += (new_alpha - alphas[i]) * labels[i] * values
                alphas[i] = new_alpha
    return weights


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins * _SIGMOID_SCALE / 2)) / 2
