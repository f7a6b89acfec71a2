"""Score document quality by perplexity under language models trained on trusted text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_entries,
    map_keys,
    min_by,
    pmod,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from panelkeeper.llm.kneser_ney import fit_trigram_models, compute_perplexities
from panelkeeper.llm.tables import (
    cast_to_long,
    join_ids,
    join_texts,
    null_to_empty,
    releases_tables,
    stored,
)

# Histogram bins per unit of log perplexity. Quantiles are exact at this resolution.
_HISTOGRAM_RESOLUTION = 1000
# Length band ``b`` starts at ``2**b`` tokens. The last band has no upper bound.
_MAX_LENGTH_BAND = 6


@releases_tables
def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    tolerance: float = 2.0,
    min_trusted: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``keep`` for each row.

    ``trusted`` lists the ``doc_id`` of known high-quality documents. Each language is split into
    two folds by text hash, and each fold is scored by a model trained on all trusted texts of the
    other, so no text is scored by a model that was trained on it. The inclusive threshold is
    ``tolerance`` times the ``quantile`` of trusted perplexities for the language and length band.
    Bands start at 2, 4, 8, 16, 32 and 64 tokens. Short trusted texts are too rare to estimate a
    quantile, so each longer text contributes a prefix to every shorter band. A band with fewer
    than ``min_trusted`` texts falls back to the quantile of the next shorter band.

    Null or whitespace-only texts are rejected. Null is treated as a separate language. Perplexity
    is null without trusted text, and the threshold is null with fewer than ``min_trusted`` scored
    texts; in both cases the document is kept. Duplicate texts with different ids count once in
    training and in the quantiles, and all get the same score. Rows with a null id are scored but
    never trusted. Long texts are not truncated, empty input returns no rows, and other columns are
    ignored.
    """
    texts = docs.select(
        cast_to_long("doc_id"), col("lang").cast("string"), null_to_empty("text")
    )
    texts = texts.withColumns(
        {
            "language": coalesce(concat(lit("+"), "lang"), lit("")),
            "text_hash": xxhash64("text"),
            "is_blank": ~col("text").rlike(r"\S"),
        }
    ).withColumn("text_id", xxhash64("doc_id", "language", "text_hash"))
    doc_metadata = stored(texts.drop("text"))
    trusted_examples = stored(
        join_ids(
            doc_metadata.filter(~col("is_blank")),
            trusted.select(cast_to_long("doc_id")),
            "left_semi",
        )
        .groupBy("language", "text_hash")
        .agg(
            F.min("doc_id").alias("doc_id"),
            min_by("text_id", "doc_id").alias("text_id"),
        )
    )

    fold = col("text_hash").bitwiseAND(1)
    train_texts = join_texts(texts, trusted_examples.select("doc_id"), "left_semi")
    models = fit_trigram_models(train_texts.withColumn("model", _build_model_key(fold)))
    texts_to_score = texts.unionByName(
        stored(_build_text_prefixes(train_texts))
    ).withColumn("model", _build_model_key(1 - fold))
    band = least(length(F.bin(col("tokens").cast("long"))) - 1, lit(_MAX_LENGTH_BAND))
    scores = stored(compute_perplexities(texts_to_score, models)).withColumn(
        "band", band
    )

    sample_ids = array(
        "text_id", *(_build_prefix_id(lit(b)) for b in range(1, _MAX_LENGTH_BAND))
    )
    samples = trusted_examples.select("language", explode(sample_ids).alias("text_id"))
    language_quantiles = _compute_language_quantiles(
        samples.join(scores, "text_id"), quantile, min_trusted
    )
    nearest_band = least(greatest("band", lit(1)), array_max(map_keys("quantiles")))
    threshold = when(
        col("band").isNotNull(), col("quantiles")[nearest_band] * tolerance
    )
    keep = ~col("is_blank") & coalesce(col("perplexity") <= threshold, lit(True))
    return (
        doc_metadata.join(scores, "text_id", "left")
        .join(broadcast(language_quantiles), "language", "left")
        .select(
            "doc_id",
            "lang",
            "perplexity",
            threshold.alias("threshold"),
            keep.alias("keep"),
        )
    )


def _build_model_key(fold: Column) -> Column:
    return concat(fold.cast("string"), "language")


def _build_prefix_id(band: Column) -> Column:
    return xxhash64("text_id", band)


def _build_text_prefixes(texts: DataFrame) -> DataFrame:
    """Truncate each text to every shorter band, choosing the length within a band by text hash."""
    words = array_remove(split("text", r"\s+", 2**_MAX_LENGTH_BAND + 1), "")
    band_start = F.pow(lit(2), "band").cast("int")
    prefix_length = (
        band_start - 1 + pmod(xxhash64("text_hash", "band"), band_start)
    ).cast("int")
    return (
        texts.withColumn("text", words)
        .withColumn("band", explode(sequence(lit(1), lit(_MAX_LENGTH_BAND - 1))))
        .filter(size("text") + 1 >= 2 * band_start)
        .withColumn("text", array_join(F.slice("text", 1, prefix_length), " "))
        .withColumn("text_id", _build_prefix_id(col("band")))
        .drop("band")
    )


def _compute_language_quantiles(
    scores: DataFrame, quantile: float, min_texts: int
) -> DataFrame:
    """Return one row per language that has a model, mapping length band to perplexity quantile.

    Pre-aggregating into a histogram avoids sending all rows of a large language to a single task.
    """
    histogram_bin = ceil(log("perplexity") * _HISTOGRAM_RESOLUTION).alias("step")
    band_window = Window.partitionBy("language", "band")
    return (
        scores.groupBy("language", "band", histogram_bin)
        .count()
        .withColumn("texts", F.sum("count").over(band_window))
        .withColumn(
            "share", F.sum("count").over(band_window.orderBy("step")) / col("texts")
        )
        .filter((col("share") >= quantile) & (col("texts") >= min_texts))
        .groupBy("language", "band")
        .agg(exp(F.min("step") / _HISTOGRAM_RESOLUTION).alias("quantile"))
        .groupBy("language")
        .agg(
            map_from_entries(collect_list(struct("band", "quantile"))).alias(
                "quantiles"
            )
        )
    )
