"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return the ``documents`` schema and ignore extra columns. Empty input produces
empty output. The three filter stages drop rows with a null ``doc_id``, because filter results are
keyed by id, and treat duplicate rows consistently. No stage truncates very long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from panelkeeper.llm.duplicates import duplicate_classes
from panelkeeper.llm.language import fit_language_model, identify_languages
from panelkeeper.llm.mixing import mix_sources
from panelkeeper.llm.packing import pack_documents
from panelkeeper.llm.quality import score_quality
from panelkeeper.llm.queries import (
    END_OF_DOCUMENT_ID,
    build_piece_manifest,
    read_documents,
    read_trusted_ids,
    plan_training_mix,
)
from panelkeeper.llm.tables import join_ids, join_texts, stored, working_tables

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a confident language prediction, and set ``lang`` to that prediction.

    The model is trained on the ``lang`` labels in ``docs``, so unlabelled input yields no rows.
    Texts that are null or contain no letters are dropped.
    """
    docs_with_id = docs.select(*DOCUMENT_COLUMNS).filter(col("doc_id").isNotNull())
    predictions = identify_languages(
        docs_with_id, fit_language_model(docs_with_id), ("text", "source", "n_chars")
    )
    confident_docs = predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return confident_docs.withColumnRenamed("lang_pred", "lang").select(
        *DOCUMENT_COLUMNS
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank texts and those with far higher perplexity than the good texts in ``labels``."""
    scores = score_quality(docs, read_trusted_ids(spark, sf_dir))
    return _exclude_rejected(docs, scores.filter(~col("keep")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate cluster and one row per id."""
    clusters = duplicate_classes(docs)
    canonical_docs = _exclude_rejected(docs, clusters.filter("is_duplicate"))
    duplicate_ids = stored(
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    deduplicated = join_ids(canonical_docs, duplicate_ids, "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = deduplicated.agg(
        F.min(struct(*DOCUMENT_COLUMNS)).alias("row")
    ).select("row.*")
    return join_ids(canonical_docs, duplicate_ids, "left_anti").unionByName(
        deduplicated
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled copies keep their id but are shuffled.

    Null is treated as a separate source, and sources with no words are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    shuffle_key = xxhash64("copy", "doc_id", "text")
    mixed = mix_sources(docs, plan_training_mix(docs)).withColumn("order", shuffle_key)
    return (
        mixed.hint("rebalance", "order")
        .sortWithinPartitions("order")
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the piece manifest with ``token_ids``.

    A null or empty text produces one piece containing only the end-of-document id.
    """
    return build_piece_manifest(pack_documents(docs, END_OF_DOCUMENT_ID))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in shared storage.

    Once a stage's result is written, its input and intermediate tables are deleted.
    """
    docs = read_documents(spark, sf_dir)
    with working_tables() as drop_all_except:
        for _, stage in STAGES:
            docs = drop_all_except(stored(stage(spark, docs, sf_dir)))
    return docs


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    docs_with_id = docs.select(*DOCUMENT_COLUMNS).filter(col("doc_id").isNotNull())
    return join_texts(docs_with_id, stored(rejected.select("doc_id")), "left_anti")
