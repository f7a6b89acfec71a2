"""Queries that apply the operators to full tables, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    crc32,
    length,
    lit,
    regexp_count,
)

from panelkeeper.llm import (
    duplicates,
    filter_audit,
    language,
    mixing,
    packing,
    quality,
    search,
    templates,
    tokens,
    toxicity,
)
from panelkeeper.llm.tables import (
    join_ids,
    ensure_min_partitions,
    null_to_empty,
    read_table,
    stored,
    tokenize_words,
)

END_OF_DOCUMENT_ID = 1
CONTEXT_LIMIT = 512
TOXICITY_THRESHOLD = 0.3

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT letter AS filter_order FROM letters
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           if(len(words) < 200, 'A', '')
               || if(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
               || if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', '')
               || if(regexp_matches(body, '[#$%&*|]'), 'D', '')
               || if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '') AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), steps AS (
    SELECT *, instr(filter_order, letter)::INTEGER AS step,
           coalesce(list_position([contains(failed, x) FOR x IN split(filter_order, '')], true), 6)
               AS leaves_at
    FROM judged, orders, letters WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
       count(*) FILTER (leaves_at > step) AS kept,
       count(*) FILTER (leaves_at = step) AS removed,
       count(*) FILTER (leaves_at < step AND contains(failed, letter)) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (leaves_at = step AND is_good) AS good_lost,
       count(*) FILTER (leaves_at = step AND is_toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
       letter AS "filter"
FROM steps GROUP BY part, filter_order, step, letter
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use every core."""
    return ensure_min_partitions(read_table(spark, data_dir, "documents"), "doc_id")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents marked as high quality in ``labels``."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def is_held_out() -> Column:
    """Flag the 25% of ids that are held out from training for model evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2).alias(
        "held_out"
    )


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """List each packed piece with its source span, sequence position, checksum and token ids."""
    pieces = packing.explode_pieces(sequences).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def plan_training_mix(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Plan a mix with cycling weights 5, 2 and 1, a 150% corpus budget and at most two epochs."""
    return mixing.plan_mix(
        docs, weights=(5, 2, 1), budget=1.5, max_repeats=2, size=size
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the piece manifest."""
    docs = read_documents(spark, data_dir)
    return build_piece_manifest(packing.pack_documents(docs, END_OF_DOCUMENT_ID)).drop(
        "token_ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fit on the training split."""
    train_docs = read_table(spark, data_dir, "documents").filter(~is_held_out())
    model = language.fit_language_model(train_docs)
    predictions = language.identify_languages(read_documents(spark, data_dir), model)
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product."""
    vector = search.quantise(col("embedding"), scale=256).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return search.top_k(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5, skip_own=True
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = ensure_min_partitions(read_table(spark, data_dir, "pages"), "page_id")
    n_chars = length("text").cast("long").alias("n_chars")
    extracted = templates.extract_main_text(pages)
    return extracted.select("page_id", "url", "text", n_chars, "template_blocks")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity and check it against the threshold for its language."""
    return quality.score_quality(
        read_documents(spark, data_dir), read_trusted_ids(spark, data_dir)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 512-token context limit."""
    counts = tokens.count_tokens(read_documents(spark, data_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mix, including repeats."""
    size = mixing.word_count().alias("size")
    doc_sizes = stored(read_documents(spark, data_dir).select("doc_id", "source", size))
    copy_counts = mixing.add_copy_counts(
        doc_sizes, plan_training_mix(doc_sizes, col("size"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fit on the labels of the training split."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))
    scores = toxicity.score_toxicity(docs, model)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out(), "score", predicted)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate classes using five-word shingles and a similarity threshold of 0.8."""
    return duplicates.duplicate_classes(read_documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five common filters remove per language, at each step of all 120 orderings.

    A text fails A if it has fewer than 200 words, B if fewer than half of them are distinct, C if
    over 3% of its characters are ASCII uppercase, D if it contains any of ``#$%&*|``, and E if it
    is an exact duplicate of a text with a smaller id. Null text is treated as empty. An id counts
    as good or toxic if any of its rows in ``labels`` marks it as such.
    """
    docs = read_documents(spark, data_dir).select(
        "doc_id", "lang", null_to_empty("text")
    )
    n_words = F.size("words").cast("long")
    n_uppercase = regexp_count("text", lit("[A-Z]"))
    text_filters = {
        "A": n_words < 200,
        "B": 2 * F.size(array_distinct("words")).cast("long") < n_words,
        "C": 100 * n_uppercase.cast("long") > 3 * length("text").cast("long"),
        "D": col("text").rlike("[#$%&*|]"),
    }
    audit_cols = {**text_filters, "lang": col("lang")}
    flagged_docs = filter_audit.flag_exact_duplicates(
        docs.withColumn("words", tokenize_words("text")), audit_cols
    )
    label_aggs = (bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic"))
    labels = stored(
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    )
    return filter_audit.audit_filters(
        join_ids(flagged_docs, labels, "left"),
        filters={name: col(name) for name in text_filters} | {"E": col("is_copy")},
        part=col("lang"),
        losses={"good_lost": col("quality"), "toxic_lost": col("toxic")},
    )
