"""Cluster near-duplicate documents with BagMinHash, LSH banding and exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from panelkeeper.llm.arrays import to_list_array, split_batches
from panelkeeper.llm.bag_minhash import Bags, compute_band_keys, compute_signatures
from panelkeeper.llm.components import connected_components
from panelkeeper.llm.overlap import cluster_similar_bags, find_cross_class_pairs
from panelkeeper.llm.tables import (
    cast_to_long,
    join_ids,
    join_texts,
    lookup,
    null_to_empty,
    releases_tables,
    stored,
)

_BATCH_BYTES = 2**19
_SKETCH_SCHEMA = "doc_id long, digest binary, size long, bands array<long>"
# Minimum cost of a document against a group's shingle budget. This also bounds the member count.
_MIN_LOAD = 250


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate for a pair exactly at the threshold is about 3e-6.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.rows_per_band) < 1:
            raise ValueError("shingle_words, bands and rows_per_band must be positive")
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


@releases_tables
def duplicate_classes(
    docs: DataFrame,
    likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    group_shingles: int = 1_000_000,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``is_duplicate`` per row.

    Two texts share an edge if the weighted Jaccard similarity of their shingle bags meets the
    threshold. A class is a connected component, identified by its minimum ID. All other members
    are flagged as duplicates.

    Identical bags are deduplicated first. Documents whose LSH buckets have the same leader (the
    bucket's minimum ID) then form a candidate group. A single task verifies each group exactly and
    emits a spanning forest instead of all pairs. Groups larger than roughly ``group_shingles`` are
    split into parts, and a distributed exact similarity join finds the edges between parts, so the
    limit does not affect the result.

    Null and blank texts are duplicates of each other, and long texts are never truncated. Rows
    with a null ID have a null class and are not flagged. Repeated rows get the same result. Empty
    input returns no rows. Extra columns are ignored.
    """
    texts = docs.select(cast_to_long("doc_id"), null_to_empty("text"))
    sketches = stored(
        texts.mapInArrow(partial(_compute_sketches, likeness), _SKETCH_SCHEMA)
    )
    valid_df = sketches.filter(col("doc_id").isNotNull())
    exact_dups = valid_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("uses")
    )
    exact_dups = stored(exact_dups.filter(col("uses") > 1))
    valid_df = lookup(valid_df, exact_dups, "digest", "doc_id", "left")
    valid_df = valid_df.withColumn("first", coalesce("first", "doc_id"))

    deduped_df = valid_df.filter((col("doc_id") == col("first")) & (col("size") > 0))
    candidates = stored(_build_candidate_groups(deduped_df, group_shingles))
    edges = (
        join_texts(texts, candidates.drop("parts"))
        .repartition("leader", "part")
        .sortWithinPartitions("leader", "part", "doc_id")
        .mapInArrow(partial(_link_groups, likeness), "doc_id long, other_id long")
    )
    classes = connected_components(edges)
    split_group_ids = candidates.filter(col("parts") > 1).select("doc_id")
    if not split_group_ids.isEmpty():
        classes = _merge_similar_classes(
            join_texts(texts, split_group_ids, "left_semi"), classes, likeness
        )

    class_id = coalesce("class_id", "first")
    exact_dup_classes = join_ids(
        exact_dups.withColumn("doc_id", col("first")), classes, "left"
    )
    exact_dup_classes = stored(
        exact_dup_classes.select("digest", "uses", class_id.alias("copy_class"))
    )
    joined_df = lookup(
        sketches.select("doc_id", "digest"),
        exact_dup_classes,
        "digest",
        "doc_id",
        "left",
    )
    class_id = when(
        col("doc_id").isNotNull(), coalesce("copy_class", "class_id", "doc_id")
    )
    is_duplicate = ~class_id.eqNullSafe(col("doc_id"))
    return join_ids(joined_df, classes, "left").select(
        "doc_id", class_id.alias("class_id"), is_duplicate.alias("is_duplicate")
    )


def _build_candidate_groups(sketches: DataFrame, group_shingles: int) -> DataFrame:
    """Return ``doc_id``, ``leader``, ``part`` and ``parts`` for documents in shared LSH buckets."""
    load = greatest("size", lit(_MIN_LOAD)).alias("load")
    doc_buckets = sketches.select("doc_id", load, explode("bands").alias("bucket"))
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("uses")
    )
    shared_buckets = stored(buckets.filter(col("uses") > 1))
    members = stored(
        lookup(doc_buckets, shared_buckets, "bucket", "doc_id")
        .drop("bucket")
        .distinct()
    )
    groups = members.groupBy("leader").agg(
        ceil(F.sum("load") / group_shingles).alias("parts"), count("*").alias("uses")
    )
    # Replicate the leader to every part so that most of a large group is connected through it.
    hashed_part = array(pmod(xxhash64("leader", "doc_id"), "parts"))
    all_parts = sequence(lit(0), col("parts") - 1)
    part = explode(
        when(col("doc_id") == col("leader"), all_parts).otherwise(hashed_part)
    )
    joined_df = lookup(members, stored(groups), "leader", "doc_id")
    return joined_df.select("doc_id", "leader", part.alias("part"), "parts")


def _merge_similar_classes(
    texts: DataFrame, classes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Merge ``classes`` that are connected by any similar pair of ``texts``."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            elements, offsets = Bags.of(batch["text"], likeness.shingle_words).as_sets()
            columns = [batch["doc_id"], to_list_array(offsets, elements.view(np.int64))]
            yield pa.record_batch(columns, ["doc_id", "elements"])

    bags = join_ids(
        texts.mapInArrow(compute_shingles, "doc_id long, elements array<long>"),
        classes,
        "left",
    )
    bags = stored(bags.withColumn("class_id", coalesce("class_id", "doc_id")))
    return connected_components(
        classes.union(find_cross_class_pairs(bags, likeness.threshold))
    )


def _compute_sketches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        bags = Bags.of(batch["text"], likeness.shingle_words)
        elements, offsets = bags.as_sets()
        digests = [
            xxh3_128_digest(elements[start:end]) for start, end in pairwise(offsets)
        ]
        keys = compute_band_keys(
            compute_signatures(bags, likeness.bands * likeness.rows_per_band),
            likeness.bands,
        )
        bands = to_list_array(
            np.arange(len(offsets)) * likeness.bands, keys.view(np.int64).ravel()
        )
        columns = [batch["doc_id"], digests, np.diff(offsets), bands]
        yield pa.record_batch(columns, ["doc_id", "digest", "size", "bands"])


def _link_groups(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges from a sorted partition, holding one group in memory at a time."""

    def iter_members() -> Iterator[tuple[tuple[int, int], int, np.ndarray]]:
        for batch in split_batches(batches, _BATCH_BYTES):
            elements, offsets = Bags.of(batch["text"], likeness.shingle_words).as_sets()
            group_keys = zip(batch["leader"].to_pylist(), batch["part"].to_pylist())
            yield from zip(
                group_keys,
                batch["doc_id"].to_pylist(),
                np.split(elements, offsets[1:-1]),
            )

    for _, group in groupby(iter_members(), itemgetter(0)):
        _, ids, bags = zip(*group)
        ids = np.array(ids, np.int64)
        roots = ids[cluster_similar_bags(bags, likeness.threshold)]
        if (is_linked := roots != ids).any():
            yield pa.record_batch(
                [ids[is_linked], roots[is_linked]], ["doc_id", "other_id"]
            )
