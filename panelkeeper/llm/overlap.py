"""Exact multiset similarity checks: in memory for groups that fit in one task, else distributed.

Both expect each bag (multiset) to be encoded as a set with one element per occurrence.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    row_number,
    struct,
)

from panelkeeper.llm.arrays import lengths_to_offsets
from panelkeeper.llm.tables import lookup, spread_join, stored

Numbers = TypeVar("Numbers", int, np.ndarray, Column)

_BITMAP_BITS = 2048
# Comparing a probe with this many classes costs a task about as much as reading one extra row.
_CLASSES_PER_ROW = 1000


def weighted_jaccard(overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
    """Compute the weighted Jaccard similarity of two bags from their overlap and sizes."""
    return overlap / (size + other_size - overlap)


def cluster_similar_bags(bags: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """Label each bag with the lowest index in its connected component of similar pairs.

    Bags must be non-empty. A pair is pruned if it is already connected, if either bag has too many
    elements that are unique within the group, or if the Hamming distance between their bitmaps is
    too large: each differing bit implies an element that they do not share.
    """
    sizes = np.array([len(bag) for bag in bags])
    offsets = lengths_to_offsets(sizes)
    _, codes, doc_freqs = np.unique(
        np.concatenate(bags), return_inverse=True, return_counts=True
    )
    shared_counts = np.add.reduceat((doc_freqs > 1)[codes], offsets[:-1])
    encoded_bags = [codes[start:end] for start, end in pairwise(offsets)]
    bits = np.zeros((len(bags), _BITMAP_BITS), bool)
    bits[np.repeat(np.arange(len(bags)), sizes), codes % _BITMAP_BITS] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    roots = np.arange(len(bags))
    in_current_bag = np.zeros(len(doc_freqs), bool)
    for i in range(len(bags) - 1):
        upper_bound = weighted_jaccard(
            np.minimum(shared_counts[i], shared_counts[i:]), sizes[i], sizes[i:]
        )
        candidates = i + np.flatnonzero(
            (upper_bound >= threshold) & (roots[i:] != roots[i])
        )
        hamming = np.bitwise_count(bitmaps[i] ^ bitmaps[candidates]).sum(axis=1)
        upper_bound = weighted_jaccard(
            (sizes[i] + sizes[candidates] - hamming) / 2, sizes[i], sizes[candidates]
        )
        in_current_bag[encoded_bags[i]] = True
        for j in candidates[upper_bound >= threshold]:
            if roots[j] != roots[i]:
                overlap = np.count_nonzero(in_current_bag[encoded_bags[j]])
                if weighted_jaccard(overlap, sizes[i], sizes[j]) >= threshold:
                    min_root, max_root = sorted((roots[i], roots[j]))
                    roots[roots == max_root] = min_root
        in_current_bag[encoded_bags[i]] = False
    return roots


def find_cross_class_pairs(bags: DataFrame, threshold: float) -> DataFrame:
    """Find all similar pairs across classes, given ``doc_id``, ``class_id`` and ``elements``.

    Uses prefix filtering (Xiao et al., 2008). With each bag's elements sorted by ascending
    frequency, the overlap of two bags is bounded by the shorter suffix starting at their first
    shared element, so only the rarest elements can generate candidates. Classes are joined before
    their members, so pairs within a large class are never generated. Both joins are salted to
    handle skew: elements by their potential matches, and classes by their member count.
    """
    size = F.size("elements").alias("size")
    postings = bags.select(
        "doc_id", "class_id", size, explode("elements").alias("element")
    )
    doc_freqs = postings.groupBy("element").agg(count("*").alias("holders"))
    doc_freqs = stored(doc_freqs.filter(col("holders") > 1))
    desc_freq_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "element")
    probes = stored(
        lookup(
            postings, doc_freqs.withColumn("uses", col("holders")), "element", "doc_id"
        )
        .withColumn("left", row_number().over(desc_freq_window))
        .filter(col("left") / col("size") >= threshold)
        .select("element", "doc_id", "class_id", "size", "left")
    )
    # The smaller bag of a pair needs an even longer suffix to reach the threshold.
    targets = probes.filter(
        weighted_jaccard(col("left"), col("size"), col("size")) >= threshold
    )
    targets = targets.toDF(
        "element", "other_id", "other_class", "other_size", "other_left"
    )
    targets = targets.withColumn(
        "holding", struct("element", "other_class", "other_size")
    )
    agg_exprs = F.max("other_left").alias("other_left"), count("*").alias("members")
    class_postings = stored(targets.groupBy("holding").agg(*agg_exprs))
    classes = class_postings.select("holding", "holding.*", "other_left")

    def meets_threshold(overlap: Column) -> Column:
        return weighted_jaccard(overlap, col("size"), col("other_size")) >= threshold

    is_candidate = (col("other_size") <= col("size")) & meets_threshold(
        least("left", "other_left")
    )
    other_bags = bags.select("doc_id", "elements").toDF("other_id", "other_elements")
    class_matches = (
        spread_join(probes, classes, _estimate_join_load(probes, classes), "doc_id")
        .filter((col("class_id") != col("other_class")) & is_candidate)
        .select("holding", "doc_id", "size", "left")
    )
    return (
        spread_join(
            targets,
            class_matches,
            class_postings.select("holding", "members"),
            "other_id",
        )
        .filter(is_candidate)
        .select("doc_id", "other_id", "size", "other_size")
        .distinct()
        .join(bags.select("doc_id", "elements").hint("merge"), "doc_id")
        .join(other_bags.hint("merge"), "other_id")
        .filter(meets_threshold(F.size(array_intersect("elements", "other_elements"))))
        .select("doc_id", "other_id")
    )


def _estimate_join_load(probes: DataFrame, classes: DataFrame) -> DataFrame:
    """Estimate the cost, in rows, of joining each element's probes with its classes."""
    probe_keys = probes.selectExpr("element", "true AS is_probe")
    all_keys = probe_keys.union(classes.selectExpr("element", "false"))
    rows_per_probe = ceil(count_if(~col("is_probe")) / _CLASSES_PER_ROW)
    return all_keys.groupBy("element").agg(
        (count_if("is_probe") * rows_per_probe).alias("load")
    )
