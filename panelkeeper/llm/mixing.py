"""Mix corpus sources to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelkeeper.llm.tables import cast_to_long, lookup, null_to_empty, stored

# Weights keyed by source name, or a sequence cycled over the sorted sources (nulls last).
SourceWeights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``target``, ``rate`` and ``seed``.

    A total of ``budget`` times the corpus size is allocated to the sources by weight. Each source
    is capped at ``max_repeats`` times its own size, and the excess is redistributed to the others.
    ``size`` is the document size expression and defaults to the word count. Documents are sampled
    independently, so a source meets its target in expectation, and more closely the more documents
    it has.

    Null is treated as a separate source, a null text or size counts as 0, and long texts are not
    truncated. A source with no size or no weight gets a target of 0. Empty input returns an empty
    plan.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(budget, max_repeats, *weight_values) < 0:
        raise ValueError("a mix needs weights, and no negative weight, budget or limit")
    size = coalesce((word_count() if size is None else size).cast("long"), lit(0))
    doc_sizes = docs.select(_source_as_string().alias("source"), size.alias("size"))
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    targets = _allocate_targets(
        source_totals.withColumn("weight", _get_source_weight(weights)),
        budget,
        max_repeats,
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    capped_rate = least(rate, lit(max_repeats))
    return stored(targets.withColumns({"rate": capped_rate, "seed": lit(seed)}))


def add_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's ``source_size`` and ``target`` and a sampled ``copies`` count to each row.

    ``copies`` is the integer part of the rate, plus one with probability equal to its fractional
    part. Sampling hashes ``doc_id``, so it is deterministic, and rows of a source with the same id
    (including null) get the same count. Existing columns with these three names are overwritten,
    and all others are passed through. Sources missing from the plan get zero copies.
    """
    added_cols = ("source_size", "target", "copies")
    rows = docs.drop(*added_cols).select(
        struct("*").alias("row"), "doc_id", _source_as_string().alias("source")
    )
    copies = coalesce(_sample_copy_count(), lit(0))
    return (
        _join_mix_plan(rows, plan)
        .withColumn("copies", copies)
        .select("row.*", *added_cols)
    )


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of :func:`add_copy_counts` ``copies`` times, adding a ``copy`` index."""
    sampled_docs = add_copy_counts(docs, plan).filter(col("copies") > 0)
    return sampled_docs.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null counts as 0."""
    return regexp_count(null_to_empty("text"), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _source_as_string() -> Column:
    return col("source").cast("string")


def _get_source_weight(weights: SourceWeights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(_source_as_string().eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _allocate_targets(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate the budget by water-filling: raise a shared size-per-weight level until it is spent.

    Sources saturate in ascending order of cap per unit weight. Each source's candidate level
    assumes that exactly the preceding sources are saturated, and the maximum is the solution.
    """
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    allocated = (
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    reverse_window = Window.orderBy(desc("place")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining_budget = (
        F.sum("source_size").over(global_window) * float(budget) - allocated
    )
    level = coalesce(F.max("proposal").over(global_window), lit(0.0))
    return (
        sources.withColumns(
            {"place": row_number().over(saturation_window), "left": remaining_budget}
        )
        .withColumn("proposal", try_divide("left", F.sum(weight).over(reverse_window)))
        .select(*sources.columns, least(cap, level * weight).alias("target"))
    )


def _sample_copy_count() -> Column:
    uniform_sample = (
        shiftrightunsigned(xxhash64(cast_to_long("seed"), cast_to_long("doc_id")), 11)
        / 2.0**53
    )
    return floor("rate") + (uniform_sample < col("rate") % 1).cast("long")


def _join_mix_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    join_key = coalesce(concat(lit("+"), "source"), lit(""))
    lookup_table = plan.withColumns(
        {"source_key": join_key, "uses": col("documents")}
    ).drop("source")
    return lookup(
        rows.withColumn("source_key", join_key),
        lookup_table,
        "source_key",
        "doc_id",
        "left",
    )
