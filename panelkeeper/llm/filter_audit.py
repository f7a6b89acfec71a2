"""Audit how document filters interact under every ordering, in a single pass over the corpus.

Filters are modelled as players in a cooperative game. The value of a coalition, encoded as a
bitmask, is the number of documents that fail any of its filters. A filter's marginal contribution
at a step is the difference between two coalition values, and its Shapley value is the difference
between two potentials (Hart and Mas-Colell, 1989), so no ordering is ever run on the documents.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    factorial,
    from_json,
    inline,
    lit,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from panelkeeper.llm.tables import cast_to_long, lookup, null_to_empty, stored

# Output size grows factorially: seven filters already produce 35,280 rows per part.
MAX_FILTERS = 7

_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, earlier: int, own: int>>"


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return metrics for the ``filter`` at each corpus ``part``, ``filter_order`` and ``step``.

    ``filters`` maps names to predicates that are true when a row fails. ``filter_order`` joins the
    names with ``separator``. All metrics are row counts within the part:

    * ``kept`` and ``removed``: rows remaining after the step, and rows removed by it;
    * ``redundant``: rows that fail the filter but were already removed by an earlier one;
    * ``unique_fails``: rows that fail only this filter;
    * one column per entry in ``losses``: rows removed by the step that match its predicate;
    * ``shapley``: rows removed by the filter, summed over all orderings.

    Null predicates are treated as false and a null part as the empty string. Duplicate rows are
    counted separately, empty input returns no rows, and unreferenced columns are ignored. Tasks
    pre-aggregate by part and failure pattern, so a large part does not become a hot key.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} filters")
    losses, full_mask = losses or {}, 2 ** len(filters) - 1
    games = build_coalition_games(
        docs, list(filters.values()), part, list(losses.values())
    )
    removed = col("removed")
    potentials = col("potentials")
    filter_mask = col("own")
    applied_mask = col("earlier") + filter_mask
    others_mask = full_mask - filter_mask

    def marginal_contribution(game: Column) -> Column:
        return game[applied_mask] - game[col("earlier")]

    return (
        games.withColumn("potentials", compute_scaled_potentials(removed, len(filters)))
        .select("*", inline(_build_filter_steps(list(filters), separator)))
        .select(
            "part",
            "filter_order",
            "step",
            (col("documents") - removed[applied_mask]).alias("kept"),
            marginal_contribution(removed).alias("removed"),
            (removed[filter_mask] - marginal_contribution(removed)).alias("redundant"),
            (removed[full_mask] - removed[others_mask]).alias("unique_fails"),
            *(
                marginal_contribution(col("lost")[i]).alias(name)
                for i, name in enumerate(losses)
            ),
            (potentials[full_mask] - len(filters) * potentials[others_mask]).alias(
                "shapley"
            ),
            "filter",
        )
    )


def build_coalition_games(
    docs: DataFrame,
    filters: Sequence[Column],
    part: Column | None,
    losses: Sequence[Column],
) -> DataFrame:
    """Count ``documents`` per ``part``, with ``removed`` and ``lost`` counts for each coalition."""
    failure_mask = sum(
        when(predicate, 1 << bit).otherwise(0) for bit, predicate in enumerate(filters)
    )
    part_key = lit("") if part is None else coalesce(part.cast("string"), lit(""))
    metrics = [lit(True), *losses]
    counts = array(*(count_if(col("kinds")[i]) for i in range(len(metrics))))
    patterns_df = (
        docs.select(
            part_key.alias("part"),
            failure_mask.alias("failed"),
            array(*metrics).alias("kinds"),
        )
        .groupBy("part", "failed")
        .agg(counts.alias("counts"))
        .groupBy("part")
        .agg(
            F.sum(col("counts")[0]).alias("documents"),
            collect_list(struct("failed", "counts")).alias("patterns"),
        )
    )

    def build_game(metric_index: int) -> Column:
        def coalition_value(coalition: Column) -> Column:
            matches = F.filter(
                "patterns", lambda pattern: pattern.failed.bitwiseAND(coalition) != 0
            )
            return aggregate(
                matches, expr("0L"), lambda acc, x: acc + x.counts[metric_index]
            )

        return transform(sequence(lit(0), lit(2 ** len(filters) - 1)), coalition_value)

    removed, *lost = map(build_game, range(len(metrics)))
    return patterns_df.select(
        "part", "documents", removed.alias("removed"), array(*lost).alias("lost")
    )


def compute_scaled_potentials(game: Column, num_players: int) -> Column:
    """Compute each coalition's potential, scaled by the factorial of its size to stay an integer.

    A potential is the sum of the coalition's value and its leave-one-out potentials, divided by
    its size. Subsets have smaller bitmasks, so one ascending pass evaluates the recurrence.
    """
    player_masks = [1 << bit for bit in range(num_players)]

    def append_potential(acc: Column, coalition: Column) -> Column:
        subset_potentials = (
            when(coalition.bitwiseAND(mask) != 0, acc[coalition - mask]).otherwise(0)
            for mask in player_masks
        )
        scaled_value = factorial(bit_count(coalition) - 1) * game[coalition]
        return array_append(acc, sum(subset_potentials, scaled_value))

    initial = array(lit(0)).cast("array<bigint>")
    return aggregate(
        sequence(lit(1), lit(2**num_players - 1)), initial, append_potential
    )


def flag_exact_duplicates(docs: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Return ``doc_id``, ``metrics`` and ``is_copy``, which is true if a lower ID has equal text.

    Texts are scanned once regardless of length, and only their SHA-256 digests are shuffled. Null
    text is treated as empty. Rows with a null ID are never flagged and never cause another row to
    be flagged. Repeated rows with the same ID are not duplicates of each other.
    """
    metrics_struct = struct(
        *(value.alias(name) for name, value in metrics.items())
    ).alias("measured")
    digest = unhex(sha2(null_to_empty("text"), 256)).alias("digest")
    hashed_df = stored(docs.select(cast_to_long("doc_id"), digest, metrics_struct))
    groups = hashed_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("uses")
    )
    joined_df = lookup(
        hashed_df, stored(groups.filter(col("uses") > 1)), "digest", "doc_id", "left"
    )
    is_copy = coalesce(col("doc_id") > col("first"), lit(False))
    return joined_df.select("doc_id", "measured.*", is_copy.alias("is_copy"))


def _build_filter_steps(names: Sequence[str], separator: str) -> Column:
    """Build an array of all steps in all orderings, with current and preceding filter bitmasks."""
    steps = [
        {
            "filter_order": separator.join(names[bit] for bit in order),
            "step": position + 1,
            "filter": names[filter_index],
            "earlier": sum(1 << bit for bit in order[:position]),
            "own": 1 << filter_index,
        }
        for order in permutations(range(len(names)))
        for position, filter_index in enumerate(order)
    ]
    return from_json(lit(json.dumps(steps)), _STEPS_SCHEMA)
