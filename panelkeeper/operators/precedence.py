"""Resolve the latest delivery per key without retaining values that are already stored.

A *latest deliveries* table has two columns per source: ``<source>_seq`` and a ``<source>`` struct
with that delivery's values. Once the values are stored the struct is set to null, and only the
sequence number is kept for comparison with late-arriving rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, max_by, struct, when

from panelkeeper.functions.values import any_not_null
from panelkeeper.operators.frames import union_by_name
from panelkeeper.schemas import (
    KEY_COLUMNS,
    LATEST_DELIVERIES_SCHEMA,
    PANEL_SOURCES,
    ROSTER_COLUMNS,
)

# Number of pending sources per key. Parquet statistics can prune on a number but not on a struct.
PENDING_PRUNING_COLUMNS = {
    "waiting": " + ".join(
        f"CAST({source} IS NOT NULL AS BIGINT)" for source in PANEL_SOURCES
    )
}


def latest_by_source(deliveries: DataFrame) -> DataFrame:
    """Return each key's latest delivery per panel source, or nulls if it has only other sources."""
    aggregates = []
    for source, columns in PANEL_SOURCES.items():
        seq = when(col("source") == source, col("seq"))
        aggregates.append(F.max(seq).alias(f"{source}_seq"))
        aggregates.append(max_by(struct(*columns), seq).alias(source))
    return deliveries.groupBy(*KEY_COLUMNS).agg(*aggregates)


def merge_latest_deliveries(
    existing: DataFrame, incoming: DataFrame, roster: DataFrame
) -> DataFrame:
    """Merge two latest deliveries tables and add each key's latest ``roster`` row, if any.

    A source has values only if they still need to be stored: either they just arrived with the
    highest ``seq`` or they were already pending. ``before`` holds the key's state before the merge.
    Requires a single shuffle.
    """
    roster_rows = roster.select(
        *KEY_COLUMNS, "seq", struct(*ROSTER_COLUMNS).alias("roster")
    )
    combined = union_by_name(
        [existing.withColumn("before", _delivery_state()), incoming, roster_rows]
    )
    aggregates = []
    for source in PANEL_SOURCES:
        seq = col(f"{source}_seq")
        # Prefer the incoming row when seq is tied, so that a replay restores lost rows.
        priority = when(seq.isNotNull(), struct(seq, isnull("before")))
        aggregates += [
            F.max(seq).alias(f"{source}_seq"),
            max_by(source, priority).alias(source),
        ]
    return combined.groupBy(*KEY_COLUMNS).agg(
        *aggregates,
        max_by("roster", "seq").alias("roster"),
        F.max("before").alias("before"),
    )


def cells_to_store(merged: DataFrame) -> DataFrame:
    """Return the merged keys that have a roster row, with source values and ``has_<source>``."""
    flags = (col(source).isNotNull().alias(f"has_{source}") for source in PANEL_SOURCES)
    values = (f"{source}.*" for source in ("roster", *PANEL_SOURCES))
    return merged.filter("roster IS NOT NULL").select(*KEY_COLUMNS, *flags, *values)


def changed_delivery_state(merged: DataFrame) -> DataFrame:
    """Return the changed :func:`merge_latest_deliveries` rows to save once roster keys are stored."""
    pending_values = {
        source: when(isnull("roster"), col(source)) for source in PANEL_SOURCES
    }
    is_delivered = any_not_null(f"{source}_seq" for source in PANEL_SOURCES)
    is_changed = ~_delivery_state().eqNullSafe(col("before"))
    return merged.withColumns(pending_values).filter(is_delivered & is_changed)


def pending_deliveries(latest: DataFrame) -> DataFrame:
    """Return the key, ``source`` and ``seq`` of each delivery still waiting for a roster row."""
    pending_seqs = [
        when(col(source).isNotNull(), col(f"{source}_seq")).alias(source)
        for source in PANEL_SOURCES
    ]
    return latest.unpivot(list(KEY_COLUMNS), pending_seqs, "source", "seq").filter(
        "seq IS NOT NULL"
    )


def filter_pending(latest: DataFrame) -> DataFrame:
    """Keep the keys with pending values. ``latest`` must include ``PENDING_PRUNING_COLUMNS``."""
    candidates = latest.filter("waiting IS NULL OR waiting > 0")
    return candidates.filter(any_not_null(PANEL_SOURCES)).drop(*PENDING_PRUNING_COLUMNS)


def unpivot_to_deliveries(latest: DataFrame) -> DataFrame:
    """Unpivot pending values back into feed rows so they can be merged again."""
    return union_by_name(
        latest.filter(col(source).isNotNull()).select(
            *KEY_COLUMNS,
            lit(source).alias("source"),
            col(f"{source}_seq").alias("seq"),
            f"{source}.*",
        )
        for source in PANEL_SOURCES
    )


def clear_pending_values(latest: DataFrame) -> DataFrame:
    """Null out each source's values but keep its ``seq``, so older rows are still ignored."""
    null_structs = {
        name: lit(None).cast(LATEST_DELIVERIES_SCHEMA[name].dataType)
        for name in PANEL_SOURCES
    }
    return latest.withColumns(null_structs)


def _delivery_state() -> Column:
    """Return an array of each source's ``seq`` and whether its values are pending."""
    state_exprs = (
        f"{source}_seq, CAST({source} IS NOT NULL AS BIGINT)"
        for source in PANEL_SOURCES
    )
    return expr(f"array({', '.join(state_exprs)})")
