"""Deduplicate deliveries to one row per key.

All values come from the selected row, including nulls. These operators use aggregates rather than
ranking windows, so partial aggregation reduces even a heavily duplicated key to one row per task
before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, max_by, min_by, struct, when

from panelkeeper.schemas import KEY_COLUMNS

ColumnsBySource = Mapping[str, Sequence[str]]
_SelectorFn = Callable[[Column, Column | str], Column]


def keep_first(
    df: DataFrame, columns: Sequence[str], order: Column | str = "seq"
) -> DataFrame:
    """Return the key and ``columns`` of the earliest row for each key."""
    return _deduplicate_by_key(df, columns, order, min_by)


def keep_last(
    df: DataFrame, columns: Sequence[str], order: Column | str = "seq"
) -> DataFrame:
    """Return the key and ``columns`` of the latest row for each key."""
    return _deduplicate_by_key(df, columns, order, max_by)


def pivot_first_by_source(
    deliveries: DataFrame, columns_by_source: ColumnsBySource
) -> DataFrame:
    """Pivot deliveries to one row per key, using the earliest delivery from each source.

    ``has_<source>`` distinguishes an all-null delivery from a missing one.
    """
    return _pivot_by_source(deliveries, columns_by_source, min_by)


def pivot_last_by_source(
    deliveries: DataFrame, columns_by_source: ColumnsBySource
) -> DataFrame:
    """Pivot like :func:`pivot_first_by_source`, using the latest delivery from each source."""
    return _pivot_by_source(deliveries, columns_by_source, max_by)


def _deduplicate_by_key(
    df: DataFrame, columns: Sequence[str], order: Column | str, selector: _SelectorFn
) -> DataFrame:
    selected_row = selector(struct(*columns), order).alias("winner")
    return df.groupBy(*KEY_COLUMNS).agg(selected_row).select(*KEY_COLUMNS, "winner.*")


def _pivot_by_source(
    deliveries: DataFrame, columns_by_source: ColumnsBySource, selector: _SelectorFn
) -> DataFrame:
    aggregates, output_columns = [], []
    for source, columns in columns_by_source.items():
        matches_source = col("source") == source
        aggregates.append(bool_or(matches_source).alias(f"has_{source}"))
        aggregates.append(
            selector(struct(*columns), when(matches_source, col("seq"))).alias(source)
        )
        output_columns += [f"has_{source}", f"{source}.*"]
    return (
        deliveries.groupBy(*KEY_COLUMNS)
        .agg(*aggregates)
        .select(*KEY_COLUMNS, *output_columns)
    )
