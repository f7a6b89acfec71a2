"""Column helpers for null handling, aggregation and reshaping."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)


def any_not_null(columns: Iterable[str]) -> Column:
    """Check whether at least one of the columns is non-null."""
    return expr(" OR ".join(f"{column} IS NOT NULL" for column in columns))


def is_true(flag: Column | str) -> Column:
    """Coalesce a nullable flag to false, for example after an outer join."""
    return coalesce(flag, lit(False))


def concat_distinct(column: Column | str) -> Column:
    """Aggregate the distinct values into a comma-separated string, in ascending order."""
    return array_join(sort_array(collect_set(column)).cast("array<string>"), ",")


def record(**fields: Column) -> Column:
    """Build a struct from named expressions."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def unpivot_measures(
    label_col: str, measures_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that unpivots several measures into one row per label.

    Each key of ``measures_by_label`` goes in ``label_col``, and each measure gets its own column.
    """
    return inline(
        array(
            *(
                record(**{label_col: lit(label)}, **measures)
                for label, measures in measures_by_label.items()
            )
        )
    )
