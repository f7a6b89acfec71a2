"""Backfill null-padded stored rows for which the vendor has since delivered values."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelkeeper.functions.values import any_not_null
from panelkeeper.operators.deliveries import pivot_last_by_source
from panelkeeper.operators.frames import sort_merge_join, build_join_prefilter
from panelkeeper.schemas import FAMILY_COLUMNS, FAMILY_SOURCES, KEY_COLUMNS


def compute_refilled_rows(
    stored: DataFrame, deliveries: DataFrame, family: str
) -> DataFrame:
    """Return the null-padded rows of ``family`` that can be backfilled, with their new values.

    Each source's columns come from its latest delivery with any non-null value, so a later all-null
    delivery does not mask real data. Roster columns are preserved.
    """
    sources = FAMILY_SOURCES[family]
    value_cols = [column for columns in sources.values() for column in columns]
    padded = stored.filter(~any_not_null(value_cols)).drop(*value_cols)
    has_value = reduce(
        or_,
        (
            (col("source") == source) & any_not_null(columns)
            for source, columns in sources.items()
        ),
    )
    latest_values = pivot_last_by_source(
        deliveries.filter(has_value).transform(build_join_prefilter(padded)), sources
    )
    return sort_merge_join(padded, latest_values, "inner").select(
        *KEY_COLUMNS, *FAMILY_COLUMNS[family]
    )
