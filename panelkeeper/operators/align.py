"""Align the feeds to the roster so that all three families have identical keys.

``plan`` is the sync plan: one row per day with a ``<family>_missing`` count per family.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, first, lit, struct, when

from panelkeeper.functions.dates import timestamp_ntz_literal
from panelkeeper.functions.values import is_true
from panelkeeper.operators.deliveries import (
    ColumnsBySource,
    pivot_first_by_source,
    keep_last,
)
from panelkeeper.operators.frames import (
    Symbols,
    normalize_symbols,
    filter_by_symbols,
    sort_merge_join,
    broadcast_join_days,
    union_by_name,
)
from panelkeeper.schemas import (
    ENDPOINT_COLUMNS,
    FAMILIES,
    FAMILY_COLUMNS,
    FAMILY_SOURCES,
    KEY_COLUMNS,
    ROSTER_COLUMNS,
    SHARE_COLUMNS,
)
from panelkeeper.session import checkpoint


def align_deliveries(
    base_df: DataFrame, deliveries: DataFrame, columns_by_source: ColumnsBySource
) -> DataFrame:
    """Left-join the first delivery per source onto each unique key of ``base_df``.

    Deliveries for other keys are dropped. Where a source has no delivery, its columns are null and
    ``has_<source>`` is false.
    """
    aligned = sort_merge_join(
        base_df, pivot_first_by_source(deliveries, columns_by_source), "left"
    )
    return aligned.fillna(False, [f"has_{source}" for source in columns_by_source])


def align_families(roster: DataFrame, bars: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per roster key with the columns of all families and a flag per source."""
    with_bars = align_deliveries(
        keep_last(roster, ROSTER_COLUMNS), bars, FAMILY_SOURCES["bar"]
    )
    return align_deliveries(with_bars, metrics, ENDPOINT_COLUMNS)


def merge_mv_basic(metrics: DataFrame, symbols: Symbols = None) -> DataFrame:
    """Merge the market-value and share-count endpoints. Empty or omitted ``symbols`` selects all.

    The feed is scanned once and deduplicated before the join with ``symbols``, so each symbol has
    at most one row per day.
    """
    first_deliveries = pivot_first_by_source(metrics, FAMILY_SOURCES["mv_basic"])
    filtered_metrics = checkpoint(
        filter_by_symbols(first_deliveries, normalize_symbols(symbols))
    )
    mktvalue_days = (
        filtered_metrics.filter("has_mktvalue")
        .selectExpr("date", "true AS day_has_mktvalue")
        .distinct()
    )
    return (
        broadcast_join_days(filtered_metrics, mktvalue_days, "left")
        .filter(_has_vendor_response("mv_basic", is_true("day_has_mktvalue")))
        .select(*KEY_COLUMNS, *FAMILY_COLUMNS["mv_basic"])
    )


def build_sync_cells(
    plan: DataFrame, aligned: DataFrame, expected: DataFrame, blocked: DataFrame
) -> DataFrame:
    """Return every key that a panel sync stores or records as absent, joined to its day's plan.

    These are the roster keys, plus the expected cells that the roster omits without explanation.
    """
    blocked_keys = blocked.select(*KEY_COLUMNS, lit(True).alias("is_blocked"))
    roster_cells = sort_merge_join(aligned, blocked_keys, "left").withColumn(
        "on_roster", lit(True)
    )
    unblocked_keys = sort_merge_join(
        expected.select(*KEY_COLUMNS), blocked_keys, "left"
    ).filter("is_blocked IS NULL")
    cells = sort_merge_join(roster_cells, unblocked_keys.select(*KEY_COLUMNS), "full")
    return broadcast_join_days(cells, plan).fillna(False, ["on_roster", "is_blocked"])


def build_roster_cells(plan: DataFrame, aligned: DataFrame) -> DataFrame:
    """Return the subset of :func:`build_sync_cells` that :func:`select_family_rows` needs.

    This requires no shuffle.
    """
    return broadcast_join_days(aligned, plan).withColumn("on_roster", lit(True))


def select_keys_and_flags(cells: DataFrame) -> DataFrame:
    """Keep only the keys and flags of :func:`build_sync_cells`, which suffice to record absences."""
    return cells.drop(
        *(column for columns in FAMILY_COLUMNS.values() for column in columns)
    )


def build_day_log(plan: DataFrame, cells: DataFrame) -> DataFrame:
    """Extend the plan with daily statistics for syncing ``cells``.

    A day without a roster is ``skipped``: there are no keys to align to, so no rows or absences are
    written and the day remains a gap. ``boundary_count`` counts a key once per family that lacks it.
    """
    roster_key_count = count_if("on_roster")
    day_has_mktvalue = is_true(bool_or("has_mktvalue"))
    # Which endpoint takes precedence is known only after aggregating the day, so sum both cases.
    absence_count = (
        when(roster_key_count == 0, 0)
        .when(day_has_mktvalue, F.sum(_new_absence_count(lit(True))))
        .otherwise(F.sum(_new_absence_count(lit(False))))
    )
    needed_flags = {family: _needs_family(family).cast("int") for family in FAMILIES}
    return (
        union_by_name([cells, plan])
        .groupBy(*plan.columns)
        .agg(
            sum(needed_flags.values()).alias("families"),
            (roster_key_count == 0).alias("skipped"),
            *(
                (roster_key_count * flag).alias(f"{family}_rows")
                for family, flag in needed_flags.items()
            ),
            (roster_key_count * sum(needed_flags.values())).alias("written_rows"),
            absence_count.alias("boundary_count"),
            day_has_mktvalue.alias("day_has_mktvalue"),
        )
    )


def select_family_rows(cells: DataFrame, day_log: DataFrame, family: str) -> DataFrame:
    """Return the rows to store in ``family``: every roster key on the days that need it."""
    df = cells.filter(_should_store_family(family))
    if family == "mv_basic":
        df = broadcast_join_days(df, day_log.select("date", "day_has_mktvalue"))
        has_response = _has_vendor_response(family, col("day_has_mktvalue"))
        df = df.withColumns(
            {name: when(has_response, col(name)) for name in SHARE_COLUMNS}
        )
    return df.select(*KEY_COLUMNS, *FAMILY_COLUMNS[family])


def entries(cells: DataFrame, day_log: DataFrame, as_of: datetime) -> DataFrame:
    """Build the entry to record for each key: a coverage flag per family and any absence ``reason``.

    A key is absent if it is not on the roster or a needed family did not return it. The panel sync
    does not look up the cause, so the reason is always ``boundary``.
    """
    synced_cells = broadcast_join_days(
        cells, day_log.filter("NOT skipped").select("date", "day_has_mktvalue")
    )
    return synced_cells.select(
        *KEY_COLUMNS,
        *(_should_store_family(family).alias(family) for family in FAMILIES),
        when(_new_absence_count(col("day_has_mktvalue")) > 0, "boundary").alias(
            "reason"
        ),
        timestamp_ntz_literal(as_of).alias("last_seen"),
    )


def merge_families(families: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key in any family, with all family columns and ``in_<family>`` flags.

    This needs a single shuffle, whereas chained full outer joins would reshuffle at every join.
    """
    unioned = union_by_name(
        df.select(*KEY_COLUMNS, struct(*FAMILY_COLUMNS[family]).alias(family))
        for family, df in families.items()
    )
    merged = unioned.groupBy(*KEY_COLUMNS).agg(
        *(first(family, ignorenulls=True).alias(family) for family in families)
    )
    flags = (col(family).isNotNull().alias(f"in_{family}") for family in families)
    return merged.select(*KEY_COLUMNS, *flags, *(f"{family}.*" for family in families))


def _needs_family(family: str) -> Column:
    return col(f"{family}_missing") > 0


def _should_store_family(family: str) -> Column:
    return col("on_roster") & _needs_family(family)


def _has_vendor_response(family: str, day_has_mktvalue: Column) -> Column:
    """Return whether the vendor delivered data for a key.

    ``mv_basic`` checks market values, falling back to share counts only on days that have none.
    """
    if family == "mv_basic":
        return when(day_has_mktvalue, col("has_mktvalue")).otherwise(col("has_basic"))
    return col(f"has_{family}")


def _new_absence_count(day_has_mktvalue: Column) -> Column:
    """Return the number of new absences for a key."""
    missing_family_count = sum(
        (_needs_family(family) & ~_has_vendor_response(family, day_has_mktvalue)).cast(
            "int"
        )
        for family in FAMILIES
    )
    on_roster = col("on_roster")
    return (
        when(col("is_blocked"), 0)
        .when(on_roster, missing_family_count)
        .when(~on_roster, 1)
    )
