"""Compact year partitions fragmented by appends or other writers into a few key-sorted files."""

from collections.abc import Mapping, Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from panelkeeper.operators.frames import union_by_name
from panelkeeper.operators.layout import year_layout_stats
from panelkeeper.session import run_concurrently
from panelkeeper.sources import key_ranges
from panelkeeper.sources.warehouse import Warehouse
from panelkeeper.sources.year_table import YearTable


def compact(warehouse: Warehouse, dry_run: bool = False) -> list[Row]:
    """Rewrite every year partition, in any table, that is unsorted or has too many files.

    Row contents and other partitions are unchanged, so a second run is a no-op. Partitions that
    this library produced in a single write are skipped without being read. Returns the layout
    stats of the fragmented partitions before compaction; a dry run only returns those stats.

    Raises ``ValueError`` if a row is in the wrong year partition, because moving it could
    overwrite a row in the correct one.
    """
    tables = warehouse.written_tables()
    candidate_years = {
        name: [
            year
            for year in table.written_years()
            if table.ordered_writes(year) not in (0, 1)
        ]
        for name, table in tables.items()
    }
    if not any(candidate_years.values()):
        return []
    year_stats = sorted(
        year_layout_stats(read_with_file_positions(tables, candidate_years)).collect()
    )
    if invalid_partitions := [
        f"{stats.table}/year={stats.year}"
        for stats in year_stats
        if stats.misfiled_rows
    ]:
        raise ValueError(f"rows of other years lie in {', '.join(invalid_partitions)}")
    fragmented = [stats for stats in year_stats if not _is_compact(stats)]
    if not dry_run:
        rewrites = (
            partial(_rewrite_fragmented_years, name, table, fragmented)
            for name, table in tables.items()
        )
        run_concurrently(warehouse.spark, rewrites)
    return fragmented


def read_with_file_positions(
    tables: Mapping[str, YearTable], years: Mapping[str, Sequence[int]] | None = None
) -> DataFrame:
    """Read the written rows of ``tables`` with file positions, optionally for given ``years``."""
    years = years or {name: table.written_years() for name, table in tables.items()}
    table_dfs = {
        name: table.read_as_filed(years[name]) for name, table in tables.items()
    }
    return union_by_name(
        df.withColumn("table", lit(name)) for name, df in table_dfs.items()
    )


def _is_compact(stats: Row) -> bool:
    return stats.is_sorted and stats.files <= ceil(
        stats.row_count / key_ranges.ROWS_PER_RANGE
    )


def _rewrite_fragmented_years(
    name: str, table: YearTable, fragmented: Sequence[Row]
) -> None:
    if years := {stats.year for stats in fragmented if stats.table == name}:
        df = table.read_years(years)
        table.overwrite(df, key_ranges.day_sizes(df))
