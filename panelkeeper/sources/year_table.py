"""A Parquet table with unique keys, partitioned by year.

Within a partition, reading the files in name order yields rows in key order. Each file name is
prefixed with the earliest date its write could contain, so appended files sort after older ones::

    year=2025/part-from0101-00000-<id>.parquet   the last full rewrite of the partition,
    year=2025/part-from0101-00001-<id>.parquet   one file per key range
    year=2025/part-from0314-00000-<id>.parquet   an append starting on 14 March
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import MAXYEAR, MINYEAR, date
from hashlib import blake2b
from secrets import randbits

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lead, lit
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from panelkeeper.functions.dates import (
    get_covering_ranges,
    in_dates,
    in_date_range,
    in_date_ranges,
    in_years,
)
from panelkeeper.functions.values import is_true
from panelkeeper.operators.differences import find_missing_or_changed_rows
from panelkeeper.operators.frames import (
    conform_to_schema,
    create_literal_df,
    union_by_name,
)
from panelkeeper.schemas import KEY_COLUMNS
from panelkeeper.sources.files import list_data_files, list_partition_values
from panelkeeper.sources.key_ranges import DaySizes, KeyRanges, day_sizes
from panelkeeper.sources.scratch import staged

# After this many appends (about a month of trading days), the next write compacts the partition.
MAX_APPENDS = 20
# Diffing this many days against the table reads about a twelfth as much as rewriting a partition.
MAX_COMPARED_DAYS = 20
_ALL_YEARS = range(MINYEAR, MAXYEAR + 1)
_YEAR_START_MMDD = "0101"
# Spark appends the task number and a UUID shared by all files from the same write.
_ORDERED_FILE_PATTERN = re.compile(
    r"part-from(?P<first_day>[0-9]{4})-[0-9]{5}-(?P<write>[0-9a-f-]{36})"
)
# A single-symbol read decodes about two Parquet pages per day. The bounds are in rows per page.
_PAGES_PER_DAY = 32
_SMALLEST_PAGE = 128
_LARGEST_PAGE = 20_000


def collect_dates(rows: DataFrame) -> set[date]:
    """Collect the distinct dates in ``rows``: at most a few thousand, regardless of row count."""
    return set(rows.agg(collect_set("date")).first()[0])


@dataclass(frozen=True)
class YearTable:
    """A year-partitioned table whose reads and writes access only the relevant partitions.

    Rewrites use Spark's dynamic partition overwrite. Old files stay in place until the job commits,
    so a write may read its own table and any task can be retried. Concurrent writers are not
    supported, and a DataFrame read before a write must not be used after it.

    A write materializes its input in a staging table and counts the rows per day. If the input is
    already materialized, pass its per-day row counts as ``sizes`` to skip that copy.

    Attributes:
        seed: fallback rows for years that have not been written yet. This gives a job a
            copy-on-write view of a large table, so it only pays for the years it modifies.
        probes: derived integer columns (name to SQL expression), stored only so that their Parquet
            statistics enable data skipping in :meth:`read_probed`. They are null in the seed and
            in older files.
        is_read_by_symbol: split each day into many pages so that page indexes can skip symbols.
    """

    spark: SparkSession
    path: str
    schema: StructType
    seed: DataFrame | None = None
    key: tuple[str, ...] = KEY_COLUMNS
    probes: Mapping[str, str] = field(default_factory=dict)
    is_read_by_symbol: bool = False

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read rows from ``start`` to ``end`` inclusive. A missing table is treated as empty."""
        first_year = start.year if start else MINYEAR
        last_year = end.year if end else MAXYEAR
        return self._scan(range(first_year, last_year + 1)).filter(
            in_date_range(start, end)
        )

    def read_on(self, dates: Collection[date]) -> DataFrame:
        """Read rows for the given dates, scanning only the partitions that contain them."""
        return self._scan(_distinct_years(dates)).filter(in_dates(dates))

    def read_around(self, dates: Collection[date]) -> DataFrame:
        """Read the given dates plus any short gaps between them, to keep the query plan small."""
        return self._scan(_distinct_years(dates)).filter(
            in_date_ranges(get_covering_ranges(dates))
        )

    def read_years(self, years: set[int]) -> DataFrame:
        """Read rows for the given years."""
        return self._scan(years).filter(in_years(years))

    def read_as_filed(self, years: Collection[int]) -> DataFrame:
        """Read written rows with their location: ``year``, ``file_name`` and ``row_index``."""
        read_schema = StructType([*self.schema, StructField("year", IntegerType())])
        partition_paths = [
            self._folder(year) for year in self.written_years() if year in years
        ]
        if not partition_paths:
            empty_df = create_literal_df(self.spark, [], read_schema)
            return empty_df.selectExpr("*", "'' AS file_name", "0L AS row_index")
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )
        return df.select("*", "_metadata.file_name", "_metadata.row_index")

    def read_probed(self) -> DataFrame:
        """Read all rows, including the data-skipping columns defined in ``probes``."""
        probe_schema = StructType(
            [StructField(name, LongType()) for name in self.probes]
        )
        return union_by_name(
            [
                self._scan(_ALL_YEARS, *probe_schema),
                create_literal_df(self.spark, [], probe_schema),
            ]
        )

    def written_years(self) -> list[int]:
        """List the years that have a partition directory, in ascending order."""
        return list_partition_values(self.spark, self.path, "year")

    def ordered_writes(self, year: int) -> int | None:
        """Count the writes in a partition, or return ``None`` if file order is not guaranteed."""
        matches = [
            _ORDERED_FILE_PATTERN.match(name)
            for name in list_data_files(self.spark, self._folder(year))
        ]
        return len({match["write"] for match in matches}) if all(matches) else None

    def versions(self, dates: Collection[date]) -> dict[date, int]:
        """Return a per-date digest of the files that may contain its rows, without opening them."""
        years = _distinct_years(dates)
        seed_digests = {
            _YEAR_START_MMDD: (
                0 if self.seed is None else _digest(self.seed.semanticHash())
            )
        }
        digests_by_year = dict.fromkeys(years, seed_digests)
        for year in years.intersection(self.written_years()):
            files_by_start = defaultdict(list)
            for name, metadata in list_data_files(
                self.spark, self._folder(year)
            ).items():
                match = _ORDERED_FILE_PATTERN.match(name)
                files_by_start[
                    match["first_day"] if match else _YEAR_START_MMDD
                ].append((name, metadata))
            digests_by_year[year] = {
                first_day: _digest(files) for first_day, files in files_by_start.items()
            }
        return {
            day: _digest(
                [
                    v
                    for first_day, v in digests_by_year[day.year].items()
                    if first_day <= _format_mmdd(day)
                ]
            )
            for day in dates
        }

    def without_unchanged_days(
        self, rows: DataFrame, sizes: DaySizes
    ) -> tuple[DataFrame, DaySizes]:
        """Drop days with no new or changed rows from the materialized ``rows`` and ``sizes``.

        The comparison is an exact join, which is only worthwhile if it is much cheaper than the
        rewrite it may avoid. Years with more than ``MAX_COMPARED_DAYS`` incoming days are therefore
        passed through without comparison.
        """
        days_per_year = Counter(day.year for day in sizes)
        compared_dates = {
            day for day in sizes if days_per_year[day.year] <= MAX_COMPARED_DAYS
        }
        if (
            not compared_dates
            or (existing_df := self.read_on(compared_dates)).isEmpty()
        ):
            return rows, sizes
        incoming_df = conform_to_schema(rows, self.schema).filter(
            in_dates(compared_dates)
        )
        unchanged_dates = compared_dates - collect_dates(
            find_missing_or_changed_rows(incoming_df, existing_df)
        )
        remaining_sizes = {
            day: size for day, size in sizes.items() if day not in unchanged_dates
        }
        return rows.filter(~in_dates(unchanged_dates)), remaining_sizes

    def upsert(self, rows: DataFrame, sizes: DaySizes | None = None) -> None:
        """Upsert rows with unique keys, fully replacing any existing row with the same key.

        Rows that only extend a partition, such as a daily increment, are appended without a
        rewrite until the partition reaches ``MAX_APPENDS`` and is due for compaction.
        """
        with self.sized(rows, sizes) as (rows, sizes):
            if sizes and self._can_append(sizes):
                self._write(
                    KeyRanges.of(rows, sizes).deal(rows), sizes, append_from=min(sizes)
                )
            else:
                self.apply_changes(rows, lit(False), upserted=sizes, removed={})

    def apply_changes(
        self,
        rows: DataFrame,
        delete_condition: Column,
        upserted: DaySizes,
        removed: DaySizes,
    ) -> None:
        """Delete the keys of rows matching ``delete_condition`` and upsert the rest in one rewrite.

        ``upserted`` and ``removed`` are the per-day row counts of each kind of change. Range
        partitioning for the write co-locates each key's old and new row, so no join is needed.
        """
        affected_years = _distinct_years({*upserted, *removed})
        non_empty_years = _distinct_years(upserted)
        if not affected_years:
            return
        existing_df = self.read_years(affected_years)
        sizes = Counter(upserted) + Counter(removed)
        if self.seed is not None or affected_years.intersection(self.written_years()):
            sizes += day_sizes(existing_df)
        old_df = existing_df.selectExpr("*", "false AS is_new", "false AS is_removal")
        combined_df = old_df.union(
            rows.select(*self.schema.names, lit(True), delete_condition)
        )
        key_window = Window.partitionBy("year", *self.key, "range").orderBy("is_new")
        merged_df = (
            _with_year(KeyRanges.of(combined_df, sizes).deal(combined_df))
            .withColumn("successor", lead("is_new").over(key_window))
            .filter("successor IS NULL AND NOT is_removal")
        )
        if non_empty_years != affected_years:
            non_empty_years = _distinct_years(collect_dates(merged_df))
        if non_empty_years:
            self._write(merged_df, sizes)
        self.clear(affected_years - non_empty_years)

    def overwrite(self, rows: DataFrame, sizes: DaySizes | None = None) -> None:
        """Overwrite every year partition present in ``rows``, which must have unique keys."""
        with self.sized(rows, sizes) as (rows, sizes):
            self._write(KeyRanges.of(rows, sizes).deal(rows), sizes)

    def clear(self, years: Collection[int]) -> None:
        """Truncate the given year partitions, which dynamic partition overwrite cannot do."""
        for year in years:
            _with_file_basename(self._nothing().write, _YEAR_START_MMDD).mode(
                "overwrite"
            ).parquet(self._folder(year))

    def delete_where(self, condition: Column, sizes: DaySizes | None = None) -> int:
        """Delete and count rows matching ``condition``. ``sizes`` gives their per-day counts."""
        deleted_sizes = (
            day_sizes(self.read().filter(condition))
            if sizes is None
            else Counter(sizes)
        )
        if deleted_sizes:
            existing_df = self.read_years(_distinct_years(deleted_sizes))
            if remaining_sizes := day_sizes(existing_df) - deleted_sizes:
                self.overwrite(existing_df.filter(~is_true(condition)), remaining_sizes)
            self.clear(
                _distinct_years(deleted_sizes) - _distinct_years(remaining_sizes)
            )
        return deleted_sizes.total()

    @contextmanager
    def sized(
        self, rows: DataFrame, sizes: DaySizes | None
    ) -> Iterator[tuple[DataFrame, DaySizes]]:
        """Yield ``rows`` projected to the table's columns, along with their per-day row counts.

        If ``sizes`` is ``None``, the rows are staged and counted first.
        """
        rows = rows.select(*self.schema.names)
        if sizes is not None:
            yield rows, sizes
            return
        with staged(self.spark, rows) as staged_df:
            yield staged_df, day_sizes(staged_df)

    def _folder(self, year: int) -> str:
        return f"{self.path}/year={year:d}"

    def _nothing(self) -> DataFrame:
        return create_literal_df(self.spark, [], self.schema)

    def _scan(self, years: Collection[int], *extra: StructField) -> DataFrame:
        """Read a superset of the rows in ``years``.

        Partitions are read by path because a partition filter would list all other years first.
        """
        written_years = self.written_years()
        partition_paths = [
            self._folder(year) for year in written_years if year in years
        ]
        dfs = []
        if partition_paths:
            reader = self.spark.read.schema(StructType([*self.schema, *extra]))
            dfs.append(reader.parquet(*partition_paths))
        if self.seed is not None and len(partition_paths) < len(years):
            dfs.append(
                self.seed.filter(~in_years(written_years))
                if written_years
                else self.seed
            )
        return union_by_name(dfs or [self._nothing()])

    def _can_append(self, dates: Collection[date]) -> bool:
        """Check that ``dates`` follow all rows of one sorted partition not due for compaction."""
        min_date = min(dates)
        return (
            min_date.year == max(dates).year
            and self.ordered_writes(min_date.year) in range(1, MAX_APPENDS + 1)
            and self.read(min_date, date(min_date.year, 12, 31)).isEmpty()
        )

    def _write(
        self,
        partitioned_df: DataFrame,
        sizes: DaySizes,
        append_from: date | None = None,
    ) -> None:
        probe_exprs = (
            f"{expression} AS {name}" for name, expression in self.probes.items()
        )
        output_df = _with_year(partitioned_df).selectExpr(
            *self.schema.names, *probe_exprs, "year"
        )
        writer = output_df.sortWithinPartitions("year", *self.key).write.partitionBy(
            "year"
        )
        if self.is_read_by_symbol:
            rows_per_page = max(
                max(sizes.values(), default=0) // _PAGES_PER_DAY, _SMALLEST_PAGE
            )
            writer.option(
                "parquet.page.row.count.limit", min(rows_per_page, _LARGEST_PAGE)
            )
        (
            _with_file_basename(
                writer, _format_mmdd(append_from) if append_from else _YEAR_START_MMDD
            )
            .mode("append" if append_from else "overwrite")
            .option("partitionOverwriteMode", "dynamic")
            # With the default attempt ID, an append would also commit task output from a crashed run.
            .option("mapreduce.job.application.attempt.id", randbits(31))
            .parquet(self.path)
        )


def _with_file_basename(writer: DataFrameWriter, first_day: str) -> DataFrameWriter:
    return writer.option("mapreduce.output.basename", f"part-from{first_day}")


def _format_mmdd(day: date) -> str:
    return f"{day.month:02}{day.day:02}"


def _digest(value: object) -> int:
    return int.from_bytes(
        blake2b(repr(value).encode(), digest_size=8).digest(), signed=True
    )


def _with_year(rows: DataFrame) -> DataFrame:
    return rows if "year" in rows.columns else rows.withColumn("year", F.year("date"))


def _distinct_years(dates: Collection[date]) -> set[int]:
    return {day.year for day in dates}
