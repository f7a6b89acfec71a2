"""Date and wall-clock time expressions, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, time
from itertools import groupby, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    substring,
    when,
)

# YYYY-MM-DD. Year 0000 is rejected as invalid, although Spark would accept it.
_ISO_DATE_PREFIX_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Gaps of up to this many days, such as weekends, are too short to justify splitting a range.
_MAX_MERGED_GAP_DAYS = 4

# Inclusive start and end dates. None means unbounded.
DateRange = tuple[date | None, date | None]


def parse_exchange_date(timestamp_col: str) -> Column:
    """Parse the exchange date from a vendor timestamp, or return null if its date prefix is invalid.

    The UTC offset is ignored on purpose: parsed as an instant, midnight in Shanghai falls on the
    previous day in most session time zones.
    """
    date_prefix = substring(timestamp_col, 1, 10)
    return when(
        date_prefix.rlike(_ISO_DATE_PREFIX_PATTERN), date_prefix.try_cast("date")
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def combine_date_time(date_col: str, time_of_day: time) -> Column:
    """Combine ``date_col`` and ``time_of_day`` into a ``timestamp_ntz``."""
    offset = expr(f"INTERVAL '{time_of_day.isoformat()}' HOUR TO SECOND")
    return col(date_col).cast("timestamp_ntz") + offset


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, avoiding ``date_trunc``'s time zone conversion."""
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp_col))


def seconds_since_midnight(date_col: str, timestamp_col: str) -> Column:
    """Return whole seconds from the start of ``date_col`` to a ``timestamp_ntz``, negative if earlier."""
    days = datediff(col(timestamp_col).cast("date"), date_col).cast("long")
    return (
        (days * 24 + hour(timestamp_col)) * 60 + minute(timestamp_col)
    ) * 60 + second(timestamp_col)


def in_date_range(start: date | None, end: date | None) -> Column:
    """Check whether ``date`` is between ``start`` and ``end`` inclusive. None means unbounded.

    The predicate is built as SQL text because PySpark date literals fail before the year 1000,
    and malformed timestamps can contain such dates.
    """
    return in_date_ranges([(start, end)])


def in_date_ranges(ranges: Iterable[DateRange]) -> Column:
    """Check whether ``date`` falls in any of ``ranges``."""
    predicates = (
        " AND ".join(
            f"date {op} DATE'{bound}'"
            for op, bound in zip((">=", "<="), bounds)
            if bound
        )
        for bounds in ranges
    )
    return expr(
        " OR ".join(f"({predicate or 'true'})" for predicate in predicates) or "false"
    )


def in_years(years: Iterable[int]) -> Column:
    """Check whether ``date`` falls in ``years``, using ranges to allow Parquet predicate pushdown."""
    ranges = []
    for _, group in groupby(enumerate(sorted(years)), lambda item: item[1] - item[0]):
        consecutive_years = [year for _, year in group]
        ranges.append(
            (date(consecutive_years[0], 1, 1), date(consecutive_years[-1], 12, 31))
        )
    return in_date_ranges(ranges)


def in_dates(dates: Iterable[date]) -> Column:
    """Check whether ``date`` is in ``dates``, using one JVM call instead of one per date."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return expr(f"date IN ({literals})" if literals else "false")


def get_covering_ranges(dates: Iterable[date], most: int = 32) -> list[DateRange]:
    """Return up to ``most`` ranges that cover all ``dates``, split at the largest gaps."""
    dates = sorted(dates)
    gaps = [
        gap for gap in pairwise(dates) if (gap[1] - gap[0]).days > _MAX_MERGED_GAP_DAYS
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: most - 1]
    bounds = sorted(
        [*dates[:1], *(day for gap in largest_gaps for day in gap), *dates[-1:]]
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))
