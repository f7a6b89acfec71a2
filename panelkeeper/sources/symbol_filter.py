"""Predicate pushdown for symbol filters, so scans can use Parquet statistics and page indexes.

Stored files are sorted by date and symbol, so each page holds a narrow range of one day's symbols.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelkeeper.operators.frames import Symbols, filter_by_symbols

MAX_PUSHED_SYMBOLS = 100
# Spark pushes IN lists up to this size to Parquet as individual equality predicates. For a longer
# list, page indexes would use only its min and max.
_SYMBOLS_PER_PREDICATE = 10


def filter_symbols_with_pushdown(df: DataFrame, symbols: Symbols) -> DataFrame:
    """Filter by a list or DataFrame of symbols. ``None`` or an empty input selects all symbols.

    Up to ``MAX_PUSHED_SYMBOLS`` symbols are pushed down individually. More would match nearly every
    page between their min and max, so only those bounds are pushed down, followed by a join.
    """
    is_dataframe = isinstance(symbols, DataFrame)
    if is_dataframe:
        collected = [
            row.symbol for row in symbols.select("symbol").take(MAX_PUSHED_SYMBOLS + 1)
        ]
    else:
        collected = list(symbols or ())
    if not collected:
        return df
    distinct_symbols = sorted(set(collected) - {None})
    symbol_col = col("symbol")
    if len(collected if is_dataframe else distinct_symbols) <= MAX_PUSHED_SYMBOLS:
        offsets = range(0, len(distinct_symbols), _SYMBOLS_PER_PREDICATE)
        predicates = (
            symbol_col.isin(distinct_symbols[i : i + _SYMBOLS_PER_PREDICATE])
            for i in offsets
        )
        return df.filter(reduce(or_, predicates, lit(False)))
    bounds = (
        symbols.agg(F.min(symbol_col), F.max(symbol_col)).first()
        if is_dataframe
        else (distinct_symbols[0], distinct_symbols[-1])
    )
    return filter_by_symbols(df.filter(symbol_col.between(*map(lit, bounds))), symbols)
