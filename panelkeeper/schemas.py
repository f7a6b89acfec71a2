"""Column groups and fixed schemas of the feeds, the stored datasets and the ledgers.

A *cell* is one ``(date, symbol)`` key. A *source* is one type of vendor response. A *dataset* is
either one of the three aligned *families* or an *asset class* of the older, bars-only layout.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY_COLUMNS = ("date", "symbol")

# Vendor field names. Prices, amounts and market values are in yuan; volumes and share counts
# are in shares; turnover and dividend yield are percentages.
PRICE_COLUMNS = ("open", "high", "low", "close")
TRADE_COLUMNS = (*PRICE_COLUMNS, "volume", "amount")
BAR_COLUMNS = (*TRADE_COLUMNS, "pre_close")
FLAG_COLUMNS = ("is_suspended", "is_st")
ROSTER_COLUMNS = (
    "upper_limit",
    "lower_limit",
    "adj_factor",
    "turn_rate",
    *FLAG_COLUMNS,
)
MARKET_VALUE_COLUMNS = ("tot_mv", "a_mv")
SHARE_COLUMNS = ("turnrate", "ttl_shr", "circ_shr")
RATIO_COLUMNS = ("pe_ttm", "pe_ttm_cut", "pb_mrq", "ps_ttm", "pcf_ttm_oper", "dy_ttm")
DIVIDEND_COLUMNS = ("cash_div", "share_div_ratio")

# The columns populated by each of the three sources that share the metric feed.
ENDPOINT_COLUMNS = {
    "mktvalue": MARKET_VALUE_COLUMNS,
    "basic": SHARE_COLUMNS,
    "valuation": RATIO_COLUMNS,
}

FAMILY_COLUMNS = {
    "bar": (*TRADE_COLUMNS, *ROSTER_COLUMNS),
    "mv_basic": (*MARKET_VALUE_COLUMNS, *SHARE_COLUMNS),
    "valuation": RATIO_COLUMNS,
}
# Each family's columns, grouped by source. The remaining bar columns come from the roster.
FAMILY_SOURCES = {
    "bar": {"bar": TRADE_COLUMNS},
    "mv_basic": {"mktvalue": MARKET_VALUE_COLUMNS, "basic": SHARE_COLUMNS},
    "valuation": {"valuation": RATIO_COLUMNS},
}
PANEL_SOURCES = FAMILY_SOURCES["bar"] | ENDPOINT_COLUMNS
FAMILIES = tuple(FAMILY_COLUMNS)
STOCK = "stock"
ASSET_CLASSES = (STOCK, "index", "etf")
DATASETS = (*FAMILIES, *ASSET_CLASSES)

# Absence reasons with no supporting evidence. These keys are retried, audited and reviewed sooner.
UNEXPLAINED_REASONS = ("anomaly", "unknown")

_STORED_COLUMNS = (
    *BAR_COLUMNS,
    *ROSTER_COLUMNS,
    *MARKET_VALUE_COLUMNS,
    *SHARE_COLUMNS,
    *RATIO_COLUMNS,
)
_TEXT_COLUMNS = ("symbol", "sec_name", "notice", "file_name")
_LABEL_COLUMNS = ("dataset", "feed", "endpoint", "outcome", "reason", "status")
_RAW_TIMESTAMP_COLUMNS = (
    "bob",
    "trade_date",
    "created_at",
    "listed_date",
    "delisted_date",
)
_COLUMN_TYPES = {
    "date": DateType(),
    "run_no": IntegerType(),
    **dict.fromkeys(
        (*_TEXT_COLUMNS, *_LABEL_COLUMNS, *_RAW_TIMESTAMP_COLUMNS), StringType()
    ),
    **dict.fromkeys(("seq", "attempts", "row_no"), LongType()),
    **dict.fromkeys(("received_at", "last_seen"), TimestampNTZType()),
    **dict.fromkeys((*_STORED_COLUMNS, *DIVIDEND_COLUMNS), DoubleType()),
    **dict.fromkeys(FLAG_COLUMNS, BooleanType()),
}


def build_schema(*columns: str, **type_overrides: DataType) -> StructType:
    """Build a schema for ``columns``, using default types unless given in ``type_overrides``."""
    column_types = _COLUMN_TYPES | type_overrides
    return StructType([StructField(name, column_types[name]) for name in columns])


def dataset_columns(dataset: str) -> tuple[str, ...]:
    """Return a family's value columns; any other name is treated as an asset class."""
    return FAMILY_COLUMNS.get(dataset, BAR_COLUMNS)


def dataset_schema(dataset: str) -> StructType:
    """Return the storage schema of a family or asset class."""
    return build_schema(*KEY_COLUMNS, *dataset_columns(dataset))


@dataclass(frozen=True)
class Feed:
    """A raw vendor table, ordered by ``seq``. ``stamp`` names its string event-time column."""

    name: str
    stamp: str
    schema: StructType


def _feed(
    name: str, time_column: str, *value_columns: str, **type_overrides: DataType
) -> Feed:
    return Feed(
        name,
        time_column,
        build_schema(
            "seq",
            "symbol",
            time_column,
            *value_columns,
            "received_at",
            **type_overrides,
        ),
    )


ROSTER_FEED = _feed("roster_feed", "trade_date", "pre_close", *ROSTER_COLUMNS)
BAR_FEED = _feed("bar_feed", "bob", *BAR_COLUMNS)
METRIC_FEED = _feed(
    "metric_feed",
    "trade_date",
    "endpoint",
    *MARKET_VALUE_COLUMNS,
    *SHARE_COLUMNS,
    *RATIO_COLUMNS,
)
STATUS_FEED = _feed(
    "status_feed", "trade_date", "is_suspended", is_suspended=IntegerType()
)
DIVIDEND_FEED = _feed("dividend_feed", "created_at", *DIVIDEND_COLUMNS, "notice")
FEEDS = (ROSTER_FEED, BAR_FEED, METRIC_FEED, STATUS_FEED, DIVIDEND_FEED)

INSTRUMENTS_SCHEMA = build_schema("symbol", "sec_name", "listed_date", "delisted_date")
TRADING_DAYS_SCHEMA = build_schema("date")
CELLS_SCHEMA = build_schema(*KEY_COLUMNS)
NO_DATA_SCHEMA = build_schema(*KEY_COLUMNS, "reason", "last_seen")
SUSPECTS_SCHEMA = build_schema(
    *KEY_COLUMNS, "attempts", "status", "reason", "last_seen"
)
RETRY_LOG_SCHEMA = build_schema("seq", "run_no", *SUSPECTS_SCHEMA.names)
BAR_OUTCOMES_SCHEMA = build_schema(
    *KEY_COLUMNS, "outcome", "reason", "attempts", *BAR_COLUMNS
)
LEGACY_BARS_SCHEMA = build_schema(
    "file_name", "row_no", "symbol", "date", *BAR_COLUMNS, date=TimestampNTZType()
)

# The highest seq per key and source, plus that delivery's values, buffered until they are stored.
LATEST_DELIVERIES_SCHEMA = StructType(
    [
        *CELLS_SCHEMA,
        *(StructField(f"{source}_seq", LongType()) for source in PANEL_SOURCES),
        *(
            StructField(source, build_schema(*columns))
            for source, columns in PANEL_SOURCES.items()
        ),
    ]
)

# A snapshot stores all datasets in one flat table and their coverage in another.
FLAT_COVERAGE_SCHEMA = build_schema("dataset", *KEY_COLUMNS)
FLAT_STORE_SCHEMA = build_schema("dataset", *KEY_COLUMNS, *_STORED_COLUMNS)
