"""Column expressions that parse, validate and classify security symbols."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, split_part, substring, when

# Shanghai and Shenzhen A-shares. Four prefixes and four free digits allow 40,000 symbols, which
# bounds the size of every table that has one row per A-share.
A_SHARE_PATTERN = r"\A(SHSE\.(60|68)|SZSE\.(00|30))[0-9]{4}\z"

# Stock code prefixes for each listing board.
BOARD_PREFIXES = {"main": ("60", "00"), "star": ("68",), "chinext": ("30",)}
OTHER_BOARD = "other"

_WELL_FORMED_PATTERN = r"\A[A-Z]{4}\.[0-9]{6}\z"


def is_a_share(symbol_col: str = "symbol") -> Column:
    """Check whether the full symbol matches an A-share, excluding B-shares, indexes and funds."""
    return col(symbol_col).rlike(A_SHARE_PATTERN)


def extract_stock_code(symbol_col: str = "symbol") -> Column:
    """Extract an A-share's six-digit code as an integer. The two exchanges use disjoint ranges."""
    return substring(symbol_col, -6, 6).try_cast("int")


def is_valid_symbol(symbol_col: str = "symbol") -> Column:
    """Check whether the full symbol is a four-letter exchange, a dot and a six-digit code."""
    return col(symbol_col).rlike(_WELL_FORMED_PATTERN)


def board(symbol_col: str = "symbol") -> Column:
    """Derive the listing board from the stock code prefix, ignoring the exchange."""
    prefix = substring(split_part(symbol_col, lit("."), lit(2)), 1, 2)
    matches = (
        when(prefix.isin(*prefixes), name) for name, prefixes in BOARD_PREFIXES.items()
    )
    return coalesce(*matches, lit(OTHER_BOARD))
