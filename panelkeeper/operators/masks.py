"""Set operations on expected cells, using bitmasks instead of row-level joins.

Each task packs its cells into bitmasks over blocks of 64 consecutive stock codes. A day has at
most 628 blocks, so the shuffle is small and cannot be skewed, keys are implicitly deduplicated, and
the result size depends only on the number of days.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

from panelkeeper.functions.dates import in_date_range
from panelkeeper.functions.symbols import is_a_share, extract_stock_code
from panelkeeper.operators.frames import union_by_name
from panelkeeper.operators.universe import Universe, is_boundary
from panelkeeper.schemas import KEY_COLUMNS

_BLOCKS_PER_DAY = 628
_MAX_BROADCAST_MASKS = 4_000_000


@dataclass(frozen=True)
class CellSets:
    """Named subsets of a universe's cells. The ``listed`` set contains every cell.

    ``masks`` has one row per ``date`` and ``block`` and one column per set. A *formula* combines
    sets with SQL bitwise operators: ``listed & ~booked`` selects the cells not in ``booked``.
    """

    universe: Universe
    masks: DataFrame

    @classmethod
    def of(
        cls, universe: Universe, df: DataFrame, conditions: Mapping[str, str]
    ) -> "CellSets":
        """Build one set per SQL condition: the expected cells with at least one matching row."""
        listed = replace(
            universe, assets=_with_bit_positions(universe.assets)
        ).listing_days()
        may_be_listed = in_date_range(universe.start, universe.end) & is_a_share()
        candidates = _with_bit_positions(df.filter(may_be_listed))
        mask_exprs = (
            expr(
                f"bit_or(listed) & coalesce(bit_or(if({condition}, bit, NULL)), 0) AS {name}"
            )
            for name, condition in conditions.items()
        )
        blocks = (
            union_by_name(
                [candidates, listed.selectExpr("date", "block", "bit AS listed")]
            )
            .groupBy("date", "block")
            .agg(*mask_exprs, bit_or("listed").alias("listed"))
        )
        return cls(universe, blocks.filter("listed IS NOT NULL"))

    @staticmethod
    def size(formula: str) -> Column:
        """Return an aggregate expression over ``masks`` that counts the cells in ``formula``."""
        return expr(f"sum(bit_count({formula}))")

    def masks_by_board(self) -> DataFrame:
        """Add ``board`` to ``masks``. Board code ranges are far apart, so no block spans two."""
        boards = (
            _with_bit_positions(self.universe.assets)
            .select("block", "board")
            .distinct()
        )
        return self.masks.join(broadcast(boards), "block")

    def cells(self, formula: str, **flags: str) -> DataFrame:
        """Return the cells in ``formula``, with ``is_boundary`` and a membership column per flag."""
        flag_cols = (
            expr(f"(({flag_formula}) & bit) != 0 AS {name}")
            for name, flag_formula in flags.items()
        )
        return (
            self.masks.filter(f"({formula}) != 0")
            .join(broadcast(_with_bit_positions(self.universe.assets)), "block")
            .filter(f"(({formula}) & bit) != 0")
            .select(*KEY_COLUMNS, is_boundary().alias("is_boundary"), *flag_cols)
        )

    def keep(self, df: DataFrame, formula: str) -> DataFrame:
        """Filter ``df`` to keys in ``formula``, broadcasting the masks if known to be small."""
        filter_masks = self.masks.selectExpr(
            "date", "block", f"{formula} AS wanted"
        ).filter("wanted != 0")
        max_mask_rows = (
            (self.universe.end - self.universe.start).days + 1
        ) * _BLOCKS_PER_DAY
        join_hint = "broadcast" if max_mask_rows <= _MAX_BROADCAST_MASKS else "merge"
        return (
            _with_bit_positions(df.filter(is_a_share()))
            .join(filter_masks.hint(join_hint), ["date", "block"])
            .filter("(wanted & bit) != 0")
            .select(*df.columns)
        )


def _with_bit_positions(a_shares: DataFrame) -> DataFrame:
    """Add each A-share's bitmask position: its ``block`` and its ``bit`` within that block."""
    return a_shares.withColumn("code", extract_stock_code()).selectExpr(
        "* EXCEPT (code)",
        "shiftright(code, 6) AS block",
        "shiftleft(1L, code % 64) AS bit",
    )
