"""Gap detection. A day is complete when each expected cell is covered or recorded as absent.

``coverage`` has the columns ``dataset``, ``date`` and ``symbol``. ``absences`` holds the keys with
an active absence entry, which applies to every dataset. Both may contain duplicate keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    year,
)

from panelkeeper.functions.values import concat_distinct, unpivot_measures
from panelkeeper.operators.days import earliest_days, running_total
from panelkeeper.operators.frames import union_by_name
from panelkeeper.operators.masks import CellSets
from panelkeeper.operators.universe import Universe
from panelkeeper.schemas import FAMILIES, KEY_COLUMNS

CELL_COUNTS = ("expected", "covered", "explained", "missing")


def build_coverage_cell_sets(
    universe: Universe,
    coverage: DataFrame,
    absences: DataFrame,
    datasets: Sequence[str],
) -> CellSets:
    """Build the sets of expected cells that are absent (``booked``) or covered (``in_<dataset>``)."""
    dataset_coverage = coverage.filter(col("dataset").isin(*datasets))
    conditions = {f"in_{dataset}": f"dataset = '{dataset}'" for dataset in datasets}
    rows = union_by_name(
        [dataset_coverage, absences.select(*KEY_COLUMNS, lit(True).alias("is_booked"))]
    )
    return CellSets.of(universe, rows, {"booked": "is_booked", **conditions})


def missing_cells_formula(dataset: str) -> str:
    """Return the :func:`build_coverage_cell_sets` formula for cells missing from ``dataset``."""
    return _cell_state_formulas(dataset)["missing"]


def completeness(
    universe: Universe,
    coverage: DataFrame,
    absences: DataFrame,
    datasets: Sequence[str],
    by: Sequence[str] = ("date",),
) -> DataFrame:
    """Count the expected, covered, explained and missing cells per dataset and ``by``.

    ``by`` may include ``date`` and ``board``. A covered cell counts as covered even if it also has
    an absence entry.
    """
    counts = {
        dataset: {
            state: CellSets.size(formula)
            for state, formula in _cell_state_formulas(dataset).items()
        }
        for dataset in datasets
    }
    cell_sets = build_coverage_cell_sets(universe, coverage, absences, datasets)
    masks = cell_sets.masks_by_board() if "board" in by else cell_sets.masks
    return masks.groupBy(*by).agg(unpivot_measures("dataset", counts))


def incomplete_dataset_days(
    universe: Universe,
    coverage: DataFrame,
    absences: DataFrame,
    datasets: Sequence[str],
) -> DataFrame:
    """Return the ``missing`` count for each ``date`` and ``dataset`` that has missing cells."""
    counts = completeness(universe, coverage, absences, datasets)
    return counts.filter("missing > 0").select("date", "dataset", "missing")


def incomplete_days(
    universe: Universe,
    coverage: DataFrame,
    absences: DataFrame,
    datasets: Sequence[str],
    max_days: int = 0,
) -> DataFrame:
    """Return the days to sync: the earliest days with gaps, with ``<dataset>_missing`` counts."""
    counts = (
        CellSets.size(missing_cells_formula(name)).alias(f"{name}_missing")
        for name in datasets
    )
    days = (
        build_coverage_cell_sets(universe, coverage, absences, datasets)
        .masks.groupBy("date")
        .agg(*counts)
    )
    has_gaps = " OR ".join(f"{dataset}_missing > 0" for dataset in datasets)
    return earliest_days(days.filter(has_gaps), max_days)


def missing_cells(
    universe: Universe, coverage: DataFrame, absences: DataFrame, dataset: str
) -> DataFrame:
    """Return the expected cells that ``dataset`` does not cover and that have no absence entry."""
    return build_coverage_cell_sets(universe, coverage, absences, [dataset]).cells(
        missing_cells_formula(dataset)
    )


def build_daily_requests(missing: DataFrame) -> DataFrame:
    """Build one vendor request per day. Each lists only A-shares, so at most 40,000 symbols."""
    requests = missing.groupBy("date").agg(
        count("*").alias("missing_cells"), concat_distinct("symbol").alias("symbols")
    )
    day_no = running_total(lit(1)).cast("int").alias("day_no")
    return requests.select("date", day_no, "missing_cells", "symbols")


def gap_summary(
    universe: Universe, coverage: DataFrame, absences: DataFrame, dataset: str
) -> DataFrame:
    """Return a single-row summary of a dataset's total coverage and its gaps in the universe."""
    covered = (
        coverage.filter(col("dataset") == dataset)
        .groupBy(col("date").alias("covered_day"))
        .agg(count("*").alias("cells"))
    )
    missing = missing_cells(universe, coverage, absences, dataset).select(*KEY_COLUMNS)
    # Both collect_set results are bounded: dates by the calendar, symbols by the A-share codes.
    return union_by_name([covered, missing]).agg(
        count("covered_day").alias("covered_days"),
        F.min("covered_day").alias("first_covered_day"),
        F.max("covered_day").alias("last_covered_day"),
        coalesce(F.sum("cells"), lit(0)).alias("covered_cells"),
        size(collect_set("date")).cast("long").alias("missing_days"),
        count("date").alias("missing_cells"),
        size(collect_set("symbol")).cast("long").alias("missing_stocks"),
        F.min("date").alias("first_missing_day"),
    )


def family_overview(
    universe: Universe, coverage: DataFrame, absences: DataFrame
) -> DataFrame:
    """Return a single-row summary of the days and families to sync, with covered cell counts."""
    incomplete = incomplete_dataset_days(universe, coverage, absences, FAMILIES)
    covered_counts = (
        coverage.filter(col("dataset").isin(*FAMILIES))
        .groupBy(col("dataset").alias("family"))
        .agg(count("*").alias("cells"))
    )
    family_cells = (
        expr(
            f"coalesce(sum(cells) FILTER (WHERE family = '{family}'), 0) AS {family}_cells"
        )
        for family in FAMILIES
    )
    return union_by_name([incomplete, covered_counts]).agg(
        size(collect_set("date")).cast("long").alias("missing_days"),
        count("date").alias("missing_pairs"),
        F.min("date").alias("first_missing_day"),
        concat_distinct("dataset").alias("families"),
        *family_cells,
        coalesce(F.sum("cells"), lit(0)).alias("total_cells"),
    )


def completeness_rollup(
    universe: Universe, coverage: DataFrame, absences: DataFrame
) -> DataFrame:
    """Roll up completeness by family, year and board. Rolled-up dimensions are set to ``all``."""
    dimensions = ("family", "year", "board")
    counts = completeness(universe, coverage, absences, FAMILIES, by=("date", "board"))
    return (
        counts.withColumns(
            {"family": col("dataset"), "year": year("date").cast("string")}
        )
        .rollup(*dimensions)
        .agg(*(F.sum(column).alias(column) for column in CELL_COUNTS))
        .fillna("all", dimensions)
        .withColumn("complete_share", expr("(covered + explained) / expected"))
    )


def _cell_state_formulas(dataset: str) -> dict[str, str]:
    """Return the :func:`build_coverage_cell_sets` formula for each of :data:`CELL_COUNTS`."""
    return {
        "expected": "listed",
        "covered": f"in_{dataset}",
        "explained": f"booked & ~in_{dataset}",
        "missing": f"listed & ~in_{dataset} & ~booked",
    }
