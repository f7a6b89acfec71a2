"""Classify why a requested bar is missing and determine the outcome for its cell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from panelkeeper.functions.values import is_true
from panelkeeper.operators.deliveries import pivot_last_by_source
from panelkeeper.operators.frames import sort_merge_join
from panelkeeper.operators.gaps import missing_cells_formula
from panelkeeper.operators.masks import CellSets
from panelkeeper.operators.universe import Universe
from panelkeeper.schemas import BAR_COLUMNS, KEY_COLUMNS, STOCK, UNEXPLAINED_REASONS
from panelkeeper.scope import Scope

OUTCOMES = ("filled", "pending", "booked", "suspect", "promoted")


def last_status(status: DataFrame) -> DataFrame:
    """Return the latest ``is_suspended`` status for each key, with ``has_status`` set to true."""
    return pivot_last_by_source(status, {"status": ("is_suspended",)})


def classify_undelivered(
    universe: Universe, bars: DataFrame, status: DataFrame
) -> DataFrame:
    """Return every expected cell that never received a bar, with its absence ``reason``."""
    delivered_sets = CellSets.of(universe, bars, {"has_bar": "true"})
    undelivered_formula = "listed & ~has_bar"
    latest_status = last_status(delivered_sets.keep(status, undelivered_formula))
    cells = sort_merge_join(
        delivered_sets.cells(undelivered_formula), latest_status, "left"
    )
    return _add_absence_reason(cells.withColumn("is_absent", lit(True))).select(
        *KEY_COLUMNS, "reason"
    )


def classify_bar_outcomes(
    settled_sets: CellSets,
    bars: DataFrame,
    status: DataFrame,
    suspects: DataFrame,
    scope: Scope,
) -> DataFrame:
    """Assign an ``outcome`` to each stock cell that is not in ``settled_sets``.

    * ``filled``: the vendor delivered a bar; the row contains its latest values.
    * ``pending``: today's bar may still arrive, so it counts as neither an absence nor a failure.
    * ``booked``: the absence is recorded with a confirmed ``reason``.
    * ``suspect``: the absence is unexplained and will be retried; ``attempts`` includes this one.
    * ``promoted``: the absence is unexplained, but is recorded because retries are exhausted.
    """
    missing_formula = missing_cells_formula(STOCK)
    latest_bars = pivot_last_by_source(
        settled_sets.keep(bars, missing_formula), {"bar": BAR_COLUMNS}
    )
    cells = sort_merge_join(settled_sets.cells(missing_formula), latest_bars, "left")
    cells = sort_merge_join(
        cells, last_status(settled_sets.keep(status, missing_formula)), "left"
    )
    cells = sort_merge_join(cells, suspects.select(*KEY_COLUMNS, "attempts"), "left")
    is_filled = is_true("has_bar")
    cells = _add_absence_reason(
        cells.withColumn("is_absent", ~is_filled & (col("date") < scope.today))
    )

    has_failed = col("reason").isin(*UNEXPLAINED_REASONS)
    attempts = when(has_failed, coalesce("attempts", lit(0)) + 1)
    outcome = (
        when(is_filled, "filled")
        .when(~col("is_absent"), "pending")
        .when(~has_failed, "booked")
        .when(attempts < scope.policy.max_attempts, "suspect")
        .otherwise("promoted")
    )
    return cells.select(
        *KEY_COLUMNS,
        outcome.alias("outcome"),
        "reason",
        attempts.alias("attempts"),
        *BAR_COLUMNS
    )


def count_outcomes_by_day(outcomes: DataFrame) -> DataFrame:
    """Return daily counts of ``missing`` cells, cells per outcome and ``failed`` cells."""
    counts = (
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    )
    return outcomes.groupBy("date").agg(
        count("*").alias("missing"), *counts, count("attempts").alias("failed")
    )


def _add_absence_reason(cells: DataFrame) -> DataFrame:
    """Add a ``reason`` to the cells where ``is_absent`` is true.

    A single symbol without a status suggests a code change. A whole day without any status suggests
    that the lookup failed, so all of that day's absences are marked ``unknown``. Each window
    partition holds one day's expected cells, at most 40,000 rows.
    """
    was_looked_up = col("is_absent") & ~col("is_boundary")
    lookup_succeeded = bool_or(when(was_looked_up, is_true("has_status")))
    reason = (
        when(~lookup_succeeded.over(Window.partitionBy("date")), "unknown")
        .when(col("is_boundary"), "boundary")
        .when(col("is_suspended") == 1, "suspended")
        .when(col("is_suspended") == 0, "anomaly")
        .otherwise("code_change")
    )
    return cells.withColumn("reason", when(col("is_absent"), reason))
