"""Classify missing bars as suspensions or data loss from bars alone, for when status lookup fails."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, count, desc, isnull, last, lit

from panelkeeper.operators.absences import last_status
from panelkeeper.operators.deliveries import pivot_first_by_source
from panelkeeper.operators.frames import sort_merge_join, broadcast_join_days
from panelkeeper.operators.universe import Universe
from panelkeeper.schemas import KEY_COLUMNS
from panelkeeper.session import checkpoint

# A suspension lasts several days, affects one stock and leaves the price unchanged. A lost bar is
# isolated or part of an outage, and the next bar's previous close shows that trading took place.
FEATURES = {
    "gap_length": "ln(run_days)",
    "is_single_day": "run_days = 1",
    "day_absent_share": "day_absent / expected",
    "is_outage": "day_absent = expected AND expected > 1",
    "symbol_absent_share": "symbol_absent_share",
    "price_stood_still": "next_pre_close = last_close",
    "price_moved": "next_pre_close != last_close",
}


def build_absence_features(bars: DataFrame, universe: Universe) -> DataFrame:
    """Compute :data:`FEATURES` for every expected cell that has no bar.

    Window partitions are bounded: each holds one stock's trading days or one day's A-shares.
    """
    prices = pivot_first_by_source(
        universe.restrict(bars), {"bar": ("close", "pre_close")}
    )
    symbol_window = Window.partitionBy("symbol")
    asc_window = symbol_window.orderBy("date")
    desc_window = symbol_window.orderBy(desc("date"))
    is_absent = isnull("has_bar")
    absences = (
        sort_merge_join(universe.cells().select(*KEY_COLUMNS), prices, "left")
        .withColumns(
            {
                "bars_so_far": count("has_bar").over(asc_window),
                "last_close": last("close", ignorenulls=True).over(asc_window),
                "next_pre_close": last("pre_close", ignorenulls=True).over(desc_window),
                "symbol_absent_share": avg(is_absent.cast("int")).over(symbol_window),
            }
        )
        .filter(is_absent)
        .withColumn(
            "run_days", count("*").over(Window.partitionBy("symbol", "bars_so_far"))
        )
        .withColumn("day_absent", count("*").over(Window.partitionBy("date")))
    )
    feature_exprs = (
        f"coalesce(double({expr}), 0) AS {name}" for name, expr in FEATURES.items()
    )
    return broadcast_join_days(absences, universe.day_counts()).selectExpr(
        *KEY_COLUMNS, *feature_exprs
    )


def add_suspension_labels(absences: DataFrame, status: DataFrame) -> DataFrame:
    """Add ``label`` from the latest status: 1 if suspended, 0 if trading, otherwise null."""
    labels = (
        last_status(status)
        .selectExpr(*KEY_COLUMNS, "is_suspended AS label")
        .filter("label IN (0, 1)")
    )
    return sort_merge_join(absences, labels, "left")


def score_absences(training: DataFrame, absences: DataFrame) -> DataFrame:
    """Fit on ``training`` and add ``score``, the probability of a suspension, to ``absences``.

    Falls back to the smoothed base rate unless the training data contains both classes.
    """
    num_examples, num_suspensions = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_suspensions in (0, num_examples):
        return absences.withColumn(
            "score", lit((num_suspensions + 1) / (num_examples + 2))
        )
    feature_vector = array_to_vector(array(*FEATURES))
    estimator = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4)
    model = estimator.fit(training.withColumn("features", feature_vector))
    scored = model.transform(absences.withColumn("features", feature_vector))
    return scored.select(
        *absences.columns, vector_to_array("probability")[1].alias("score")
    )


def score_held_out(absences: DataFrame, is_held_out: Column) -> DataFrame:
    """Score the held-out labelled absences with a model trained on the other labelled ones."""
    absences = checkpoint(absences.filter("label IS NOT NULL"))
    scored = score_absences(absences.filter(~is_held_out), absences.filter(is_held_out))
    return scored.select(*KEY_COLUMNS, "label", "score")


def score_unlabelled(absences: DataFrame) -> DataFrame:
    """Score the unlabelled absences with a model trained on all labelled ones."""
    absences = checkpoint(absences)
    scored = score_absences(
        absences.filter("label IS NOT NULL"), absences.filter("label IS NULL")
    )
    return scored.select(*KEY_COLUMNS, "score")
