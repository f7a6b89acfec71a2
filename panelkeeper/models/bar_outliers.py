"""Score each daily bar as a multivariate outlier within its board, to surface vendor errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from panelkeeper.functions.symbols import board
from panelkeeper.schemas import BAR_COLUMNS, KEY_COLUMNS

# Opening gap, daily return, intraday range, and VWAP relative to the close.
FEATURES = (
    "ln(open / pre_close)",
    "ln(close / pre_close)",
    "ln(high / low)",
    "ln(try_divide(amount, volume * close))",
)
MIN_ROWS = 30

# A feature is treated as collinear if the others explain all but this fraction of its variance,
# or if its variance is within floating-point noise.
_RELATIVE_TOLERANCE = 1e-12
_NOISE_VARIANCE = 1e-28
_FEATURE_INDICES = range(len(FEATURES))


def compute_outlier_scores(bars: DataFrame) -> DataFrame:
    """Compute each valid bar's squared Mahalanobis distance from its board's mean.

    Only bars whose values are all positive and finite are scored. The score is null if a board has
    too few rows or a singular covariance matrix. The first pass fits the model (one row per board),
    and the second scores the bars without a shuffle.
    """
    is_valid = " AND ".join(
        f"{name} > 0 AND {name} < double('inf')" for name in BAR_COLUMNS
    )
    features = bars.filter(is_valid).select(
        *KEY_COLUMNS,
        board().alias("board"),
        *(expr(f"{FEATURES[i]} AS x{i}") for i in _FEATURE_INDICES),
    )
    scored = features.join(broadcast(_fit_board_gaussians(features)), "board", "left")
    # Solve L z = x - mean by forward substitution. The distance is the norm of z.
    for i in _FEATURE_INDICES:
        solved_terms = "".join(f" - l{i}{j} * z{j}" for j in range(i))
        scored = scored.withColumn(
            f"z{i}", expr(f"(x{i} - mean{i}{solved_terms}) / l{i}{i}")
        )
    return scored.selectExpr(
        *KEY_COLUMNS,
        "board",
        " + ".join(f"z{i} * z{i}" for i in _FEATURE_INDICES) + " AS score",
    )


def _fit_board_gaussians(features: DataFrame) -> DataFrame:
    """Compute each board's feature means and the lower Cholesky factor ``l<i><j>`` of its covariance.

    A singular covariance matrix yields a null diagonal entry, which makes the board's scores null.
    """
    lower_triangle = [(i, j) for i in _FEATURE_INDICES for j in range(i + 1)]
    model = (
        features.groupBy("board")
        .agg(
            count("*").alias("rows"),
            *(expr(f"avg(x{i}) AS mean{i}") for i in _FEATURE_INDICES),
            *(expr(f"covar_pop(x{i}, x{j}) AS c{i}{j}") for i, j in lower_triangle),
        )
        .filter(col("rows") >= MIN_ROWS)
    )
    for i, j in lower_triangle:
        residual = (
            f"(c{i}{j}" + "".join(f" - l{i}{k} * l{j}{k}" for k in range(j)) + ")"
        )
        if i == j:
            min_variance = (
                f"greatest({_RELATIVE_TOLERANCE} * c{i}{i}, {_NOISE_VARIANCE})"
            )
            entry = f"if({residual} > {min_variance}, sqrt({residual}), NULL)"
        else:
            entry = f"{residual} / l{j}{j}"
        model = model.withColumn(f"l{i}{j}", expr(entry))
    return model
