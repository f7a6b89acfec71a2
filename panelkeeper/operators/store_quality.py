"""Read-only data quality checks: validation rules, internal consistency and feed reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
)

from panelkeeper.functions.values import any_not_null, unpivot_measures
from panelkeeper.operators.coverage import drift_by_year, misaligned_keys
from panelkeeper.operators.deliveries import pivot_last_by_source
from panelkeeper.operators.frames import sort_merge_join, nan_to_null, union_by_name
from panelkeeper.operators.gaps import completeness
from panelkeeper.operators.ledger import audit_days, filter_active_entries
from panelkeeper.operators.universe import Universe
from panelkeeper.schemas import (
    DATASETS,
    FAMILIES,
    FAMILY_SOURCES,
    FLAG_COLUMNS,
    KEY_COLUMNS,
    TRADE_COLUMNS,
    dataset_columns,
)
from panelkeeper.scope import Scope

# Conditions that mark a stored bar as invalid. ``least`` and ``greatest`` skip nulls, and a
# comparison with null is not a violation, so null-padded rows pass.
BAR_RULES = {
    "non_positive_price": "least(open, high, low, close) <= 0",
    "high_below_low": "high < low",
    "outside_range": "greatest(open, close) > high OR least(open, close) < low",
    "beyond_limit": (
        "greatest(open, high, low, close) > upper_limit"
        " OR least(open, high, low, close) < lower_limit"
    ),
    "negative_size": "least(volume, amount) < 0",
    "suspended_with_prices": "is_suspended AND coalesce(open, high, low, close) IS NOT NULL",
    "incomplete_prices": (
        "coalesce(open, high, low, close) IS NOT NULL"
        " AND (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL)"
    ),
}

# The mv_basic fields that can be derived from other stored fields, when those are positive.
IMPLIED_VALUES = {
    "tot_mv": "if(close > 0 AND ttl_shr > 0, close * ttl_shr, NULL)",
    "a_mv": "if(close > 0 AND circ_shr > 0, close * circ_shr, NULL)",
    "turnrate": "if(volume > 0 AND circ_shr > 0, try_divide(100 * volume, circ_shr), NULL)",
}


def find_bar_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row for each bar and each rule in :data:`BAR_RULES` that it violates."""
    rules = {
        name: {"is_broken": expr(condition)} for name, condition in BAR_RULES.items()
    }
    invalid_bars = bars.filter(
        " OR ".join(f"({condition})" for condition in BAR_RULES.values())
    )
    rule_results = invalid_bars.select(*KEY_COLUMNS, unpivot_measures("rule", rules))
    return rule_results.filter("is_broken").drop("is_broken")


def market_value_mismatches(
    bars: DataFrame, mv_basic: DataFrame, abs_tol: float = 0.0001, rel_tol: float = 0.01
) -> DataFrame:
    """Return the stored values that differ from :data:`IMPLIED_VALUES` beyond the tolerance."""
    fields = {
        name: {"stored_value": col(name), "implied_value": expr(implied)}
        for name, implied in IMPLIED_VALUES.items()
    }
    implied = col("implied_value")
    return (
        sort_merge_join(bars, mv_basic, "inner")
        .select(*KEY_COLUMNS, unpivot_measures("field", fields))
        .filter(F.abs(col("stored_value") - implied) > abs_tol + rel_tol * implied)
    )


def column_profile(store: DataFrame) -> DataFrame:
    """Compute counts, min and max of each dataset's numeric columns by year, in a single pass."""
    dataset_fields = [
        (dataset, name) for dataset in DATASETS for name in dataset_columns(dataset)
    ]
    fields = {
        name: {
            "row_count": expr("count(*)"),
            "null_count": expr(f"count(*) - count({name})"),
            "non_positive": expr(f"count_if({name} <= 0)"),
            "min_value": F.min(name),
            "max_value": F.max(name),
        }
        for _, name in dataset_fields
        if name not in FLAG_COLUMNS
    }
    by_year = nan_to_null(store).groupBy("dataset", year("date").alias("year"))
    is_dataset_field = concat_ws("/", "dataset", "field").isin(
        *map("/".join, dataset_fields)
    )
    return by_year.agg(unpivot_measures("field", fields)).filter(is_dataset_field)


def compare_stock_to_bar_family(stock: DataFrame, bars: DataFrame) -> DataFrame:
    """Return legacy stock rows that are missing, null-padded or different in the bar family."""
    bar_structs = bars.select(*KEY_COLUMNS, struct(*TRADE_COLUMNS).alias("bar"))
    diff_fields = (
        expr(f"if({name} <=> bar.{name}, NULL, '{name}')") for name in TRADE_COLUMNS
    )
    mismatch_kind = (
        when(isnull("bar"), "absent")
        .when(any_not_null(f"bar.{name}" for name in TRADE_COLUMNS), "different")
        .otherwise("padded")
    )
    return (
        sort_merge_join(stock, bar_structs, "left")
        .filter(~struct(*TRADE_COLUMNS).eqNullSafe(col("bar")))
        .select(
            *KEY_COLUMNS,
            mismatch_kind.alias("kind"),
            when(isnotnull("bar"), concat_ws(",", *diff_fields)).alias("fields"),
            col("close").alias("stock_close"),
            col("bar.close").alias("bar_close"),
        )
    )


def reconcile_with_feed(
    stored: DataFrame, deliveries: DataFrame, family: str
) -> DataFrame:
    """Compare stored values with the vendor's latest deliveries, counting by year and column.

    Rows are pre-aggregated by their combination of match statuses, which has low cardinality, so
    only those counts are unpivoted rather than the whole family.
    """
    sources = FAMILY_SOURCES[family]
    fields = {
        column: source for source, columns in sources.items() for column in columns
    }
    statuses = ("undelivered", "same", "only_stored", "only_delivered", "different")
    status_codes = (
        expr(
            f"CASE WHEN has_{source} IS NOT TRUE THEN 0 WHEN stored.{name} <=> {name} THEN 1"
            f" WHEN {name} IS NULL THEN 2 WHEN stored.{name} IS NULL THEN 3 ELSE 4 END"
        ).alias(name)
        for name, source in fields.items()
    )
    totals = (
        expr(f"sum(if(verdict = {code}, count, 0)) AS {status}")
        for code, status in enumerate(statuses)
    )
    stored_structs = stored.select(*KEY_COLUMNS, struct(*fields).alias("stored"))
    by_field = unpivot_measures(
        "field", {name: {"verdict": col(name)} for name in fields}
    )
    return (
        sort_merge_join(
            stored_structs, pivot_last_by_source(deliveries, sources), "left"
        )
        .groupBy(year("date").alias("year"), *status_codes)
        .count()
        .select("year", "count", by_field)
        .groupBy(lit(family).alias("family"), "year", "field")
        .agg(*totals)
    )


def acceptance_report(
    bars: DataFrame,
    stored: DataFrame,
    covered: DataFrame,
    no_data: DataFrame,
    universe: Universe,
    scope: Scope,
) -> DataFrame:
    """Count the violations of each acceptance check that the families must pass before handover."""
    is_family = col("dataset").isin(*FAMILIES)
    absences = filter_active_entries(no_data, scope)
    priced_suspensions = bars.filter(col("is_suspended") & any_not_null(TRADE_COLUMNS))
    results = [
        misaligned_keys(stored).selectExpr("count(*) AS misaligned_keys"),
        priced_suspensions.selectExpr("count(*) AS suspended_with_prices"),
        drift_by_year(stored.filter(is_family), covered.filter(is_family)).selectExpr(
            "sum(added) AS drift_added",
            "sum(removed) FILTER (WHERE stored > 0) AS drift_removed",
            "count_if(stored = 0) AS stale_years",
        ),
        completeness(universe, covered, absences, FAMILIES, by=()).selectExpr(
            "sum(missing) AS missing_cells"
        ),
        audit_days(no_data, universe, scope.policy).selectExpr(
            "count_if(flagged) AS flagged_days"
        ),
    ]
    checks = union_by_name(
        df.unpivot([], df.columns, "check_name", "violations") for df in results
    )
    return checks.fillna(0).withColumn("passed", col("violations") == 0)
