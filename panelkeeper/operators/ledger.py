"""The two absence ledgers: ``no_data`` for confirmed absences, suspects for cells pending retry."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    make_dt_interval,
    max_by,
    row_number,
    when,
    xxhash64,
    year,
)

from panelkeeper.functions.dates import timestamp_ntz_literal
from panelkeeper.functions.values import is_true
from panelkeeper.operators.absences import last_status
from panelkeeper.operators.frames import (
    conform_to_schema,
    sort_merge_join,
    broadcast_join_days,
    with_membership_flag,
    build_join_prefilter,
    filter_by_days,
    union_by_name,
)
from panelkeeper.operators.universe import Universe
from panelkeeper.schemas import KEY_COLUMNS, SUSPECTS_SCHEMA, UNEXPLAINED_REASONS
from panelkeeper.scope import Policy, Scope

_EPOCH = datetime(1970, 1, 1)
_NEVER_MICROS = 2**63 - 1
_LAST_SEEN_MICROS = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'{_EPOCH}', last_seen)"
_IS_UNEXPLAINED = f"reason IN {UNEXPLAINED_REASONS}"
# Spark does not push TIMESTAMP_NTZ filters down to Parquet, and a single minimum could not tell an
# old suspension from an expired anomaly. Files therefore store one numeric column per review period.
REVIEW_PRUNING_COLUMNS = {
    "unexplained_since": f"coalesce(if({_IS_UNEXPLAINED}, {_LAST_SEEN_MICROS}, NULL), {_NEVER_MICROS})",
    "explained_since": f"coalesce(if({_IS_UNEXPLAINED}, NULL, {_LAST_SEEN_MICROS}), {_NEVER_MICROS})",
}


def is_unexplained() -> Column:
    """Return whether an entry's reason is inconclusive, meaning the data may still exist."""
    return col("reason").isin(*UNEXPLAINED_REASONS)


def review_at(policy: Policy) -> Column:
    """Return when an entry must be rechecked, in case the vendor has backfilled the gap."""
    review_days = when(is_unexplained(), policy.short_review_days).otherwise(
        policy.long_review_days
    )
    return col("last_seen") + make_dt_interval(review_days)


def is_expired(scope: Scope) -> Column:
    """Return whether an entry is past its review time. A null ``last_seen`` never expires."""
    return is_true(review_at(scope.policy) < timestamp_ntz_literal(scope.as_of))


def may_be_expired(scope: Scope) -> Column:
    """Build a :data:`REVIEW_PRUNING_COLUMNS` predicate that skips row groups with nothing expired.

    It matches all expired entries, as well as entries written without the pruning columns.
    """
    periods = scope.policy.short_review_days, scope.policy.long_review_days
    cutoffs = (
        (scope.as_of - _EPOCH - timedelta(days)) // timedelta.resolution
        for days in periods
    )
    predicates = (
        f"{name} < {cutoff}L OR {name} IS NULL"
        for name, cutoff in zip(REVIEW_PRUNING_COLUMNS, cutoffs)
    )
    return expr(" OR ".join(predicates))


def is_retry_exhausted(policy: Policy) -> Column:
    """Return whether a suspect has reached the retry limit and can be confirmed as absent."""
    return col("attempts") >= policy.max_attempts


def filter_active_entries(no_data: DataFrame, scope: Scope) -> DataFrame:
    """Return the unexpired entries, whose keys are excluded from gap detection."""
    return no_data.filter(~is_expired(scope))


def review_schedule(no_data: DataFrame, scope: Scope) -> DataFrame:
    """Count, by day and reason, the entries that a sync at settlement time will reopen.

    Overdue entries are assigned to the first settlement at or after ``as_of``. Entries without
    ``last_seen`` are never reviewed and have a null ``review_day``.
    """
    settlement = expr(
        f"INTERVAL '{scope.policy.settlement.isoformat()}' HOUR TO SECOND"
    )
    just_before_as_of = timestamp_ntz_literal(scope.as_of - timedelta.resolution)
    due_after = greatest(review_at(scope.policy), just_before_as_of)
    review_day = when(
        col("last_seen").isNotNull(), (due_after - settlement).cast("date") + 1
    )
    return no_data.groupBy(review_day.alias("review_day"), "reason").agg(
        count("*").alias("entries"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def upgrade_suspects_schema(suspects: DataFrame) -> DataFrame:
    """Upgrade legacy suspect rows, which had no reason or timestamp, to the current schema."""
    return conform_to_schema(suspects, SUSPECTS_SCHEMA).fillna("unknown", ["reason"])


def union_ledgers(no_data: DataFrame, suspects: DataFrame) -> DataFrame:
    """Union both ledgers into one schema, with a ``ledger`` column identifying the source."""
    ledgers = {"no_data": no_data, "suspect": upgrade_suspects_schema(suspects)}
    tagged = union_by_name(
        df.withColumn("ledger", lit(name)) for name, df in ledgers.items()
    )
    return tagged.select("ledger", *SUSPECTS_SCHEMA.names)


def aggregate_attempts(
    failures: DataFrame, by: tuple[str, ...] = KEY_COLUMNS
) -> DataFrame:
    """Sum attempts per key and keep the latest status, reason and non-null timestamp by ``seq``."""
    return failures.groupBy(*by).agg(
        F.sum("attempts").alias("attempts"),
        max_by("status", "seq").alias("status"),
        coalesce(max_by("reason", "seq"), lit("unknown")).alias("reason"),
        expr("max_by(last_seen, seq) FILTER (WHERE last_seen IS NOT NULL)").alias(
            "last_seen"
        ),
    )


def audit_days(no_data: DataFrame, universe: Universe, policy: Policy) -> DataFrame:
    """Flag trading days whose unexplained absences exceed the audit threshold.

    A high count on one day suggests a bad run, such as a fetch before the data was ready, rather
    than data that does not exist. Confirmed reasons are excluded because mass suspensions happen.
    """
    anomaly_counts = (
        filter_by_days(no_data.filter(is_unexplained()), universe.days)
        .groupBy("date")
        .agg(count("*").alias("anomaly_count"))
    )
    valid_count = coalesce("expected", lit(0))
    relative_threshold = floor(valid_count * policy.audit_percent / 100)
    threshold = greatest(lit(policy.audit_floor), relative_threshold)
    return broadcast_join_days(anomaly_counts, universe.day_counts(), "left").select(
        "date",
        valid_count.alias("valid_count"),
        "anomaly_count",
        threshold.alias("threshold"),
        (col("anomaly_count") > threshold).alias("flagged"),
    )


def find_contradicted_entries(
    entries: DataFrame, universe: Universe, bars: DataFrame, status: DataFrame
) -> DataFrame:
    """Return entries contradicted by the listing dates, a delivered bar or the latest status."""
    entries = entries.select(*KEY_COLUMNS, "reason")
    prefilter = build_join_prefilter(entries)
    priced_bars = prefilter(bars.filter("close IS NOT NULL"))
    latest_status = last_status(prefilter(status))
    enriched = with_membership_flag(entries, universe.restrict(entries), "is_expected")
    enriched = sort_merge_join(
        with_membership_flag(enriched, priced_bars, "is_priced"), latest_status, "left"
    )
    status_differs = expr(
        "reason = 'suspended' AND is_suspended = 0 OR reason = 'anomaly' AND is_suspended = 1"
    )
    # Any family can cause a boundary entry, so a bar does not contradict one.
    return enriched.select(
        *KEY_COLUMNS,
        "reason",
        (~col("is_expected")).alias("not_expected"),
        (col("is_priced") & (col("reason") != "boundary")).alias("bar_available"),
        is_true(status_differs).alias("status_differs"),
    ).filter("not_expected OR bar_available OR status_differs")


def sample_for_recheck(no_data: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Take a uniform stratified sample of up to ``sample_size`` entries per year and reason.

    Entries are ranked by a seeded hash of their key, so the sample is independent of row order and
    task retries. Spark applies the rank limit within each input task before the shuffle.
    """
    group_cols = ["year", "reason"]
    entries = no_data.select(*KEY_COLUMNS, "reason", year("date").alias("year"))
    hash_window = Window.partitionBy(*group_cols).orderBy(
        xxhash64(lit(seed), *KEY_COLUMNS), *KEY_COLUMNS
    )
    sampled = entries.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= sample_size
    )
    group_sizes = entries.groupBy(*group_cols).agg(count("*").alias("group_size"))
    return sampled.join(group_sizes, group_cols).select(
        *KEY_COLUMNS, "reason", "year", "group_size"
    )
