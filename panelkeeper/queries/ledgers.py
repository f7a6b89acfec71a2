"""Queries that classify, record, expire and audit absences."""

from pyspark.sql import DataFrame, SparkSession

from panelkeeper.operators import absences, gaps, ledger
from panelkeeper.operators.deliveries import keep_last
from panelkeeper.operators.frames import sort_merge_join
from panelkeeper.plans import ledger_upkeep
from panelkeeper.queries.inputs import DEFAULT_SCOPE, QueryInputs
from panelkeeper.schemas import KEY_COLUMNS, STOCK
from panelkeeper.scope import Scope
from panelkeeper.session import checkpoint
from panelkeeper.sources.key_ranges import day_sizes


def scan_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the confirmed absences and the saved suspects under a common schema."""
    snapshot = QueryInputs(spark, data_dir).snapshot
    return ledger.union_ledgers(snapshot.no_data, snapshot.saved_suspects())


def ledger_blocked_keys(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the keys that syncs skip because they have an active absence entry."""
    return QueryInputs(spark, data_dir, scope).blocked.select(*KEY_COLUMNS)


def book_suspensions(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Record the expected keys marked suspended in the latest roster and return the ledger."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.working_copy()
    roster_df = keep_last(
        inputs.universe.restrict(inputs.feeds.roster()), ["is_suspended"]
    )
    suspended_df = roster_df.filter("is_suspended").selectExpr(
        *KEY_COLUMNS, "'suspended' AS reason"
    )
    warehouse.book(suspended_df, scope.as_of)
    return warehouse.no_data.read()


def unreturned_keys(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the missing stock keys that a sync cannot fill because no bar was delivered."""
    inputs = QueryInputs(spark, data_dir, scope)
    excluded_df = inputs.blocked.select(*KEY_COLUMNS).union(
        inputs.feeds_in_scope.bars().select(*KEY_COLUMNS)
    )
    return gaps.missing_cells(
        inputs.universe, inputs.snapshot.coverage, excluded_df, STOCK
    ).select(*KEY_COLUMNS)


def classify_unreturned(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Classify each undelivered bar by reason and join the reason recorded in the ledger."""
    inputs = QueryInputs(spark, data_dir, scope)
    feeds = inputs.feeds_in_scope
    classified_df = absences.classify_undelivered(
        inputs.past_universe, feeds.bars(), feeds.status()
    )
    recorded_df = inputs.snapshot.no_data.selectExpr(
        *KEY_COLUMNS, "reason AS booked_reason"
    )
    return sort_merge_join(classified_df, recorded_df, "left")


def ledger_expire(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Expire the ledger entries due for review and return the rest with their review times."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.working_copy()
    ledger_upkeep.expire_absences(warehouse, scope)
    return warehouse.no_data.read().withColumn(
        "review_at", ledger.review_at(scope.policy)
    )


def ledger_due_entries(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the entries due to expire, using the saved ledger's statistics to prune the scan."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.empty_warehouse()
    warehouse.no_data.overwrite(
        inputs.snapshot.no_data, day_sizes(inputs.snapshot.no_data)
    )
    due_df = ledger_upkeep.read_due_entries(warehouse, scope)
    return due_df.withColumn("review_at", ledger.review_at(scope.policy))


def ledger_review_schedule(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the absences that expire on each upcoming evening, to anticipate load spikes."""
    return ledger.review_schedule(QueryInputs(spark, data_dir).snapshot.no_data, scope)


def suspect_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the retry log into total attempts, latest reason and latest time per key."""
    return ledger.aggregate_attempts(QueryInputs(spark, data_dir).snapshot.retry_log)


def suspect_promote(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Merge the retry log into the ledgers and report which ledger holds each of its keys."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.working_copy()
    attempts_df = checkpoint(ledger.aggregate_attempts(inputs.snapshot.retry_log))
    ledger_upkeep.upsert_and_promote_suspects(warehouse, attempts_df, scope)
    exhausted_df = attempts_df.filter(ledger.is_retry_exhausted(scope.policy)).select(
        *KEY_COLUMNS, "attempts"
    )
    promoted_df = sort_merge_join(warehouse.no_data.read(), exhausted_df, "inner")
    entries_df = ledger.union_ledgers(promoted_df, warehouse.suspects.read())
    return entries_df.select(*KEY_COLUMNS, "ledger", "attempts", "reason", "last_seen")


def suspect_cleanup(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Drop suspects whose bar has since been covered or recorded as absent; return the rest."""
    warehouse = QueryInputs(spark, data_dir, scope).working_copy()
    ledger_upkeep.drop_resolved_suspects(warehouse, scope)
    return warehouse.suspects.read()


def audit_flag_days(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the days with unexplained absences, flagging those above the audit threshold."""
    inputs = QueryInputs(spark, data_dir, scope)
    return ledger.audit_days(inputs.snapshot.no_data, inputs.universe, scope.policy)


def audit_purge(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Delete the unexplained absences on flagged days and return the ledger."""
    inputs = QueryInputs(spark, data_dir, scope)
    warehouse = inputs.working_copy()
    ledger_upkeep.audit_ledger(warehouse, inputs.universe, scope.policy)
    return warehouse.no_data.read()


def ledger_conflicts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the active absences that conflict with the universe, bar feed or status feed."""
    inputs = QueryInputs(spark, data_dir, scope)
    return ledger.find_contradicted_entries(
        inputs.blocked, inputs.universe, inputs.feeds.bars(), inputs.feeds.status()
    )


def ledger_recheck_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a deterministic sample of absences, stratified by year and reason, for manual review."""
    return ledger.sample_for_recheck(
        QueryInputs(spark, data_dir).snapshot.no_data, size, seed
    )
