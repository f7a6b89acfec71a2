"""Absence ledger maintenance: expire, promote and audit entries."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count_if, lit

from panelkeeper.functions.dates import in_dates
from panelkeeper.operators import ledger
from panelkeeper.operators.frames import sort_merge_join
from panelkeeper.operators.universe import Universe
from panelkeeper.plans.control import DayTable
from panelkeeper.schemas import KEY_COLUMNS, NO_DATA_SCHEMA, STOCK
from panelkeeper.scope import Policy, Scope
from panelkeeper.sources.key_ranges import day_sizes
from panelkeeper.sources.scratch import staged
from panelkeeper.sources.warehouse import Warehouse


@dataclass(frozen=True)
class AuditReport:
    """The flagged days, their counts in ``details``, and the number of entries removed."""

    flagged_days: tuple[date, ...] = ()
    removed_rows: int = 0
    details: tuple[Row, ...] = ()


def read_due_entries(warehouse: Warehouse, scope: Scope) -> DataFrame:
    """Read the expired ``no_data`` entries, skipping row groups that contain none."""
    candidates = warehouse.no_data.read_probed().filter(ledger.may_be_expired(scope))
    return candidates.filter(ledger.is_expired(scope)).select(*NO_DATA_SCHEMA.names)


def expire_absences(
    warehouse: Warehouse,
    scope: Scope,
    on_reopened: Callable[[set[date]], None] = lambda days: None,
) -> int:
    """Delete the expired ``no_data`` entries, so that their cells become gaps again.

    Calls ``on_reopened`` with their dates and returns the number of entries deleted.
    """
    expired_counts = day_sizes(read_due_entries(warehouse, scope))
    on_reopened(set(expired_counts))
    return warehouse.no_data.delete_where(ledger.is_expired(scope), expired_counts)


def upsert_and_promote_suspects(
    warehouse: Warehouse, attempt_totals: DataFrame, scope: Scope
) -> None:
    """Upsert new attempt totals, and move keys that have exhausted their retries to ``no_data``.

    ``attempt_totals`` has one suspect row per key and must not be read lazily from the ledgers.
    Keys are written to ``no_data`` before being deleted from the suspects, so an interruption
    cannot lose their attempt counts.
    """
    is_exhausted = ledger.is_retry_exhausted(scope.policy)
    count_exprs = count_if(~is_exhausted).alias("retried"), count_if(
        is_exhausted
    ).alias("promoted")
    day_counts = DayTable.of(attempt_totals.groupBy("date").agg(*count_exprs))
    warehouse.book(
        attempt_totals.filter(is_exhausted), scope.as_of, day_counts.sizes("promoted")
    )
    warehouse.suspects.apply_changes(
        attempt_totals,
        is_exhausted,
        day_counts.sizes("retried"),
        day_counts.sizes("promoted"),
    )


def drop_resolved_suspects(warehouse: Warehouse, scope: Scope) -> int:
    """Delete suspects whose bar is now covered or recorded as absent, and return their count.

    A sync never clears a suspect on success. Without this cleanup the ledger only grows, and a cell
    that becomes a gap again starts with a stale attempt count.
    """
    absent_keys = ledger.filter_active_entries(warehouse.no_data.read(), scope).select(
        *KEY_COLUMNS
    )
    resolved_keys = warehouse.coverage(STOCK).read().union(absent_keys)
    resolved = sort_merge_join(warehouse.suspects.read(), resolved_keys, "left_semi")
    with staged(warehouse.spark, resolved) as staged_df:
        sizes = day_sizes(staged_df)
        warehouse.suspects.apply_changes(
            staged_df, lit(True), upserted={}, removed=sizes
        )
        return sizes.total()


def audit_ledger(
    warehouse: Warehouse, universe: Universe, policy: Policy, dry_run: bool = False
) -> AuditReport:
    """Delete unexplained absences on flagged days, so that the next sync fetches them again."""
    no_data = warehouse.no_data.read(universe.start, universe.end)
    flagged = DayTable.of(
        ledger.audit_days(no_data, universe, policy).filter("flagged")
    ).rows
    days = tuple(row.date for row in flagged)
    removed = 0
    if days and not dry_run:
        removed = warehouse.no_data.delete_where(
            in_dates(days) & ledger.is_unexplained()
        )
    return AuditReport(days, removed, tuple(flagged))
