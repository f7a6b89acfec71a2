"""Evict deliveries from the panel stream's state when no roster has listed them in time.

The feeds include indexes, funds and former codes that a roster may never list. Without eviction,
their values would accumulate indefinitely and be rewritten with every late row in their year.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from panelkeeper.functions.dates import in_date_range
from panelkeeper.operators import precedence
from panelkeeper.scope import Scope
from panelkeeper.sources.key_ranges import day_sizes
from panelkeeper.sources.scratch import staged
from panelkeeper.sources.warehouse import Warehouse


def overdue_keys(warehouse: Warehouse, scope: Scope) -> DataFrame:
    """Return the latest deliveries still pending more than ``roster_wait_days`` after their date.

    Row groups are skipped if they are newer than the cutoff or contain no pending rows.
    """
    cutoff_date = scope.today - timedelta(days=scope.policy.roster_wait_days + 1)
    old_deliveries = warehouse.latest_deliveries.read_probed().filter(
        in_date_range(None, cutoff_date)
    )
    return precedence.filter_pending(old_deliveries)


def evict_overdue(warehouse: Warehouse, scope: Scope, archive: str) -> DataFrame:
    """Move the overdue values to the new directory ``archive``, and return them as deliveries.

    Their ``seq`` is retained, so precedence for late rows is unchanged. If a roster later lists an
    evicted key, ``PanelStream.readmit`` restores its values from the archive. The archive is
    written before any state is cleared, so an interruption loses no data. The stream must not be
    running.
    """
    with staged(warehouse.spark, overdue_keys(warehouse, scope)) as overdue:
        deliveries = precedence.unpivot_to_deliveries(overdue)
        deliveries.write.parquet(archive)
        warehouse.latest_deliveries.upsert(
            precedence.clear_pending_values(overdue), day_sizes(overdue)
        )
    return warehouse.spark.read.schema(deliveries.schema).parquet(archive)
