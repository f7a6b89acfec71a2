"""Sync, backfill and audit a daily market-data warehouse on Spark."""

from panelkeeper.plans.bar_sync import settle_bars, sync_bars
from panelkeeper.plans.control import Control, SyncReport
from panelkeeper.plans.panel_sync import backfill_panels, sync_panels
from panelkeeper.plans.rebuild import RebuildReport, rebuild_and_audit
from panelkeeper.scope import Policy, Scope
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.snapshot import Snapshot
from panelkeeper.sources.warehouse import Warehouse

__all__ = [
    "Control",
    "Feeds",
    "Policy",
    "RebuildReport",
    "Scope",
    "Snapshot",
    "SyncReport",
    "Warehouse",
    "backfill_panels",
    "rebuild_and_audit",
    "settle_bars",
    "sync_bars",
    "sync_panels",
]
