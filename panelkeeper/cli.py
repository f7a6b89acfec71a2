"""Command-line interface with one subcommand per job. Each prints its report as JSON."""

import json
import logging
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields, is_dataclass
from datetime import date, datetime
from functools import cached_property, partial
from inspect import signature
from threading import Event
from typing import Any

from pyspark.sql import Row, SparkSession

from panelkeeper.operators import coverage, gaps, store_quality
from panelkeeper.operators.ledger import filter_active_entries
from panelkeeper.plans import (
    bar_sync,
    export,
    ledger_upkeep,
    merge,
    migrate,
    panel_sync,
)
from panelkeeper.plans.compaction import compact
from panelkeeper.plans.control import Control, SyncReport
from panelkeeper.plans.eviction import evict_overdue
from panelkeeper.plans.handover import export_snapshot
from panelkeeper.plans.rebuild import rebuild_and_audit
from panelkeeper.plans.recovery import recover
from panelkeeper.plans.replication import (
    apply_changeset,
    summarise_changeset,
    write_changeset,
)
from panelkeeper.queries.catalog import all_queries
from panelkeeper.schemas import DATASETS, FAMILIES, STOCK
from panelkeeper.scope import HISTORY_START, Scope, exchange_time
from panelkeeper.session import build_session
from panelkeeper.sources.feeds import Feeds
from panelkeeper.sources.files import exists
from panelkeeper.sources.foreign import read_symbol_files
from panelkeeper.sources.snapshot import Snapshot
from panelkeeper.sources.warehouse import Warehouse
from panelkeeper.streaming.arrivals import ArrivalStream
from panelkeeper.streaming.booking import BookingStream
from panelkeeper.streaming.changes import ChangeStream
from panelkeeper.streaming.completeness import CompletenessStream
from panelkeeper.streaming.pairs import MvBasicJoinStream
from panelkeeper.streaming.panels import PanelStream
from panelkeeper.streaming.retries import RetryStream
from panelkeeper.streaming.runner import Pace

_TIME_OPTIONS = ("start", "end", "as_of")
# Options supported by each stream type, in addition to those common to all streams.
_STREAM_OPTIONS = {
    "panels": ("warehouse", "start", "end", "readmit"),
    "booking": ("warehouse", "start", "as_of", "first_evening"),
    "completeness": ("warehouse", *_TIME_OPTIONS),
}

_log = logging.getLogger("panelkeeper")


class Commands:
    """Subcommand handlers that share a Spark session and the parsed options."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self.spark = spark
        self.options = options
        self.exit_code = 0

    def sync_panels(self) -> list[SyncReport]:
        """Backfill incomplete dates in the three panel families."""
        with self._control() as control:
            sync_args = self._warehouse, self._feeds, self._scope, control
            if self.options.repeat:
                return panel_sync.backfill_panels(*sync_args)
            return [panel_sync.sync_panels(*sync_args)]

    def sync_bars(self) -> list[SyncReport]:
        """Fetch missing stock bars, then classify, record or retry the remaining gaps."""
        with self._control() as control:
            sync_args = (
                self._warehouse,
                self._feeds,
                self._scope,
                control,
                self.options.journal,
            )
            return (
                bar_sync.settle_bars(*sync_args)
                if self.options.repeat
                else [bar_sync.sync_bars(*sync_args)]
            )

    def rebuild(self) -> object:
        """Rebuild coverage from the stored data, and audit the ledger."""
        if self.options.no_audit:
            self._refuse(_TIME_OPTIONS, "a rebuild without audit")
        with _stop_on_sigterm() as stop_event:
            return rebuild_and_audit(
                self._warehouse,
                None if self.options.no_audit else self._feeds.universe(self._scope),
                datasets=self.options.datasets,
                dry_run=self.options.dry_run,
                compare=self.options.compare,
                batch_years=self.options.batch_years,
                stop=stop_event,
                on_progress=partial(_log.info, "rebuilt %d of %d years"),
            )

    def recover(self) -> object:
        """Rebuild and audit, then backfill the newly detected gaps."""
        backfilled_pairs = recover(self._warehouse, self._feeds, self._scope)
        return backfilled_pairs.selectExpr(
            "count(*) AS refilled_pairs",
            "count_if(was_hidden) AS hidden_pairs",
            "coalesce(sum(new_rows), 0) AS new_rows",
        ).first()

    def audit(self) -> object:
        """Purge unexplained absence entries on dates with an anomalously high count."""
        universe = self._feeds.universe(self._scope)
        policy = self._scope.policy
        dry_run = self.options.dry_run
        return ledger_upkeep.audit_ledger(self._warehouse, universe, policy, dry_run)

    def expire(self) -> object:
        """Remove expired absence entries and resolved suspect entries."""
        scope = Scope(self.options.as_of or exchange_time())
        return {
            "resolved_suspects": ledger_upkeep.drop_resolved_suspects(
                self._warehouse, scope
            ),
            "expired_absences": ledger_upkeep.expire_absences(self._warehouse, scope),
        }

    def evict(self) -> object:
        """Archive streamed records that timed out waiting for a roster."""
        scope = Scope(self.options.as_of or exchange_time())
        return {
            "evicted": evict_overdue(
                self._warehouse, scope, self.options.output
            ).count()
        }

    def refill(self) -> object:
        """Backfill padded rows with late-arriving data."""
        return {
            "filled_rows": merge.refill_padded_rows(
                self._warehouse, self._feeds
            ).count()
        }

    def compact(self) -> object:
        """Compact year partitions that have too many files or are not sorted by key."""
        return compact(self._warehouse, self.options.dry_run)

    def overview(self) -> object:
        """Summarise coverage and the gaps left to sync."""
        covered_keys = self._warehouse.covered_keys(DATASETS)
        active_absences = filter_active_entries(
            self._warehouse.no_data.read(), self._scope
        )
        universe = self._feeds.universe(self._scope)
        stats = coverage.dataset_stats(
            self._warehouse.stored_keys(DATASETS), covered_keys, DATASETS
        )
        return {
            "families": gaps.family_overview(
                universe, covered_keys, active_absences
            ).first(),
            STOCK: gaps.gap_summary(
                universe, covered_keys, active_absences, STOCK
            ).first(),
            "datasets": sorted(stats.collect()),
        }

    def accept(self) -> object:
        """Run the acceptance checks and exit with code 1 if any fails."""
        checks = store_quality.acceptance_report(
            self._warehouse.read("bar"),
            self._warehouse.stored_keys(FAMILIES),
            self._warehouse.covered_keys(FAMILIES),
            self._warehouse.no_data.read(),
            self._feeds.universe(self._scope),
            self._scope,
        ).collect()
        self.exit_code = 0 if all(check.passed for check in checks) else 1
        return {check.check_name: check.violations for check in checks}

    def extract(self) -> object:
        """Export one dataset, filtered by date range and symbols."""
        options = self.options
        df = self._warehouse.read(
            options.dataset, options.start, options.end, options.symbols
        )
        df.write.parquet(options.output)
        return {"written": options.output}

    def export(self) -> object:
        """Export the panel families as one wide table."""
        family_dfs = {family: self._warehouse.read(family) for family in FAMILIES}
        wide_df = export.export_wide_panel(
            family_dfs, self._feeds.instruments(), self.options.output
        )
        return {"rows": wide_df.count()}

    def handover(self) -> object:
        """Export a warehouse snapshot in the delivery layout and print its manifest."""
        return sorted(
            export_snapshot(
                self._warehouse.as_snapshot(), self.options.output
            ).collect()
        )

    def package(self) -> object:
        """Write a changeset that brings a warehouse replica up to date."""
        if not exists(self.spark, self._warehouse.root):
            raise _usage_error(
                "--warehouse does not exist, so the package would empty the copy"
            )
        replica = Warehouse(self.spark, self.options.copy)
        changeset = write_changeset(self._warehouse, replica, self.options.output)
        return sorted(summarise_changeset(changeset).collect())

    def import_package(self) -> object:
        """Apply a changeset to a warehouse replica."""
        apply_changeset(self._warehouse, self.options.source)
        return {"imported": self.options.source}

    def quarantine(self) -> object:
        """Quarantine feed rows with an invalid symbol or date."""
        return {
            "rows": export.quarantine_rejected_rows(
                self._feeds, self.options.output
            ).count()
        }

    def migrate(self) -> object:
        """Migrate a directory of per-symbol bar files into the stock store."""
        bars = read_symbol_files(self.spark, self.options.source)
        dry_run = self.options.dry_run
        receipts_path = self.options.receipts
        return migrate.migrate_legacy_bars(
            self._warehouse, bars, dry_run, receipts_path
        )

    def import_table(self) -> object:
        """Import a dataset's directory of yearly files, or a ledger file."""
        table = self.options.table
        source = self.options.source
        if table == "no_data":
            migrate.import_no_data(self._warehouse, source)
        elif table == "suspect":
            migrate.import_suspects(self._warehouse, source)
        else:
            migrate.import_yearly_files(self._warehouse, table, source)
        return {"imported": table}

    def import_snapshot(self) -> object:
        """Import a full warehouse from its flat snapshot tables."""
        migrate.import_snapshot(
            self._warehouse, Snapshot(self.spark, self.options.source)
        )
        return {"imported": self.options.source}

    def query(self) -> object:
        """Run a query from the catalog and write its result."""
        query = all_queries()[self.options.name]
        result = query(self.spark, self.options.data, **self._arguments(query))
        result.write.parquet(self.options.output)
        return {"written": self.options.output}

    def stream(self) -> object:
        """Run a streaming job that processes feed files as they arrive."""
        kind = self.options.kind
        as_of = self.options.as_of
        unsupported = (
            set()
            .union(*_STREAM_OPTIONS.values())
            .difference(_STREAM_OPTIONS.get(kind, ()))
        )
        self._refuse(unsupported, f"the {kind} stream")
        feeds = self._feeds
        scope = self._scope
        state_dir = self.options.state
        first_close_date = self.options.first_evening or scope.today
        clock = (lambda: as_of) if as_of else exchange_time
        stream_factories = {
            "panels": lambda: PanelStream(
                self._warehouse, feeds, state_dir, scope.start, scope.end
            ),
            "booking": lambda: BookingStream(
                self._warehouse,
                feeds,
                first_close_date,
                state_dir,
                scope.start,
                clock=clock,
            ),
            "completeness": lambda: CompletenessStream(
                feeds, self._warehouse, scope, state_dir, clock
            ),
            "pairs": lambda: MvBasicJoinStream(feeds, state_dir),
            "changes": lambda: ChangeStream(feeds, state_dir),
            "arrivals": lambda: ArrivalStream(feeds, state_dir),
            "retries": lambda: RetryStream(
                self.spark, feeds.path("retry_log"), state_dir
            ),
        }
        trigger = Pace(self.options.files_per_batch, self.options.interval)
        stream = stream_factories[kind]()
        for archive_path in self.options.readmit or ():
            stream.readmit(archive_path)
        query = stream.start(trigger)
        query.awaitTermination()
        return {
            "last_batch": query.lastProgress["batchId"] if query.lastProgress else None
        }

    def _arguments(self, query: Callable[..., object]) -> dict[str, object]:
        """Build a query's keyword arguments from the options. Scans get no default date bounds."""
        params = dict(list(signature(query).parameters.items())[2:])
        if params.pop("scope", None):
            kwargs = {"scope": self._scope}
        else:
            self._refuse(set(_TIME_OPTIONS) - params.keys(), self.options.name)
            option_values = vars(self.options) | {"as_of": self._scope.as_of}
            kwargs = {
                name: option_values[name]
                for name in _TIME_OPTIONS
                if params.pop(name, None)
            }
        for name, _, raw_value in (
            setting.partition("=") for setting in self.options.set or ()
        ):
            if name not in params:
                raise _usage_error(
                    f"{self.options.name} can set only: {', '.join(params) or '-'}"
                )
            param_type = type(params[name].default)
            kwargs[name] = (
                date.fromisoformat(raw_value)
                if param_type is date
                else param_type(raw_value)
            )
        return kwargs

    def _needed(self, option: str) -> str:
        if value := getattr(self.options, option):
            return value
        raise _usage_error(f"this needs --{option}")

    def _refuse(self, options: Iterable[str], job: str) -> None:
        if passed_flags := sorted(
            f"--{o.replace('_', '-')}" for o in options if getattr(self.options, o)
        ):
            raise _usage_error(f"{job} has no use for {', '.join(passed_flags)}")

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._needed("warehouse"))

    @cached_property
    def _feeds(self) -> Feeds:
        return Feeds(self.spark, self._needed("feeds"))

    @cached_property
    def _scope(self) -> Scope:
        start = self.options.start or HISTORY_START
        return Scope(self.options.as_of or exchange_time(), start, self.options.end)

    @contextmanager
    def _control(self) -> Iterator[Control]:
        """Yield a ``Control`` that logs sync progress and requests a graceful stop on SIGTERM."""
        with _stop_on_sigterm() as stop_event:
            limits = self.options.max_days, self.options.batch_days
            yield Control(*limits, stop_event, on_progress=partial(_log.info, "%s: %s"))


_FLAG_KWARGS = {"action": "store_true"}
_DATE_KWARGS = {"type": date.fromisoformat, "metavar": "DAY"}
_OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--feeds": {
        "required": True,
        "help": "the folder in which the vendor's tables land",
    },
    "--start": {
        **_DATE_KWARGS,
        "help": f"the first day (default: {HISTORY_START}; for scans, none)",
    },
    "--end": {
        **_DATE_KWARGS,
        "help": "the last day (default: the last settled day; for scans, none)",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the exchange time (default: now)",
    },
    "--max-days": {
        "type": int,
        "default": 0,
        "help": "sync only so many days (default: all)",
    },
    "--batch-days": {
        "type": int,
        "default": 0,
        "help": "save after every so many days",
    },
    "--repeat": {**_FLAG_KWARGS, "help": "run again until nothing more can be done"},
    "--journal": {"help": "append the outcome of every requested cell to this folder"},
    "--dry-run": {**_FLAG_KWARGS, "help": "report without changing any file"},
    "--compare": {**_FLAG_KWARGS, "help": "count how far coverage had drifted"},
    "--no-audit": {**_FLAG_KWARGS, "help": "leave the absence ledger alone"},
    "--batch-years": {
        "type": int,
        "default": 1,
        "help": "save after so many years (0: once)",
    },
    "--receipts": {"help": "write what became of each file to this new folder"},
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a query's own parameter",
    },
    "--source": {"required": True, "help": "the data to take over; it is only read"},
    "--copy": {
        "required": True,
        "help": "the root folder of the copy; it is only read",
    },
    "--output": {"required": True, "help": "a folder that does not exist yet"},
    "--state": {
        "required": True,
        "help": "the stream's own folder, from which it resumes",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files per feed in a micro-batch",
    },
    "--first-evening": {
        **_DATE_KWARGS,
        "help": "the first day that booking closes (default: today)",
    },
    "--readmit": {
        "nargs": "+",
        "help": "first store what these folders of evict can now supply",
    },
    "--datasets": {
        "nargs": "+",
        "default": FAMILIES,
        "help": "default: the three families",
    },
    "--symbols": {"nargs": "+", "help": "default: all symbols"},
    "--data": {"required": True, "help": "the folder with the feeds and the warehouse"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "dataset": {"help": "a family or an asset class"},
    "table": {"help": "a family, an asset class, no_data or suspect"},
    "kind": {
        "choices": (
            "panels",
            "booking",
            "completeness",
            "pairs",
            "changes",
            "arrivals",
            "retries",
        )
    },
}
_SCOPE_OPTIONS = ("--warehouse", "--feeds", "--start", "--end", "--as-of")
_SYNC_OPTIONS = (*_SCOPE_OPTIONS, "--max-days", "--batch-days", "--repeat")
_REBUILD_OPTIONS = (
    *_SCOPE_OPTIONS,
    "--dry-run",
    "--compare",
    "--no-audit",
    "--datasets",
    "--batch-years",
)
_STREAM_COMMAND_OPTIONS = (
    "kind",
    *_SCOPE_OPTIONS,
    "--state",
    "--interval",
    "--files-per-batch",
    "--first-evening",
)
_COMMANDS: dict[Callable[[Commands], object], Sequence[str]] = {
    Commands.sync_panels: _SYNC_OPTIONS,
    Commands.sync_bars: (*_SYNC_OPTIONS, "--journal"),
    Commands.rebuild: _REBUILD_OPTIONS,
    Commands.recover: _SCOPE_OPTIONS,
    Commands.audit: (*_SCOPE_OPTIONS, "--dry-run"),
    Commands.expire: ("--warehouse", "--as-of"),
    Commands.evict: ("--warehouse", "--as-of", "--output"),
    Commands.refill: ("--warehouse", "--feeds"),
    Commands.compact: ("--warehouse", "--dry-run"),
    Commands.overview: _SCOPE_OPTIONS,
    Commands.accept: _SCOPE_OPTIONS,
    Commands.extract: (
        "dataset",
        "--warehouse",
        "--start",
        "--end",
        "--symbols",
        "--output",
    ),
    Commands.export: ("--warehouse", "--feeds", "--output"),
    Commands.handover: ("--warehouse", "--output"),
    Commands.package: ("--warehouse", "--copy", "--output"),
    Commands.import_package: ("--warehouse", "--source"),
    Commands.quarantine: ("--feeds", "--output"),
    Commands.migrate: ("--warehouse", "--source", "--dry-run", "--receipts"),
    Commands.import_table: ("table", "--warehouse", "--source"),
    Commands.import_snapshot: ("--warehouse", "--source"),
    Commands.query: (
        "name",
        "--data",
        "--output",
        "--start",
        "--end",
        "--as-of",
        "--set",
    ),
    Commands.stream: (*_STREAM_COMMAND_OPTIONS, "--readmit"),
}
# A rebuild reads the feeds only for its audit, and most streams do not need a warehouse.
_REQUIRED_OPTION_EXEMPTIONS = {
    (Commands.rebuild, "--feeds"),
    (Commands.stream, "--warehouse"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    parser = ArgumentParser(
        "panelkeeper", description="Keep a daily market warehouse complete."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for option in option_names:
            argument = subparser.add_argument(option, **_OPTIONS[option])
            argument.required &= (command, option) not in _REQUIRED_OPTION_EXEMPTIONS
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    _log.setLevel(logging.INFO)
    commands = Commands(SparkSession.getActiveSession() or build_session(), options)
    print(json.dumps(_serialize_report(options.command(commands)), default=str))
    return commands.exit_code


@contextmanager
def _stop_on_sigterm() -> Iterator[Event]:
    stop_event = Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    try:
        yield stop_event
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def _usage_error(message: str) -> SystemExit:
    return SystemExit(f"panelkeeper: error: {message}")


def _serialize_report(report: Any) -> Any:
    """Convert a report to dicts and lists, omitting ``repr=False`` fields such as the per-day log."""
    if is_dataclass(report):
        report = {
            field.name: getattr(report, field.name)
            for field in fields(report)
            if field.repr
        }
    elif isinstance(report, Row):
        report = report.asDict()
    if isinstance(report, dict):
        return {name: _serialize_report(value) for name, value in report.items()}
    return (
        [_serialize_report(item) for item in report]
        if isinstance(report, list | tuple)
        else report
    )
