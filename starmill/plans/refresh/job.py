"""Validate bronze, build and validate the star schema, and publish the reporting tables.

A failed quality gate does not raise: downstream tables are left unchanged and reported as ``skipped``.
Silver is validated after it is written, so a failed silver gate leaves silver updated and gold stale.
"""

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame

from starmill.plans.deliveries.live_star import ensure_no_applied_syncs
from starmill.plans.feeds import load, prepare
from starmill.plans.layout import BRONZE_TABLES
from starmill.plans.refresh.suites import (
    BRONZE_SCAN,
    BRONZE_SUITE,
    SILVER_SCAN,
    SILVER_SUITE,
)
from starmill.plans.star import gold
from starmill.plans.star.dimensions import DIMENSIONS, get_dimension_builders
from starmill.plans.star.fact import FACT, fact_rows, with_landed_rows
from starmill.plans.trips import WHOLE_UNIT_SCALE, Feeds, complete_trips
from starmill.quality.checks import build_suite_for_datasets, required_columns
from starmill.quality.gate import Checks, TableScanResult, run_gate
from starmill.session import run_in_parallel
from starmill.sources.parquet import create_literal_df
from starmill.sources.warehouse import Warehouse

PROGRESS_TABLE = "refresh_progress"

_TABLES_BY_LAYER = {
    "silver": (*DIMENSIONS, FACT),
    "gold": (gold.GENERAL_KPI, gold.MAP_ANALYSIS),
}
_REPORT_SCHEMA = (
    "layer string, table_name string, status string, row_count long, failed_checks long"
)


@dataclass(frozen=True)
class RefreshOptions:
    """Options that control how the tables are built.

    ``money_scale`` is the number of decimal places kept for each charge. With ``match_taxi``, the map table
    lists a trip only under its own taxi type. With ``kpi_by_day``, the KPI table is partitioned by day, which
    adds a shuffle but allows individual days to be backfilled.
    """

    money_scale: int = WHOLE_UNIT_SCALE
    match_taxi: bool = False
    kpi_by_day: bool = False


class RefreshJob:
    """A single attempt to refresh a warehouse from the two bronze feeds.

    A run is recorded in the warehouse before its first write, and every table commit is tagged with the
    run ID. If an unfinished run has the same input rows and options, the job resumes it and reuses its
    committed tables. Otherwise, it starts a new run and overwrites them all.

    Each gate accepts a suite declared in code or a user-defined rule table. Silver rules can reference any
    dimension or the fact table. Rows streamed into the fact table are included in the rebuild alongside
    the feeds, so the feeds must not duplicate them.
    """

    def __init__(
        self,
        yellow: DataFrame,
        green: DataFrame,
        warehouse: Warehouse,
        options: RefreshOptions | None = None,
        *,
        bronze_checks: Checks = BRONZE_SUITE,
        silver_checks: Checks = SILVER_SUITE,
    ):
        self._feeds = {BRONZE_TABLES["yellow"]: yellow, BRONZE_TABLES["green"]: green}
        self._warehouse = warehouse
        self._options = options or RefreshOptions()
        self._bronze_checks = bronze_checks
        self._silver_checks = silver_checks
        self._run_id = uuid.uuid4().hex
        self._tables: dict[str, DataFrame] = {}
        self._statuses: dict[str, str] = {}
        self._checked: dict[str, TableScanResult] = {}

    @property
    def published(self) -> bool:
        """Whether both gates passed and the reporting tables are up to date."""
        return all(table in self._statuses for table in _TABLES_BY_LAYER["gold"])

    def run(self, *, stop_before_fact: bool = False) -> DataFrame:
        """Run the refresh, stopping if a gate fails, and return a report with one row for each of the ten tables.

        ``stop_before_fact`` simulates a crash by leaving the run unfinished after the dimensions are written.
        """
        ensure_no_applied_syncs(self._warehouse)
        if self._passes_bronze_gate():
            sources = with_landed_rows(self._feeds, self._warehouse)
            self._start_or_resume(sources)
            self._build_dimensions(sources)
            if stop_before_fact:
                return self._report()
            self._build_fact(sources)
            if self._passes_silver_gate():
                self._build_gold()
            self._warehouse.folder(PROGRESS_TABLE).publish(
                run_id=self._run_id, unfinished_input=None
            )
        return self._report()

    def _passes_bronze_gate(self) -> bool:
        checks = self._bronze_checks
        if not isinstance(checks, DataFrame):
            # Every feed needs a row count and fingerprint, even if the suite does not cover it.
            checks = {
                **build_suite_for_datasets(self._feeds, [required_columns([])]),
                **checks,
            }
        scan = run_gate(
            BRONZE_SCAN, checks, self._feeds, self._warehouse, fingerprints=True
        )
        self._checked.update(scan.tables)
        return scan.passed

    def _passes_silver_gate(self) -> bool:
        scan = run_gate(SILVER_SCAN, self._silver_checks, self._tables, self._warehouse)
        self._checked.update(scan.tables)
        return scan.passed

    def _start_or_resume(self, sources: Feeds) -> None:
        input_signature = {
            name: self._checked[name].fingerprint for name in self._feeds
        } | asdict(self._options)
        # Landed rows are append-only, so the row count is enough to detect changes.
        input_signature |= {
            name: sources[name].count() for name in sources.keys() - self._feeds.keys()
        }
        progress = self._warehouse.folder(PROGRESS_TABLE)
        last_run = progress.current()
        if last_run and last_run.facts["unfinished_input"] == input_signature:
            self._run_id = last_run.facts["run_id"]
        else:
            progress.publish(run_id=self._run_id, unfinished_input=input_signature)

    def _build_dimensions(self, sources: Feeds) -> None:
        if missing := self._reuse(DIMENSIONS):
            self._store(get_dimension_builders(sources, missing))

    def _build_fact(self, sources: Feeds) -> None:
        trips = complete_trips(sources, self._options.money_scale)
        self._store({FACT: partial(fact_rows, trips, self._tables)})

    def _build_gold(self) -> None:
        self._store(
            {
                gold.GENERAL_KPI: partial(gold.general_kpi, self._tables),
                gold.MAP_ANALYSIS: partial(
                    gold.map_analysis, self._tables, match_taxi=self._options.match_taxi
                ),
            }
        )

    def _reuse(self, table_names: Collection[str]) -> list[str]:
        """Load the tables already committed by this run and return the names of those still to be built."""
        for name in table_names:
            if self._warehouse.tag(name) == self._run_id:
                self._tables[name], self._statuses[name] = (
                    self._warehouse.read(name),
                    "reused",
                )
        return [name for name in table_names if name not in self._tables]

    def _store(self, builders: dict[str, Callable[[], DataFrame]]) -> None:
        """Build and write tables in parallel, skipping those already committed by this run."""

        def write_table(name: str) -> DataFrame:
            partition_by = (
                "full_date"
                if name == gold.GENERAL_KPI and self._options.kpi_by_day
                else None
            )
            written_df = self._warehouse.replace(
                name, builders[name](), partition_by=partition_by, tag=self._run_id
            )
            self._statuses[name] = "written"
            return written_df

        self._tables.update(
            run_in_parallel(self._warehouse.spark, write_table, self._reuse(builders))
        )

    def _report(self) -> DataFrame:
        warehouse = self._warehouse
        layer_by_table = {
            name: layer for layer, names in _TABLES_BY_LAYER.items() for name in names
        }
        # Counting rows in a Parquet table only reads the file footers.
        row_counts = run_in_parallel(
            warehouse.spark,
            lambda name: warehouse.read(name).count(),
            filter(warehouse.exists, layer_by_table),
        )
        failure_counts = {
            name: result.failed_checks for name, result in self._checked.items()
        }
        input_report_rows = [
            (
                "bronze",
                name,
                "checked",
                self._checked[name].row_count,
                failure_counts[name],
            )
            for name in self._feeds
        ]
        output_report_rows = [
            (
                layer,
                name,
                self._statuses.get(name, "skipped"),
                row_counts.get(name),
                failure_counts.get(name),
            )
            for name, layer in layer_by_table.items()
        ]
        return create_literal_df(
            warehouse.spark, input_report_rows + output_report_rows, _REPORT_SCHEMA
        )


def refresh_from_files(
    yellow: str, green: str, warehouse: Warehouse, options: RefreshOptions | None = None
) -> DataFrame:
    """Load a directory of CSV files for each feed, refresh from the loaded tables, and return the report."""
    bronze_tables = load.load_files({"yellow": yellow, "green": green}, warehouse)
    return RefreshJob(
        *(bronze_tables[table] for table in BRONZE_TABLES.values()), warehouse, options
    ).run()


def load_raw_feeds(
    raw_yellow: DataFrame, raw_green: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Prepare both raw feeds, export them as text, and load the exports into the bronze tables."""
    feed_builders = {
        "yellow": lambda: prepare.latest_per_day(
            prepare.prepare_yellow_feed(raw_yellow)
        ),
        "green": lambda: prepare.prepare_green_feed(raw_green),
    }

    def load_to_bronze(feed: str) -> DataFrame:
        export = prepare.export_feed(
            feed_builders[feed](), warehouse.folder(f"export_{feed}")
        )
        return load.load_export(export, warehouse, BRONZE_TABLES[feed])

    bronze_tables = run_in_parallel(warehouse.spark, load_to_bronze, feed_builders)
    return bronze_tables["yellow"], bronze_tables["green"]
