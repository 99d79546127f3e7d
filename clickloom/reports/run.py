"""Report definitions and the runner that builds and publishes them for a run date."""

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from enum import Enum, auto
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.events import on_host
from clickloom.settings import DEFAULT_RUN_DATE, REPORT_START_DATES, LIVE_HOST
from clickloom.sources.folders import COMPRESSION_OPTIONS, Folder, resolve_output_folder
from clickloom.sources.inputs import (
    input_path,
    read_events,
    read_input,
    filter_shards_by_date,
)
from clickloom.sources.tables import VersionedTable


class Events(Enum):
    """Host scope of the flattened events from a report's start date to the run date (exclusive)."""

    ANY_HOST = auto()
    LIVE_SITE = auto()


@dataclass(frozen=True)
class SharedStep:
    """An intermediate event transform shared by multiple reports."""

    transform: Callable[[DataFrame], DataFrame]
    events: Events


@dataclass(frozen=True)
class Report:
    """A named transform and its inputs: events, shared steps, input tables or other reports.

    For a view, the transform takes table names and returns SQL that can be stored in a catalog.
    """

    name: str
    transform: Callable[..., DataFrame | str]
    reads: tuple["Events | SharedStep | Report | str", ...]
    is_view: bool = False


class ReportRun:
    """Builds reports for one run date and host and publishes them to an output folder.

    `substitutes` maps input table names to DataFrames that override the tables in `data_dir`.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run_date: dt.date = DEFAULT_RUN_DATE,
        output_dir: str | None = None,
        host: str = LIVE_HOST,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.run_date = run_date
        self.output = resolve_output_folder(spark, output_dir)
        self.host = host
        self.substitutes: dict[str, DataFrame] = {}
        self.label = f"{run_date.isoformat()}-{quote(host, safe='')}"
        self._staged: dict[tuple[SharedStep, dt.date], DataFrame] = {}

    @cached_property
    def events(self) -> DataFrame:
        """The flattened events before per-report date filtering. Assign to use a staged copy."""
        return read_events(self.spark, self.data_dir)

    def stage_shared_steps(self, reports: Iterable[Report], scratch: Folder) -> None:
        """Materialize in `scratch` each step used by multiple reports with the same date range."""
        consumers = defaultdict(list)
        for report in reports:
            for source in report.reads:
                if isinstance(source, SharedStep):
                    consumers[source, REPORT_START_DATES[report.name]].append(report)
        for (step, start_date), (report, *other_reports) in consumers.items():
            if other_reports:
                self._staged[step, start_date] = scratch.keep(
                    self._input(report, step), **COMPRESSION_OPTIONS
                )

    def build(self, report: Report) -> DataFrame:
        """Build the report without writing it. Upstream reports must already be published."""
        inputs = {
            f"table{n}": self._input(report, source)
            for n, source in enumerate(report.reads)
        }
        if report.is_view:
            return self.spark.sql(
                report.transform(*(f"{{{name}}}" for name in inputs)), **inputs
            )
        return report.transform(*inputs.values())

    def publish_feeders(self, report: Report) -> None:
        """Publish any direct upstream reports whose tables do not exist yet."""
        for source in report.reads:
            if isinstance(source, Report) and not self.table(source).exists():
                self.publish(source)

    def publish(self, report: Report) -> DataFrame:
        """Replace the report's table, or create its view, and return the published data."""
        if report.is_view:
            return self.read(report)
        return self.table(report).replace(self.build(report), self.label)

    def read(self, report: Report) -> DataFrame:
        """Read the published report. Views are recreated over their source tables."""
        if report.is_view:
            self.build(report).createOrReplaceTempView(report.name)
            return self.spark.table(report.name)
        return self.table(report).read()

    def register(self, report: Report, database: str) -> None:
        """Point the catalog view `database.<report>` at the published table in one statement.

        View reports store no rows. They reference upstream reports by name, so reflect rebuilds.
        """

        def resolve_table_ref(source: Report | str) -> str:
            if isinstance(source, str):
                return _parquet_table_ref(input_path(self.data_dir, source))
            self.register(source, database)
            return qualified_table_name(database, source)

        if report.is_view:
            query = report.transform(*map(resolve_table_ref, report.reads))
        else:
            query = f"SELECT * FROM {_parquet_table_ref(self.table(report).location())}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_table_name(database, report)} AS {query}"
        )

    def is_stored(self, report: Report) -> bool:
        """Return whether the report's current table was built for this run date and host."""
        return self.table(report).label() == self.label

    def table(self, report: Report) -> VersionedTable:
        """Return the versioned table that stores the report."""
        return VersionedTable(self.output / report.name)

    def _input(
        self, report: Report, source: Events | SharedStep | Report | str
    ) -> DataFrame:
        if isinstance(source, Report):
            return self.read(source)
        if isinstance(source, SharedStep):
            if (key := (source, REPORT_START_DATES[report.name])) in self._staged:
                return self._staged[key]
            return source.transform(self._input(report, source.events))
        if isinstance(source, Events):
            events = filter_shards_by_date(
                self.events, REPORT_START_DATES[report.name], self.run_date
            )
            return (
                events.filter(on_host(self.host))
                if source is Events.LIVE_SITE
                else events
            )
        if source in self.substitutes:
            return self.substitutes[source]
        return read_input(self.spark, self.data_dir, source)


def qualified_table_name(database: str, report: Report) -> str:
    """Return the database-qualified name of a registered report."""
    return f"{_quote_identifier(database)}.{report.name}"


def _parquet_table_ref(path: str) -> str:
    return f"parquet.{_quote_identifier(path)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
