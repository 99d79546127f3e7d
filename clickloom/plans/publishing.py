"""Publishing of a single report to the catalog or as sorted CSV files."""

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, monotonically_increasing_id

from clickloom.functions.numbers import sum_or_zero
from clickloom.operators.ranking import with_cumulative_weight
from clickloom.plans.refresh import REPORTS
from clickloom.reports.run import Report, ReportRun, qualified_table_name
from clickloom.settings import DEFAULT_RUN_DATE, LIVE_HOST
from clickloom.sources.folders import (
    Folder,
    JobFolderRegistry,
    materialize,
    resolve_output_folder,
)
from clickloom.sources.tables import SUCCESS_MARKER_OPTIONS, VersionedTable

log = logging.getLogger(__name__)

DEFAULT_REBUILD_DATES = (dt.date(2025, 12, 1), DEFAULT_RUN_DATE, dt.date(2026, 1, 1))

# Spreadsheet-compatible CSV: double quotes to escape them, keep whitespace, use `""` only for empty strings.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def republish_report(
    spark: SparkSession,
    data_dir: str,
    report: str = "item_cart_sessions_by_source",
    run_dates: Sequence[dt.date] = DEFAULT_REBUILD_DATES,
    output_dir: str | None = None,
    host: str = LIVE_HOST,
    database: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Rebuild a report's catalog table for each run date and summarize the data visible to readers.

    Dependent views are created once and reflect each new version. If a rebuild fails, the catalog
    still points to the previous version. `database` defaults to one dedicated to the output
    folder. If `keep_versions` is set, older versions written by this call are deleted; other old
    versions are only logged as safe to expire.
    """
    report_def = _get_report(report)
    output = resolve_output_folder(spark, output_dir)
    views = [
        candidate
        for candidate in REPORTS
        if candidate.is_view and report_def in candidate.reads
    ]
    database, reader_session, summaries = (
        database or _job_database(output),
        _create_reader_session(spark),
        [],
    )
    created_folders = JobFolderRegistry()
    for run_date in run_dates:
        run = ReportRun(spark, data_dir, run_date, output.path, host)
        run.publish_feeders(report_def)
        with created_folders.making(run.table(report_def).next_version(run.label)):
            run.publish(report_def)
        run.register(report_def, database)
        for view in views:
            if not spark.catalog.tableExists(qualified_table_name(database, view)):
                run.register(view, database)
        run_summaries = (
            _summarize_report(reader_session, database, published, run_date)
            for published in (report_def, *views)
        )
        summaries.append(materialize(reduce(DataFrame.union, run_summaries)))

    for path in (
        run.table(report_def).superseded(keep_versions) if keep_versions else []
    ):
        if not created_folders.discard(path):
            log.info("Superseded, and free to expire: %s", path)
    return reduce(DataFrame.union, summaries)


def export_ordered_report(
    spark: SparkSession,
    data_dir: str,
    report: str = "item_source_by_market",
    order: Sequence[str] = ("date:desc", "sessions_add_to_cart:desc"),
    run_date: dt.date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    host: str = LIVE_HOST,
) -> DataFrame:
    """Export a report as CSV files, globally sorted in file name order, and read them back.

    Each entry in `order` is a column name, with a `:desc` suffix for descending order. Every
    export writes a new version of `<report>_csv` that fully replaces the previous one.
    """
    report_def = _get_report(report)
    run = ReportRun(spark, data_dir, run_date, output_dir, host)
    run.publish_feeders(report_def)
    df = run.build(report_def)
    sort_keys = [
        desc(key.removesuffix(":desc")) if key.endswith(":desc") else key
        for key in order
    ]
    path = VersionedTable(run.output / f"{report}_csv").next_version(run.label).path
    df.orderBy(*sort_keys).write.options(**CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS).csv(
        path
    )

    # Spark reads unquoted empty fields as `nullValue`; a sentinel distinguishes them from empty strings.
    reader = spark.read.schema(df.schema).options(**CSV_OPTIONS)
    records = reader.csv(path, multiLine=True, nullValue=uuid.uuid4().hex).select(
        "*", col("_metadata.file_name"), monotonically_increasing_id().alias("_record")
    )
    numbered = with_cumulative_weight(
        records, [], col("file_name"), ["_record"], lit(1)
    )
    return numbered.select(
        (col("weight_before") + 1).alias("row_position"), *df.columns
    )


def _get_report(name: str) -> Report:
    reports = {report.name: report for report in REPORTS}
    if name not in reports:
        raise ValueError(f"There is no report {name}; choose from {', '.join(reports)}")
    return reports[name]


def _create_reader_session(spark: SparkSession) -> SparkSession:
    """Create a session that mimics a dashboard: same config and catalog, but no temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _job_database(output: Folder) -> str:
    name = f"reports_{sha256(output.path.encode()).hexdigest()[:12]}"
    create_sql = f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {{path}}"
    output.spark.sql(create_sql, path=(output / "_catalog").path)
    log.info("Reports are named in the database %s", name)
    return name


def _summarize_report(
    reader_session: SparkSession, database: str, report: Report, run_date: dt.date
) -> DataFrame:
    df = reader_session.table(qualified_table_name(database, report))
    date_col = next(name for name, dtype in df.dtypes if dtype == "date")
    cart_sessions = (
        "sessions_add_to_cart" if "sessions_add_to_cart" in df.columns else lit(0)
    )
    return (
        df.groupBy(col(date_col).alias("date"))
        .agg(
            count("*").alias("row_count"),
            sum_or_zero(cart_sessions).alias("cart_sessions"),
        )
        .select(lit(run_date).alias("run_date"), lit(report.name).alias("report"), "*")
    )
