"""End-to-end tests for every job on sample data, edge case rows and empty tables."""

import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from clickloom.jobs import JOBS
from clickloom.plain_sql import list_statement_files
from tests.compare import assert_rows_match_reference_sql, collect_rows
from tests.plans import LARGE_DATA_CONF, get_physical_plan

JOBS_WITH_STATEMENTS = [name for name in JOBS if name in list_statement_files()]


class JobRun(NamedTuple):
    columns: list[str]
    rows: Counter
    plans: list[str]


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected jobs in a thread pool, since a small job leaves most cores idle.

    Each run gets its own SparkSession so that the plans of its writes can be attributed to it.
    """
    write_plans = defaultdict(list)
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        write_plans[writer._df.sparkSession.conf.get("tests.run")].append(
            get_physical_plan(writer._df)
        )
        original_parquet(writer, path)

    def run_job(job, tables, data_dir):
        session = spark.newSession()
        run_id = f"{job} on {tables}"
        conf = LARGE_DATA_CONF if tables == "odd_dir" else {}
        for key, value in {"tests.run": run_id, **conf}.items():
            session.conf.set(key, value)
        result = JOBS[job](session, data_dir)
        return JobRun(
            result.columns,
            collect_rows(result),
            [*write_plans[run_id], get_physical_plan(result)],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield {
            (job, tables): pool.submit(
                run_job, job, tables, request.getfixturevalue(tables)
            )
            for job, tables in dict.fromkeys(
                (case["job"], case["tables"]) for case in cases
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(runs, job, tables):
    return runs[job, tables].result()


@pytest.mark.parametrize("job", JOBS_WITH_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_job_output_matches_reference_sql(request, run, job, tables):
    assert_rows_match_reference_sql(
        run.columns, run.rows, job, request.getfixturevalue(tables)
    )


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("tables", ["odd_dir"])
def test_job_plans_have_no_forced_broadcast_cross_join_or_python_udf(run):
    assert not re.findall(
        "Broadcast|Cartesian|EvalPython|InPandas|InArrow", "".join(run.plans)
    )


@pytest.mark.parametrize(
    "job", [name for name in JOBS if name != "refresh_all_reports"]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_empty_input_returns_no_rows(run):
    assert not run.rows
