"""Tests that every job with a reference SQL query matches DuckDB's result for that query."""

import inspect
from typing import NamedTuple

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, get_physical_plan, run_reference_sql
from tractwise.jobs import JOBS
from tractwise.statements import has_statement
from tractwise.threads import run_concurrently

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name.removeprefix("stream_"))]

# Jobs that switch join strategy when a table is too large to broadcast.
JOBS_WITH_JOINS = [
    "abt_panel",
    "complaints_in_tracts",
    "demographic_correlations",
    "eviction_panel_refresh",
    "infer_column_types",
    "outcomes_with_school",
    "overlapping_tract_boxes",
    "tract_match_coverage",
]


class JobResult(NamedTuple):
    plan: str
    rows: pa.Table


def run(spark, job_name: str, data_dir: str) -> JobResult:
    uses_catalog = "database" in inspect.signature(JOBS[job_name]).parameters
    result_df = JOBS[job_name](
        spark, data_dir, **({"database": job_name} if uses_catalog else {})
    )
    return JobResult(get_physical_plan(result_df), result_df.toArrow())


def assert_matches_sql(result: JobResult, job_name: str, data_dir: str) -> None:
    expected = run_reference_sql(data_dir, job_name.removeprefix("stream_"))
    assert "CartesianProduct" not in result.plan and "NestedLoop" not in result.plan
    assert result.rows.schema.names == expected.schema.names
    assert result.rows.schema.types == expected.schema.types
    assert_same_rows(result.rows, expected)


@pytest.fixture(scope="module", params=["city", "awkward_city"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(spark, data_dir) -> dict[str, JobResult]:
    """Return results by job name. Jobs run concurrently because a single job leaves most cores idle."""
    results = run_concurrently(
        spark, lambda name: run(spark, name, data_dir), JOBS_WITH_SQL
    )
    return dict(zip(JOBS_WITH_SQL, results))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, data_dir, name):
    assert_matches_sql(outcomes[name], name, data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_job_matches_reference_sql_without_broadcast_joins(
    spark, nothing_fits, awkward_city, name
):
    assert_matches_sql(run(spark, name, awkward_city), name, awkward_city)
