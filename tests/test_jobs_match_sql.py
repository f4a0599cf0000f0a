"""Check that every job with an exact result matches its reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cancelmart import sql_specs
from cancelmart.jobs import JOBS
from tests.rows import write_tables
from tests.support import (
    ALWAYS_SKEWED,
    NO_BROADCAST,
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    settings,
)

STRESS_SETTINGS = NO_BROADCAST | {"spark.sql.session.timeZone": "America/Los_Angeles"}


@pytest.fixture(scope="module")
def generated(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["generated", "messy", "empty"])
def outcomes(request, spark):
    """Return the dataset location and a completed future for each selected job run on it.

    Spark query planning dominates the runtime on such small inputs, so the jobs run concurrently.
    """
    location = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if "outcomes" in item.fixturenames]
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_job(name):
        return JOBS[name](spark, location).toArrow()

    conf_overrides = STRESS_SETTINGS if request.param == "messy" else {}
    with settings(spark, conf_overrides), ThreadPoolExecutor(6) as pool:
        return location, {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", [name for name in JOBS if sql_specs.exists(name)])
def test_job_matches_reference_sql(outcomes, name):
    location, futures = outcomes
    assert_same_rows(
        futures[name].result(),
        run_duckdb_query(location, sql_specs.build_statement(name)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "canceled_orders_report",
        "order_status_history",
        "reorder_after_cancellation",
        "shipping_amount_allocation",
    ],
)
def test_skew_handling_plans_match_reference_sql(spark, messy, name):
    with settings(spark, ALWAYS_SKEWED):
        assert_matches_sql(JOBS[name](spark, messy), messy, name)
