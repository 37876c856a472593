"""Test that every query with a SQL equivalent matches DuckDB and uses no nested-loop joins or Python UDFs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loglens.queries.catalog import QUERIES, STATEMENTS
from tests.helpers import LARGE_DATA_CONF, assert_matches_sql, get_executed_plan

# Use the default plans for the sample tables and force large-data plans for the edge-case tables.
SETTINGS = {"small_tables": {}, "odd_tables": LARGE_DATA_CONF}


def check(spark, settings, data_dir, name):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = QUERIES[name](session, data_dir)
    assert_matches_sql(result_df, data_dir, STATEMENTS[name])
    plan = get_executed_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected checks concurrently, since each uses only one core on small inputs."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (tables, name): pool.submit(
                check, spark, SETTINGS[tables], request.getfixturevalue(tables), name
            )
            for tables, name in (
                (params["tables"], params["name"]) for params in selected_params
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", SETTINGS)
def test_query_matches_reference_sql(checks, tables, name):
    checks[tables, name].result()
