"""Check that each named query with a plain SQL equivalent matches its columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daybrief import plain_sql
from daybrief.catalog import discover_queries
from daybrief.session import temporary_settings
from tests.support import LARGE_DATA_CONF, assert_matches_sql, run_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if plain_sql.has_statement(name)
}

# Spark config overrides for each test dataset.
CONF_BY_DATASET = {"sample": {}, "awkward": LARGE_DATA_CONF, "empty": {}}


def compare(spark, name: str, kind: str, data_dir: str) -> None:
    with temporary_settings(spark, CONF_BY_DATASET[kind]):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, plain_sql.load_statement(name)
        )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since small Spark jobs spend most of their time idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["kind"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    data_dirs = {kind: request.getfixturevalue(f"{kind}_dir") for _, kind in cases}
    pool = ThreadPoolExecutor(6)
    yield {
        (name, kind): pool.submit(
            compare, spark.newSession(), name, kind, data_dirs[kind]
        )
        for name, kind in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", CONF_BY_DATASET)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, kind):
    comparisons[name, kind].result()


@pytest.mark.parametrize("name", QUERIES)
def test_reference_sql_returns_rows_on_edge_case_data(awkward_dir, name):
    assert run_sql(awkward_dir, plain_sql.load_statement(name)).num_rows > 0


def test_new_sessions_inherit_non_utc_time_zone(spark):
    assert (
        spark.newSession().conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    )
