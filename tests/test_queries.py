"""Compare each query with its brute-force reference model and, where available, its DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedgate.plans.cdc import duckdb_sql as cdc_sql
from feedgate.plans.lake import duckdb_sql as lake_sql
from feedgate.plans.partner import duckdb_sql as partner_sql
from feedgate.plans.warehouse import duckdb_sql as warehouse_sql
from feedgate.queries import QUERIES
from tests.model import (
    changes,
    inbox,
    orders,
    polling,
    profiles,
    publishing,
    reports,
    streams,
)
from tests.support import assert_rows

MODELS = {
    name: getattr(module, name)
    for module in (
        reports,
        profiles,
        publishing,
        polling,
        inbox,
        orders,
        changes,
        streams,
    )
    for name in QUERIES
    if hasattr(module, name)
}
SQL = {
    name.lower(): sql
    for module in (partner_sql, lake_sql, warehouse_sql, cdc_sql)
    for name, sql in vars(module).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' queries, keyed by (dataset, query name).

    Queries are submitted up front and run three at a time.
    """
    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    runs = dict.fromkeys(
        (params.get("data", "sample"), params["name"]) for params in test_params
    )
    data_dirs = {data: request.getfixturevalue(data).folder for data, _ in runs}
    pool = ThreadPoolExecutor(3)
    yield {
        (data, name): pool.submit(QUERIES[name], spark, data_dirs[data])
        for data, name in runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["awkward", "sample", "empty"])
def test_query_matches_reference_model(request, results, data, name):
    assert_rows(
        results[data, name].result(), MODELS[name](request.getfixturevalue(data))
    )


@pytest.mark.parametrize("name", SQL)
def test_query_matches_duckdb_sql(results, sample, name):
    assert_rows(results["sample", name].result(), sample.run_sql(SQL[name]))
