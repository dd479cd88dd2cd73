"""Compare each query with its reference model, with small-input optimizations and auto-broadcast off."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedgate.operators import layout
from feedgate.queries import QUERIES
from tests.support import assert_rows
from tests.test_queries import MODELS

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def results(request, spark, awkward):
    """Submit the selected queries up front, running three at a time, and yield futures by name."""
    items = (item for item in request.session.items if item.path == request.path)
    query_names = [item.callspec.params["name"] for item in items]
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(3) as pool:
        patch.setattr(layout, "_MAX_BYTES", 0)
        yield {
            name: pool.submit(QUERIES[name], spark, awkward.folder)
            for name in query_names
        }
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.mark.parametrize("name", QUERIES)
def test_large_input_plan_matches_reference_model(results, awkward, name):
    assert_rows(results[name].result(), MODELS[name](awkward))
