"""Check that every query with a SQL spec matches DuckDB's result for that spec."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches, connect
from tillhouse.catalog import find_queries
from tillhouse.plans.calendar import dim_calendar
from tillhouse.sql_specs import list_spec_names, build_spec_query

QUERIES = {
    name: query for name, query in find_queries().items() if name in list_spec_names()
}


@pytest.fixture(scope="module")
def comparisons(
    request, compiling_spark, strained_spark, data_root, odd_feeds
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since a single one does not saturate the machine."""
    inputs = {
        "recorded": (compiling_spark, str(data_root / "sf0.001")),
        "odd": (strained_spark, odd_feeds),
    }

    def compare(name: str, feeds: str) -> None:
        session, data_dir = inputs[feeds]
        assert_matches(
            QUERIES[name](session, data_dir), connect(data_dir), build_spec_query(name)
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["name"], params["feeds"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["recorded", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_spec(comparisons, name, feeds):
    comparisons[name, feeds].result()


def test_calendar_matches_sql_spec(strained_spark, odd_feeds):
    assert_matches(
        dim_calendar(strained_spark),
        connect(odd_feeds),
        build_spec_query("dim_calendar"),
    )
