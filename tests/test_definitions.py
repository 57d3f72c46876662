"""Test that queries match their SQL definitions and that every query handles empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse.catalog import QUERIES
from tallyhouse.definitions import has_sql_definition
from tests.support.awkward import LARGE_SCALE_CONF
from tests.support.builders import write_tables
from tests.support.compare import assert_matches_definition

CASES = [
    (query_name, dataset)
    for dataset in ("sample", "awkward", "empty")
    for query_name in QUERIES
    if has_sql_definition(query_name) or dataset == "empty"
]


@pytest.fixture(scope="module")
def checks(
    request, spark, sample_data, awkward_data, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently, since a small query leaves most cores idle."""
    data_dirs = {
        "sample": sample_data,
        "awkward": awkward_data,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def check_query(query_name: str, dataset: str) -> None:
        session = spark.newSession()
        for key, value in LARGE_SCALE_CONF.items() if dataset == "awkward" else ():
            session.conf.set(key, value)
        result_df = QUERIES[query_name](session, data_dirs[dataset])
        if has_sql_definition(query_name):
            assert_matches_definition(result_df, query_name, data_dirs[dataset])
        else:
            assert result_df.collect() == []

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(check_query, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_definition(checks, case):
    checks[case].result()
