"""Tests that each query with a reference SQL definition returns exactly the same rows as that definition."""

from contextlib import closing

import pytest

from shelfwatch.cli import QUERIES
from shelfwatch.definitions import has_sql_definition
from tests.compare import ParallelCheckRunner, assert_same_rows, run_reference_query
from tests.networks import Network

QUERIES_WITH_SQL_DEFINITION = [name for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="module")
def checks(
    request, spark, strained_spark, small_folder, messy_folder, tmp_path_factory
):
    network_without_history = Network()
    network_without_history.stocked_product()
    scenarios = {
        "realistic": (spark, small_folder),
        "messy_and_strained": (strained_spark, messy_folder),
        "without_history": (
            spark,
            network_without_history.write(tmp_path_factory.mktemp("without_history")),
        ),
    }

    def check_query(name: str, scenario: str) -> None:
        session, folder = scenarios[scenario]
        assert_same_rows(
            QUERIES[name](session, folder), run_reference_query(folder, name)
        )

    with closing(
        ParallelCheckRunner(request, "test_query_matches_its_definition", check_query)
    ) as runner:
        yield runner


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_DEFINITION)
@pytest.mark.parametrize(
    "scenario", ["realistic", "messy_and_strained", "without_history"]
)
def test_query_matches_its_definition(request, checks, name, scenario):
    checks.wait_for(request)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_DEFINITION)
def test_reference_query_returns_rows_for_messy_network(messy_folder, name):
    assert run_reference_query(messy_folder, name).num_rows > 0
