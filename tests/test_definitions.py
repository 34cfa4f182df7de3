"""Test that every named query handles edge-case rows and exactly matches its SQL definition, if it has one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gapfolio.plans.catalog import named_queries
from gapfolio.plans.definitions import definition, definition_files
from tests.comparing import assert_matches_sql

QUERIES = named_queries()
DEFINITION_FILES = definition_files()


@pytest.fixture(scope="module")
def outcomes(spark, odd_dir, request):
    """Check the selected queries and return their futures by name. Checks run concurrently as each uses little CPU."""

    def check_query(name):
        result_df = QUERIES[name](spark, odd_dir)
        if name in DEFINITION_FILES:
            assert_matches_sql(result_df, definition(name), odd_dir)
        else:
            assert result_df.collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check_query, name) for name in selected_names}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in DEFINITION_FILES]
)
def test_query_without_sql_definition_returns_rows(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in DEFINITION_FILES])
def test_query_matches_sql_definition(outcomes, name):
    outcomes[name].result()
