"""Check that each catalog query with reference SQL returns the same rows as that SQL."""

import inspect

import pytest

from installcast.plans.catalog import find_queries
from tests.comparison import assert_same_rows, run_sql
from tests.conftest import EXECUTION_CONFIGS

QUERIES = find_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_sample_tables(spark, small_tables, name):
    assert_same_rows(
        QUERIES[name](spark, small_tables), run_sql(REFERENCE_SQL[name], small_tables)
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_edge_cases_with_hot_keys(
    spark, odd_tables, configure, name
):
    configure(EXECUTION_CONFIGS["hot"])
    assert_same_rows(
        QUERIES[name](spark, odd_tables), run_sql(REFERENCE_SQL[name], odd_tables)
    )
