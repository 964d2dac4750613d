"""Check that each query with a plain SQL equivalent returns the same results as that SQL."""

import inspect

import pytest

from cardwarden.queries.catalog import all_queries
from cardwarden.queries.plain_sql import list_sql_queries, load_statement
from tests.compare import assert_matches_sql

QUERIES = all_queries()


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, awkward_data, split_everything, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), awkward_data, load_statement(name)
    )


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_sql_on_sample_data(spark, sample_data, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_data), sample_data, load_statement(name)
    )


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
