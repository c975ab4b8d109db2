"""Tests that each named query returns the same rows as its reference SQL, where one exists."""

import importlib

import pytest

from modelwatch.plans.catalog import named_queries
from tests.comparing import assert_matches_sql

# The reference SQL approximates the normal tail probability to seven digits.
TOLERANCES = {"p_value": 2e-7}


def get_reference_sql(query):
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES_WITH_REFERENCE_SQL = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_data, name):
    query = QUERIES_WITH_REFERENCE_SQL[name]
    assert_matches_sql(
        query(spark, medium_data), get_reference_sql(query), medium_data, TOLERANCES
    )
