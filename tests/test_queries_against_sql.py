"""Tests that each query matches the schema and rows of its reference SQL, where available."""

import pytest

from pointrail.queries import has_plain_sql, load_plain_sql
from pointrail.queries.catalog import QUERIES
from tests.support import assert_same_table, open_tables


@pytest.mark.parametrize("name", [name for name in QUERIES if has_plain_sql(name)])
def test_query_matches_reference_sql(spark, tables, name):
    expected = open_tables(tables).sql(load_plain_sql(name))
    assert len(expected), "the data should give this query something to do"
    assert_same_table(QUERIES[name](spark, tables), expected)
