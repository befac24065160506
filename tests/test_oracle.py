"""Every query with reference SQL matches it, on a regular and an odd table set."""

import os

import pytest

from tests.oracle import query_rows, reference_names, reference_rows


@pytest.mark.parametrize("name", reference_names())
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, tables, name):
    tables_dir = os.path.join(data_dir, tables)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {tables} table set")
    assert query_rows(spark, tables_dir, name) == reference_rows(tables_dir, name)
