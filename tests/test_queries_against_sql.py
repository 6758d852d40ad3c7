"""Check each query against its DuckDB reference SQL, where one exists."""

from importlib import import_module
from pkgutil import iter_modules

import pytest

import tractwise.queries
from tests.helpers import assert_matches_sql


def _discover_queries_with_sql():
    for module_info in iter_modules(tractwise.queries.__path__, "tractwise.queries."):
        if module_info.name.endswith("_sql"):
            query_module = import_module(module_info.name.removesuffix("_sql"))
            for name, sql in vars(import_module(module_info.name)).items():
                if name.isupper() and hasattr(query_module, name.lower()):
                    yield pytest.param(
                        getattr(query_module, name.lower()), sql, id=name.lower()
                    )


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
