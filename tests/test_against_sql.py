"""Check each query against its reference SQL, where its module defines one."""

import importlib
import pkgutil

import pytest

from playlens import plans
from tests.comparing import assert_matches_sql


def _queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__):
        members = vars(importlib.import_module(f"{plans.__name__}.{module_info.name}"))
        for name, query in members.items():
            if f"{name.upper()}_SQL" in members:
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, any_dir, query, sql):
    assert_matches_sql(query(spark, any_dir), any_dir, sql)
