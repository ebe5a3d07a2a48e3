"""Every plan that carries check SQL (a ``<NAME>_SQL`` constant beside
the function ``name``) must return the same rows as that SQL run by DuckDB,
on the small tables and on the table copy with nulls and repeated keys."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest

import lodestar.plans
from tests.oracle import assert_same


def _plans_with_sql():
    found = []
    for info in pkgutil.iter_modules(lodestar.plans.__path__):
        module = importlib.import_module(f"lodestar.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                found.append(pytest.param(fn, sql, id=f"{info.name}.{name}"))
    return found


@pytest.mark.parametrize("fn,sql", _plans_with_sql())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_plan_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)
