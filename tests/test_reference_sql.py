"""Each query with a DuckDB reference statement returns the same rows as
that statement over the same tables, on the smallest table set and on the
small set with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import assert_same

MODULES = ["connections", "claims", "corpus", "integers", "messages", "traffic_changes"]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"tessera.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    yield pytest.param(m, name, id=f"{m}.{name}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", list(_cases()))
def test_matches_reference(spark, data_root, folder, module, name):
    mod = importlib.import_module(f"tessera.plans.{module}")
    data_dir = os.path.join(data_root, folder)
    df = getattr(mod, name)(spark, data_dir)
    assert_same(df, data_dir, getattr(mod, name.upper() + "_SQL"))
