"""Every query with result SQL returns the same multiset of rows as DuckDB running that SQL.

Runs at sf0.01, and also over the folder of odd rows (nulls, repeats, repeated
keys) when one sits beside the scale folders.
"""

from __future__ import annotations

import os

import pytest

from shoplens.operators import oracle
from shoplens.plans import queries
from tests.compare import duckdb_rows, same_rows
from tests.conftest import data_dir

NAMES = sorted(oracle.all_sql())
FOLDERS = ["sf0.01"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(queries, name)(spark, path)
    cols, expected = duckdb_rows(path, oracle.sql_for(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    ok, why = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, why
