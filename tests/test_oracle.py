"""Each query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from clusterscope.operators.sql import available, reference_sql
from clusterscope.plans import jobs
from conftest import compare_with_sql, data_root, duck_for

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    con = duck_for(base)
    df = getattr(jobs, name)(spark, base)
    compare_with_sql(df, con, reference_sql(name), rel=1e-6)
