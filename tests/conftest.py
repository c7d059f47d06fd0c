from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from clusterscope.schemas import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clusterscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cs-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def frame(spark, relation, rows):
    """Rows given as dicts; columns not given are NULL."""
    names = SCHEMAS[relation].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows],
                                 SCHEMAS[relation])


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SCHEMAS:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (f"{x:.6e}" if isinstance(x, float) else str(x)))
                 for x in row)


def assert_rows_equal(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def compare_with_sql(spark_df, con, sql: str, rel: float = 1e-9):
    cols = spark_df.columns
    expected = con.execute(f"SELECT {', '.join(f'\"{c}\"' for c in cols)} FROM ({sql}) q").fetchall()
    actual = [tuple(r) for r in spark_df.collect()]
    assert_rows_equal(actual, expected, rel)
    return len(actual)
