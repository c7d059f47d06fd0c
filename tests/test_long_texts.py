"""Text normalisation of very long statements, and forecasts computed by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clusterscope.functions.text import sql_fingerprint, statement_type

LONG = 100_000


def test_long_literals_comments_blanks_and_lists(spark):
    rows = [("SELECT '" + "a''" * LONG + "'", "select ?", "select"),
            ("/*" + "x" * LONG + "*/ DELETE  FROM t", "delete from t", "delete"),
            (" \n" * LONG + "select 1", "select ?", "select"),
            ("select x in (" + "1, " * LONG + "2)", "select x in (?)", "select"),
            ("update t set a = 'it''s' where b = 'x'", "update t set a = ? where b = ?", "update")]
    df = spark.createDataFrame(rows, "q string, shape string, kind string")
    assert df.where((sql_fingerprint("q") != F.col("shape")) | (statement_type("q") != F.col("kind"))).count() == 0
