"""Intermediate tables are removed only from folders of the same run."""

from __future__ import annotations

import os

import pytest

from clusterscope.plans.storage import discard, job_dir, materialize


def test_only_tables_of_this_run_are_removed(spark, tmp_path):
    folder = job_dir(spark, "job")
    for name in ("one", "two"):
        assert materialize(spark.range(3), os.path.join(folder, name)).count() == 3
    discard(spark, folder, "one")
    assert os.listdir(folder) == ["two"]
    kept = tmp_path / "kept"
    kept.mkdir()
    for where, name in ((str(tmp_path), "kept"), (folder, ".."), (folder, "../kept"), (folder, "")):
        with pytest.raises(ValueError):
            discard(spark, where, name)
    assert kept.exists() and os.listdir(folder) == ["two"]
