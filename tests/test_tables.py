"""Versioned tables: a version without its commit marker is never read."""

import os
from concurrent.futures import ThreadPoolExecutor

from propensity.sources.tables import commit_version, committed_versions, current_version_path, read_current


def test_partial_version_is_ignored(spark, tmp_path):
    table = str(tmp_path / "t")
    commit_version(spark.range(5), table)
    first = current_version_path(spark, table)
    second = commit_version(spark.range(7), table)
    assert read_current(spark, table).count() == 7
    os.remove(os.path.join(second.replace("file:", ""), "_SUCCESS"))
    assert current_version_path(spark, table) == first
    assert read_current(spark, table).count() == 5
    third = commit_version(spark.range(9), table)
    assert third > second and read_current(spark, table).count() == 9


def test_writers_at_once_leave_whole_versions(spark, tmp_path):
    table = str(tmp_path / "t")
    with ThreadPoolExecutor(4) as pool:
        paths = list(pool.map(lambda n: commit_version(spark.range(n), table), (10, 20, 30, 40)))
    assert sorted(committed_versions(spark, table)) == sorted(paths)
    assert sorted(spark.read.parquet(p).count() for p in paths) == [10, 20, 30, 40]
    newest = commit_version(spark.range(5), table)
    assert current_version_path(spark, table) == newest and read_current(spark, table).count() == 5
