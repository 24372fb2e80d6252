"""Tests that shuffle files are cleaned up when the step that uses them finishes."""

from pathlib import Path

from hourcast.operators.layout import Groups


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def size(path: Path) -> int:
    try:
        return path.stat().st_size
    except FileNotFoundError:
        return 0


def test_cached_groups_clean_up_shuffle_files_and_remain_readable(spark):
    groups = Groups.of(
        spark.range(50_000).selectExpr("id % 100 AS key", "xxhash64(id) AS value"),
        ["key"],
    )
    existing_files = list_shuffle_files(spark)
    with groups.cached():
        new_files = list_shuffle_files(spark) - existing_files
        assert sum(map(size, new_files)) > 400_000
    assert sum(map(size, new_files)) < 10_000
    assert groups.rows().distinct().count() == 50_000
