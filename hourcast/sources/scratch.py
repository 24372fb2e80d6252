"""Intermediate tables stored in the shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hourcast.sources.files import Location, TemporaryFolder
from hourcast.sources.tables import write_table

_SCOPED_FOLDERS: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="hourcast-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not active_dir:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession) -> str:
    """Return an unused path that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    folder = TemporaryFolder(Location(spark, checkpoint_root(spark)))
    scoped_folders = _SCOPED_FOLDERS.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return (folder.location / "data").path


@contextmanager
def temporary_path(spark: SparkSession) -> Iterator[str]:
    """Yield an unused path and delete it on exit. Other scratch paths created in the block are retained."""
    folder = TemporaryFolder(Location(spark, checkpoint_root(spark)))
    try:
        yield (folder.location / "data").path
    finally:
        folder.discard()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch data on exit so it does not accumulate in long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _SCOPED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage to truncate its lineage. Readers get column pruning and size statistics."""
    return write_table(df, scratch_path(df.sparkSession))
