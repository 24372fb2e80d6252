"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create a JSON file. An existing file is never overwritten."""
        temp_file = (
            Location(self.spark, self._path.getParent().toString())
            / f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(
                f"{self.path} exists already; is another job writing here?"
            )


class ManagedFolder:
    """A uniquely named folder owned by the library. These are the only paths the library deletes."""

    def __init__(self, parent: Location, prefix: str, digits: int = 32):
        self.name = f"{prefix}-{uuid.uuid4().hex[:digits]}"
        self.location = parent / self.name

    def discard(self) -> None:
        self.location._fs.delete(self.location._path, True)


class TemporaryFolder(ManagedFolder):
    """A new folder that is deleted by :meth:`discard` or on application exit."""

    def __init__(self, parent: Location):
        super().__init__(parent, "hourcast")
        self.location._fs.mkdirs(self.location._path)
        self.location._fs.deleteOnExit(self.location._path)

    def discard(self) -> None:
        self.location._fs.cancelDeleteOnExit(self.location._path)
        super().discard()
