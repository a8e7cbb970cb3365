"""Metadata files and temporary directories on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Container, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cache, cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder accessed through the Hadoop FileSystem API. `folder / name` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._own_names: set[str] = set()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        return sorted(self._entries())

    def modified_at(self) -> dict[str, float]:
        """Return each non-hidden entry's modification time in seconds (file system clock)."""
        return {
            name: status.getModificationTime() / 1000
            for name, status in self._entries().items()
        }

    def date_in_order(self, names: Sequence[str]) -> None:
        """Set recent modification times on the files, ascending in the given order."""
        now_ms = time.time_ns() // 1_000_000
        for index, name in enumerate(names):
            self._file_system.setTimes(
                self._path(name), now_ms - 1000 * (len(names) - index), -1
            )

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._file_system.exists(self._path(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        with closing(self._file_system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file in place."""
        with closing(self._file_system.create(self._path(name))) as stream:
            stream.write(text.encode())

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_name = f".{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        if self.has(name) or not self._file_system.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def new_name(self) -> str:
        """Generate a unique entry name and track it for cleanup by `remove_own`."""
        name = uuid.uuid4().hex
        self._own_names.add(name)
        return name

    def remove_own(self, paths: Container[str]) -> None:
        """Delete the entries in `paths`, but only those whose names this instance generated."""
        for name in [name for name in self._own_names if (self / name).path in paths]:
            self._file_system.delete(self._path(name), True)
            self._own_names.remove(name)

    @contextmanager
    def marker(self) -> Iterator[str]:
        """Create an empty marker file, yield its unique name and delete it on exit."""
        name = uuid.uuid4().hex
        self.write_text(name, "")
        try:
            yield name
        finally:
            self._file_system.delete(self._path(name), False)

    def temporary_subfolder(self) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"searchtide-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._path(name))
        self._file_system.deleteOnExit(self._path(name))
        return self / name

    @contextmanager
    def working_subfolder(self) -> Iterator[Folder]:
        """Yield a temporary subfolder and delete it when the context exits."""
        folder = self.temporary_subfolder()
        try:
            yield folder
        finally:
            self._file_system.delete(folder._path("."), True)

    def _entries(self) -> dict[str, JavaObject]:
        if not self.has("."):
            return {}
        statuses = self._file_system.listStatus(self._path("."))
        entries = {status.getPath().getName(): status for status in statuses}
        return {
            name: status for name, status in entries.items() if not name.startswith(".")
        }

    def _path(self, name: str) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path(".").getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder, for intermediate data that must survive executor loss."""
    path = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Folder(spark, path)
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return Folder(spark, _get_local_temp_folder())


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty subfolder of the shared folder that is deleted on application exit."""
    return get_shared_folder(spark).temporary_subfolder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="searchtide-")
