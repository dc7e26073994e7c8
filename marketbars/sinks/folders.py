"""Helpers for direct file system access using the session's Hadoop configuration."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import SparkSession

from marketbars.session import get_shared_folder

_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch", default=None)


class Folder:
    """A directory on any file system that Spark can write to. File names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    @property
    def arrow_uri(self) -> str:
        """The URI that Arrow uses to access this directory from a task."""
        return re.sub(
            r"\As3a:", "s3:", self._hadoop_path(self.path).toUri().toASCIIString()
        )

    @property
    def mounted_path(self) -> str | None:
        """The local path if on a mounted file system, otherwise None. All executors must share the mount."""
        return (
            self.path.removeprefix("file:") if self.path.startswith("file:") else None
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        if not (
            statuses := self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
        ):
            return []
        # Fetching the paths as a single string takes one JVM call instead of three per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{joined_paths[1:-1]}".split(f",{self.path}/")[1:]

    def exists(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._child(name))

    def create(self, name: str) -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._child(name))

    def create_once(self, name: str, text: str = "") -> bool:
        """Atomically create a small file containing `text` if absent. Only the caller that creates it gets True.

        Mounted file systems use a hard link. Others use a rename, which must be atomic and must not overwrite, as on
        HDFS. Object stores without these guarantees are not safe for concurrent writers.
        """
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        if self.path.startswith("file:"):
            source, target = (
                Path(self.path.removeprefix("file:"), file_name)
                for file_name in (temp_name, name)
            )
            source.parent.mkdir(parents=True, exist_ok=True)
            source.write_bytes(text.encode())
            try:
                os.link(source, target)
            except FileExistsError:
                return False
            finally:
                source.unlink()
            return True
        with closing(self._files.create(self._child(temp_name))) as stream:
            stream.write(text.encode())
        if not (
            created := not self.exists(name)
            and self._files.rename(self._child(temp_name), self._child(name))
        ):
            self._files.delete(self._child(temp_name), False)
            if not self.exists(name):
                raise OSError(f"cannot create {name} in {self.path}")
        return created

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination's parent directory must exist."""
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def parse_partition_values(partition_path: str) -> list[str]:
    """Parse the values from a Hive-style `column=value` partition path. Nulls are returned as empty strings."""
    values = (
        unquote(segment.partition("=")[2]) for segment in partition_path.split("/")
    )
    return ["" if value == "__HIVE_DEFAULT_PARTITION__" else value for value in values]


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Store intermediate tables in a new scratch directory and delete it on exit.

    DataFrames created within the context may depend on this directory, so write or collect them before exiting.
    """
    scratch_dir = Folder(
        spark, f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    )
    token = _SCRATCH_DIR.set(scratch_dir.path)
    try:
        yield
    finally:
        _SCRATCH_DIR.reset(token)
        scratch_dir._files.delete(scratch_dir._hadoop_path(scratch_dir.path), True)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table.

    Outside a `scratch` context, the path is under the session's `scratch` directory and is not cleaned up.
    """
    return f"{_SCRATCH_DIR.get() or f'{get_shared_folder(spark)}/scratch'}/{uuid.uuid4().hex}"
