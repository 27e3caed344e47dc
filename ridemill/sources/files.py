"""File utilities for any Hadoop-compatible file system available to Spark."""

import copy
import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join_path(base_path: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's readers resolve it."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    fs, hadoop_path = _resolve(spark, path)
    return bool(fs.globStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file that does not exist yet."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def count_entries(spark: SparkSession, folder: str, prefix: str) -> int:
    """Count the directory entries whose names start with `prefix`."""
    fs, pattern = _resolve(spark, f"{escape_glob(join_path(folder, prefix))}*")
    return len(fs.globStatus(pattern) or ())


def entry_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the entries in a directory."""
    fs, hadoop_path = _resolve(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Map each entry of a small directory to its mtime, in seconds on the storage clock."""
    fs, hadoop_path = _resolve(spark, folder)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in fs.listStatus(hadoop_path)
    }


class OwnPath:
    """A unique, randomly named path under `parent`, owned by the current run.

    The library only deletes paths of this type, because their contents were written by the run
    that owns them. When used as a context manager, the path is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self._spark = spark
        self._point_at(parent, f"{prefix}{uuid.uuid4().hex}")

    def __enter__(self) -> "OwnPath":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.discard()

    def _point_at(self, parent: str, name: str) -> "OwnPath":
        self.name, self.path = name, join_path(parent, name)
        self._system, self._location = _resolve(self._spark, self.path)
        return self

    def entries(self) -> list["OwnPath"]:
        """Return the direct children as owned paths, so they can be deleted individually."""
        names = sorted(entry_names(self._spark, self.path))
        return [copy.copy(self)._point_at(self.path, name) for name in names]

    def touch(self) -> None:
        """Write an empty file, updating its modification time."""
        self._system.create(self._location, True).close()

    def make_folder(self) -> None:
        """Create an empty directory."""
        self._system.mkdirs(self._location)

    def discard(self) -> None:
        """Recursively delete the path if it exists."""
        self._system.delete(self._location, True)
