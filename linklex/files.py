"""File and directory helpers for any Hadoop file system (HDFS, object stores, local disk)."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a possibly relative path into its fully qualified parent directory and base name."""
    fs, hadoop_path = _resolve_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return qualified_path.getParent().toString().rstrip("/"), qualified_path.getName()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file, possibly across file systems."""
    fs, hadoop_path = _resolve_path(spark, source)
    if ":" in hadoop_path.getName() and fs.getUri().getScheme() == "file":
        # The local file system cannot build a checksum path for a file name containing a colon.
        fs = fs.getRawFileSystem()
    args = fs, hadoop_path, *_resolve_path(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *args, False, spark._jsc.hadoopConfiguration()
    )


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file, or the whole file if it is shorter."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def concat_files(
    spark: SparkSession, sources: list[str], target: str, prefix: bytes = b""
) -> None:
    """Stream ``prefix`` and then the ``sources``, in order, into a new file."""
    fs, hadoop_path = _resolve_path(spark, target)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(prefix)
        for source in sources:
            source_fs, source_path = _resolve_path(spark, source)
            with closing(source_fs.open(source_path)) as input_stream:
                input_stream.transferTo(output_stream)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    if exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


class ManagedFolder:
    """A newly created, uniquely named directory. This library deletes no other paths."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._system.delete(self._location, True)

    def discard_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)
