"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, without percent-encoding."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder to ``new_path``, which must not already exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.rename(hadoop_path, _resolve(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the names of entries matching a glob pattern, in descending order."""
    file_system, hadoop_path = _resolve(spark, pattern)
    for entry in reversed(file_system.globStatus(hadoop_path) or []):
        yield entry.getPath().getName()


class ManagedFolder:
    """A temporary folder created under ``parent``. The library deletes no other paths.

    As a context manager, it returns the folder's URI and deletes the folder on exit.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._file_system, hadoop_path = _resolve(
            spark, f"{parent}/playlens-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(hadoop_path)
        self._location = self._file_system.makeQualified(hadoop_path)
        self.uri: str = self._location.toString()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)

    def until_exit(self) -> str:
        """Mark the folder for deletion at process exit and return its URI."""
        self._file_system.deleteOnExit(self._location)
        return self.uri

    def __enter__(self) -> str:
        return self.uri

    def __exit__(self, *_) -> None:
        self.remove()
