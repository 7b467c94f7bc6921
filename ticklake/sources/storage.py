"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Raise if the file system is unreachable."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_delta_table(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path) and fs.exists(hadoop_path.suffix("/_delta_log"))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, or update its modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def children(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return modification times by entry name for a small directory, or ``{}`` if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    return {
        status.getPath().getName(): status.getModificationTime()
        for status in fs.listStatus(hadoop_path)
    }


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def write_options(spark: SparkSession) -> dict[str, str]:
    """Return options that disable local checksum files, unless ``fs.file.impl`` is already set."""
    if spark._jsc.hadoopConfiguration().get("fs.file.impl") is not None:
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


class OwnedPath:
    """A unique path generated by this run. It is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, folder: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{folder}/{self.name}"
        self._spark = spark

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
