"""File utilities built on the Hadoop FileSystem API, so they support any URI that Spark can read."""

from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import SparkSession


class File(NamedTuple):
    """File metadata from a listing. `name` is the path relative to the listed folder."""

    name: str
    size: int
    modified_millis: int


@cache
def _get_jvm_member(spark: SparkSession, name: str):
    """Look up a JVM class or static method. Cached because each part of the name costs a Py4J call."""
    return reduce(getattr, name.split("."), spark._jvm)


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop file system and fully qualified Hadoop path for `path`."""
    hadoop_path = _get_jvm_member(spark, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it is independent of the working directory."""
    return resolve(spark, path)[1].toString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the scheme and host."""
    return resolve(spark, path)[1].toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of `path`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def _get_entry_paths(spark: SparkSession, entries) -> list[str]:
    """Fetch the paths of a Java FileStatus array in bulk, avoiding several Py4J calls per entry."""
    paths = _get_jvm_member(spark, "org.apache.hadoop.fs.FileUtil.stat2Paths")(entries)
    joined_paths = _get_jvm_member(spark, "scala.Predef.genericWrapArray")(
        paths
    ).mkString("\0")
    return joined_paths.split("\0") if joined_paths else []


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = resolve(spark, pattern)
    return sorted(_get_entry_paths(spark, file_system.globStatus(hadoop_path)))


def walk(spark: SparkSession, folder: str) -> Iterator[File]:
    """Recursively yield all files under `folder`, including the hidden files that Spark's own listing skips."""
    file_system, root = resolve(spark, folder)
    stack = [(root, "")]
    while stack:
        parent, prefix = stack.pop()
        entries = file_system.listStatus(parent)
        for entry, path in zip(entries, _get_entry_paths(spark, entries), strict=True):
            name = prefix + path.rpartition("/")[2]
            if entry.isDirectory():
                stack.append((entry.getPath(), f"{name}/"))
            else:
                yield File(name, entry.getLen(), entry.getModificationTime())


def move_into(spark: SparkSession, source_folder: str, target_folder: str) -> None:
    """Move the contents of `source_folder` into `target_folder`, merging subfolders. Safe to retry if interrupted."""
    file_system, source = resolve(spark, source_folder)
    path_class = _get_jvm_member(spark, "org.apache.hadoop.fs.Path")
    stack = [(source, resolve(spark, target_folder)[1])]
    while stack:
        source, target = stack.pop()
        for entry in file_system.listStatus(source):
            old_path = entry.getPath()
            new_path = path_class(target, old_path.getName())
            if not file_system.exists(new_path):
                if not file_system.rename(old_path, new_path):
                    raise OSError(f"could not move {old_path} to {new_path}")
            elif entry.isDirectory():
                stack.append((old_path, new_path))


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.createNewFile(hadoop_path)
