"""Directory operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if the directory does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.startswith(prefix))


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and commit it to ``path`` with a single rename if the block succeeds."""
    staging_path = _make_hidden_sibling_path(path, "draft")
    yield staging_path
    move(spark, staging_path, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Like ``publishing``, but back up an existing ``path`` to a sibling ``_previous-*`` directory and replace it."""
    with publishing(spark, path) as staging_path:
        yield staging_path
        if exists(spark, path):
            move(spark, path, _make_hidden_sibling_path(path, "previous"))


def _make_hidden_sibling_path(path: str, prefix: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    # Spark skips names that start with an underscore, unless they look like a partition directory (key=value).
    return (
        f"{parent}{separator}_{prefix}-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}"
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising ``FileExistsError`` if the target already exists."""
    file_system, target_path = resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} already exists; is another writer running?")
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")
