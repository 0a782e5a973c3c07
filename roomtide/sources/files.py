"""Helpers for small metadata files on any Hadoop file system available to the Spark session."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, glob_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    )


def count_files(spark: SparkSession, folder: str, pattern: str) -> int:
    return len(glob_paths(spark, f"{escape_glob(folder)}/{pattern}"))


def to_relative_paths(spark: SparkSession, path: str, uris: Iterable[str]) -> list[str]:
    """Strip the `path` prefix from the URIs of files Spark found there. A URI of `path` itself becomes ""."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    prefix_length = len(fs.makeQualified(hadoop_path).toUri().getPath())
    return [unquote(urlsplit(uri).path)[prefix_length:] for uri in uris]


def get_file_stats(
    spark: SparkSession, path: str, names: Sequence[str]
) -> dict[str, list[int]]:
    """Return the size and modification time of each file that still exists. `names` come from `to_relative_paths`."""
    stats = {}
    for folder in {name.rpartition("/")[0] for name in names}:
        fs, hadoop_path = get_fs_and_path(spark, path + folder)
        for status in fs.listStatus(hadoop_path):
            name = f"{folder}/{status.getPath().getName()}" if any(names) else ""
            stats[name] = [status.getLen(), status.getModificationTime()]
    return {name: stats[name] for name in names if name in stats}


def total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves a path to."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def find_last_file_number(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Return the highest number among files numbered consecutively from 1, or 0 if there are none.

    Uses binary search to avoid listing the directory.
    """
    upper_bound = 1
    while is_file(spark, path_of(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        lo=upper_bound // 2,
        key=lambda n: not is_file(spark, path_of(n)),
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def finish_move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder idempotently, tolerating an earlier or concurrent rename by another process."""
    fs, target_path = get_fs_and_path(spark, target)
    if not fs.exists(target_path):
        with suppress(Py4JJavaError):
            fs.rename(get_fs_and_path(spark, source)[1], target_path)
        if not fs.exists(target_path):
            raise OSError(f"{source} could not be renamed to {target}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def read_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: str) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    fs, target_path = get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"another writer has created {path}")


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
