"""Lightweight metadata operations on any Hadoop-compatible file system configured for the cluster."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from stockcast.runtime import run_concurrently

# Maps each output name to a function that writes that output to a given path.
Writers = Mapping[str, Callable[[str], None]]


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists. Long-running jobs call this first to fail fast."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, including its URI scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the entries directly inside ``directory``."""
    fs, hadoop_path = _locate(spark, directory)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _locate(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path in a hidden sibling directory, and rename it to ``path`` on success.

    Readers therefore never see partial output. An existing ``path`` raises an error and is never overwritten.
    """
    require_path_absent(spark, path)
    fs, target_path = _locate(spark, qualify_path(spark, path))
    staging_dir_uri = f"{target_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    _, staging_dir = _locate(spark, staging_dir_uri)
    _, staging_path = _locate(spark, f"{staging_dir_uri}/{target_path.getName()}")
    try:
        yield staging_path.toString()
        if fs.exists(target_path) or not fs.rename(staging_path, target_path):
            raise OSError(f"could not publish {path}; is another job writing to it?")
    finally:
        fs.delete(staging_dir, True)


def write_folder_atomically(
    spark: SparkSession, target_dir: str, writers: Writers
) -> None:
    """Write outputs concurrently to a new directory, which becomes visible only after all writes succeed."""
    with publishing(spark, target_dir) as staging_path:
        run_concurrently(
            spark,
            [
                partial(writer, f"{staging_path}/{name}")
                for name, writer in writers.items()
            ],
        )
