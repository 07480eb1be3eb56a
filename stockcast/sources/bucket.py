"""Access to storage buckets, given as a directory (``s3a://archive``) or a DataFrame of object contents.

Objects are listed, hashed and copied on the executors, in chunks.
"""

from __future__ import annotations

import hashlib
import io
import shutil
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema

from stockcast import schemas
from stockcast.functions.numbers import total
from stockcast.runtime import materialize, materialize_as_parquet
from stockcast.sources import filesystem

# A directory path, or a DataFrame with ``object_key`` and ``body`` columns.
Bucket = str | DataFrame

# Target input size per task.
BYTES_PER_TASK = 128 << 20

_LISTING_SCHEMA = schemas.schema(
    object_key=schemas.STRING, size_bytes=schemas.LONG, modified_at=schemas.LONG
)

# Path segments that are invalid as file names, mapped to their percent-encoded replacements.
_RESERVED_NAMES = {".": "%2E", "..": "%2E%2E"}

# Cache file systems so that a task connects once per store rather than once per object.
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and a path within it."""
    scheme, _, remainder = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), remainder
    authority, _, path = remainder.removeprefix("//").partition("/")
    store_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if store_uri not in _filesystem_cache:
        _filesystem_cache[store_uri] = fs.FileSystem.from_uri(store_uri)
    arrow_fs, root_path = _filesystem_cache[store_uri]
    return arrow_fs, f"{root_path.rstrip('/')}/{path}".rstrip("/")


def _open_object(obj: dict) -> BinaryIO:
    if "body" in obj:
        return io.BytesIO(obj["body"].encode())
    arrow_fs, path = resolve_filesystem(obj["location"])
    return arrow_fs.open_input_stream(path, compression=None)


def _sha256(obj: dict) -> str:
    with _open_object(obj) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def repartition_by_file_size(files_df: DataFrame, size_bytes: int = 0) -> DataFrame:
    """Repartition a file listing by total file size, since Spark only sees the size of the listing itself."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(max(parallelism, size_bytes // BYTES_PER_TASK))


def total_bytes(files_df: DataFrame) -> int:
    """Return the sum of the ``size_bytes`` column."""
    return files_df.agg(total("size_bytes")).first()[0]


def list_folder(
    spark: SparkSession, directory: str, subdirectory: str = ""
) -> DataFrame:
    """Recursively list the files in ``directory``, optionally restricted to ``subdirectory``.

    Returns each file's ``object_key``, ``size_bytes``, ``modified_at`` and ``location``.

    The executors traverse the tree, one level per job. Spark's file sources would collect the whole listing
    on the driver, and skip empty files and those whose names begin with a dot or an underscore.
    """
    if not filesystem.exists(spark, directory):
        raise FileNotFoundError(f"no bucket at {directory}")
    root_uri = filesystem.qualify_path(spark, directory).rstrip("/")

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = resolve_filesystem(root_uri)
        for batch in batches:
            for prefix in batch["object_key"].to_pylist():
                entries = arrow_fs.get_file_info(
                    fs.FileSelector(f"{path}/{prefix}", allow_not_found=True)
                )
                keys = [
                    f"{prefix}{entry.base_name}{'' if entry.is_file else '/'}"
                    for entry in entries
                ]
                sizes = [entry.size for entry in entries]
                mtimes = [(entry.mtime_ns or 0) // 1000 for entry in entries]
                yield pa.record_batch(
                    [keys, sizes, mtimes], to_arrow_schema(_LISTING_SCHEMA)
                )

    is_dir = col("object_key").endswith("/")
    start_prefix = f"{subdirectory.strip('/')}/" if subdirectory else ""
    dirs_df = spark.range(1).select(lit(start_prefix).alias("object_key"))
    objects_df = None
    while not dirs_df.isEmpty():
        entries_df = materialize_as_parquet(
            repartition_by_file_size(dirs_df).mapInArrow(list_children, _LISTING_SCHEMA)
        )
        objects_df = (
            entries_df.where(~is_dir)
            if objects_df is None
            else objects_df.union(entries_df.where(~is_dir))
        )
        dirs_df = entries_df.where(is_dir)
    return objects_df.withColumn("location", concat(lit(f"{root_uri}/"), "object_key"))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path``, ``location``, ``size_bytes`` and ``modified_at`` for each file at or under ``path``.

    ``modified_at`` is in microseconds since the Unix epoch. As in Spark's readers, empty and hidden files are skipped.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"no input at {path}")
    return spark.read.load(
        filesystem.literal(path), "binaryFile", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("file_path"),
        col("path").alias("location"),
        col("length").alias("size_bytes"),
        unix_micros("modificationTime").alias("modified_at"),
    )


def list_objects(spark: SparkSession, bucket: Bucket) -> DataFrame:
    """Return each object's key, ``size_bytes`` and ``sha256``, along with its ``body`` or ``location``."""
    if isinstance(bucket, DataFrame):
        size_col = octet_length("body").cast("long").alias("size_bytes")
        return bucket.select(
            "object_key", size_col, sha2("body", 256).alias("sha256"), "body"
        )

    @arrow_udf("string")
    def hash_files(locations: pa.Array) -> pa.Array:
        return pa.array(
            [_sha256({"location": location}) for location in locations.to_pylist()],
            pa.string(),
        )

    files_df = list_folder(spark, bucket).drop("modified_at")
    return materialize(
        repartition_by_file_size(files_df, total_bytes(files_df)).withColumn(
            "sha256", hash_files("location")
        )
    )


def find_object(spark: SparkSession, bucket: Bucket, key: str) -> DataFrame:
    """Return the object with exactly this key, with either its ``body`` or its ``size_bytes`` and ``location``."""
    if isinstance(bucket, DataFrame):
        obj = bucket.where(col("object_key") == key).select("object_key", "body")
        if not obj.isEmpty():
            return obj
    elif filesystem.exists(spark, f"{bucket}/{key}"):
        location = filesystem.qualify_path(spark, f"{bucket}/{key}")
        obj = {
            "object_key": key,
            "size_bytes": filesystem.size(spark, location),
            "location": location,
        }
        return spark.createDataFrame(pa.Table.from_pylist([obj]))
    raise FileNotFoundError(f"the bucket has no object {key!r}")


def copy_objects(objects_df: DataFrame, target_dir: str) -> None:
    """Copy each object, byte for byte, to its ``path`` under ``target_dir``.

    Each file is written atomically and identical existing files are skipped, so task retries and reruns
    are idempotent. The copy fails if an existing file has different content.
    """
    root_uri = filesystem.qualify_path(objects_df.sparkSession, target_dir).rstrip("/")
    filesystem.make_folder(objects_df.sparkSession, root_uri)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root_path = resolve_filesystem(root_uri)
        for batch in batches:
            for obj in batch.to_pylist():
                relative_path = "/".join(
                    _RESERVED_NAMES.get(part, part) for part in obj["path"].split("/")
                )
                target_path = f"{root_path}/{relative_path}"
                if arrow_fs.get_file_info(target_path).is_file:
                    if _sha256({"location": f"{root_uri}/{relative_path}"}) != _sha256(
                        obj
                    ):
                        raise FileExistsError(
                            f"{target_path} already exists with other content"
                        )
                    continue
                arrow_fs.create_dir(target_path.rpartition("/")[0])
                staging_path = f"{root_path}/_draft-{uuid.uuid4().hex}"
                with _open_object(obj) as source, arrow_fs.open_output_stream(
                    staging_path, compression=None
                ) as sink:
                    shutil.copyfileobj(source, sink)
                arrow_fs.move(staging_path, target_path)
            yield batch.select(["path"])

    if "body" in objects_df.columns:
        to_copy_df = objects_df.select("path", "body")
    else:
        to_copy_df = repartition_by_file_size(
            objects_df.select("path", "location"), total_bytes(objects_df)
        )
    to_copy_df.mapInArrow(copy_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
