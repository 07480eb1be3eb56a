"""Sharded binary storage for token ids, with a minimal perfect hash index from document keys to offsets.

Directory layout:

- ``shards/NNNNNN.bin``: raw little-endian token ids, ordered by ``doc_id`` within and across shards.
- ``index/NNNNNN.mph``: the index for one hash partition: a 32-bit pilot per bucket, then an ``ENTRY`` per slot.
  Keys are not stored, so lookups compare the entry's fingerprint with that of the requested key.
- ``catalog``: a Parquet table with one row per document, used to list the keys.
- ``manifest.json``: the token id width and the size of every file.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from stockcast.llm import perfect_hash
from stockcast.llm.columns import Batches, map_batches, to_text
from stockcast.llm.texts import TextBatch, balanced_slices, lengths_to_offsets
from stockcast.llm.tokenization import (
    WordEncoder,
    append_id,
    pack_ids,
    broadcast_tokenizer,
)
from stockcast.sources import filesystem
from stockcast.sources.bucket import resolve_filesystem

PILOT = np.dtype("<i4")
ENTRY = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
# Approximate maximum number of keys per index file. Each file is built or searched by a single task.
KEYS_PER_INDEX_FILE = 1_000_000

_SHARD_FILE = "{}/shards/{:06d}.bin"
_INDEX_FILE = "{}/index/{:06d}.mph"
_PLACE = ("shard", "offset", "n_tokens")
_KEY_HASHES = ("hash", "fingerprint")
_CATALOG_SCHEMA = "doc_id long, row long, shard long, offset long, n_tokens long"
# Seed used by Spark's ``xxhash64``.
_SPARK_SEED = 42


def _open(uri: str) -> pa.NativeFile:
    fs, path = resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def _open_atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it. All task attempts write the same bytes, so any may commit."""
    fs, path = resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, path)


def _partition_by_index_file(keys: DataFrame, num_files: int) -> DataFrame:
    """Add each key's two hashes and index ``file``, then repartition to one partition per index file."""
    hashes = {
        name: xxhash64(concat_ws(":", lit(name), "copy", "doc_id"))
        for name in _KEY_HASHES
    }
    hashed = keys.withColumns(hashes).withColumn(
        "file", (shiftrightunsigned("hash", 1) % num_files).cast("int")
    )
    return hashed.repartitionById(num_files, "file")


def _get_key_hashes(keys: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [keys[name].to_numpy().view(np.uint64) for name in _KEY_HASHES]


def _shard_start_offset(starts: list[int]) -> Column:
    return lit(np.array(starts, np.int64))[col("shard").cast("int")]


def _read_catalog(spark: SparkSession, path: str, row_starts: list[int]) -> DataFrame:
    """Read the catalog and add ``copy``, the row's zero-based position among rows with the same ``doc_id``."""
    catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(
        filesystem.literal(f"{path}/catalog")
    )
    catalog = catalog.withColumns(
        {"row": _shard_start_offset(row_starts) + col("row"), "key": struct("doc_id")}
    )
    duplicate_keys = (
        catalog.groupBy("key")
        .agg(F.min("row").alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    copy = coalesce(col("row") - col("first"), lit(0))
    return catalog.join(duplicate_keys, "key", "left").select(
        "doc_id", copy.alias("copy"), *_PLACE
    )


@dataclass(frozen=True)
class TokenStore:
    """Handle to a token store. It holds no SparkSession, so it can be serialized to tasks or a data loader."""

    path: str
    id_bytes: int
    end_id: int
    # Global document and token offsets at which each shard starts. The last element of each list is the total.
    row_starts: list[int]
    token_starts: list[int]
    index_sizes: list[int]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TokenStore:
        path = filesystem.qualify_path(spark, path)
        return cls(
            path, **json.loads(filesystem.read_text(spark, f"{path}/manifest.json"))
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored row."""
        return _read_catalog(spark, self.path, self.row_starts).select("doc_id", "copy")

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes three small reads regardless of store size."""
        key = f"{copy}" if doc_id is None else f"{copy}:{doc_id}"
        key_hash, fingerprint = (
            np.array(
                [xxhash.xxh64_intdigest(f"{name}:{key}".encode(), _SPARK_SEED)],
                np.uint64,
            )
            for name in _KEY_HASHES
        )
        file_id = (key_hash.item() >> 1) % len(self.index_sizes)
        num_keys = self.index_sizes[file_id]
        if not num_keys:
            return None
        with _open(_INDEX_FILE.format(self.path, file_id)) as index:
            bucket = perfect_hash.compute_buckets(key_hash, num_keys).item()
            pilot = np.frombuffer(
                index.read_at(PILOT.itemsize, bucket * PILOT.itemsize), PILOT
            )
            slot = perfect_hash.compute_slots(
                key_hash, fingerprint, pilot, num_keys
            ).item()
            [entry] = np.frombuffer(
                index.read_at(
                    ENTRY.itemsize, num_keys * PILOT.itemsize + slot * ENTRY.itemsize
                ),
                ENTRY,
            )
        if entry["fingerprint"] != fingerprint[0]:
            return None
        with _open(_SHARD_FILE.format(self.path, entry["shard"])) as shard:
            return self._read_ids(shard, int(entry["offset"]), int(entry["n_tokens"]))

    def lookup(self, keys: DataFrame, copy: Column | int = 0) -> DataFrame:
        """Return ``doc_id``, ``copy``, ``start``, ``n_tokens`` and ``token_ids`` for each row of ``keys`` in the store.

        ``start`` is the document's global token offset. Token ids are packed as little-endian unsigned 32-bit
        integers. Only keys and offsets are shuffled, first by index file and then by shard.
        """
        lookup_keys = keys.select(
            col("doc_id").cast("long"), lit(copy).cast("long").alias("copy")
        )
        schema = "doc_id long, copy long, shard long, offset long, n_tokens long"
        locations = map_batches(
            _partition_by_index_file(lookup_keys, len(self.index_sizes)),
            self._locate,
            schema,
        )
        by_shard = locations.repartitionById(
            len(self.token_starts) - 1, col("shard").cast("int")
        )
        with_tokens = map_batches(
            by_shard.sortWithinPartitions("offset"),
            self._fetch,
            f"{schema}, token_ids binary",
        )
        start = _shard_start_offset(self.token_starts) + col("offset")
        return with_tokens.select(
            "doc_id", "copy", start.alias("start"), "n_tokens", "token_ids"
        )

    def _locate(self, batches: Batches) -> Batches:
        index_bytes = None
        for keys in batches:
            file_id = keys["file"][0].as_py()
            num_keys = self.index_sizes[file_id]
            if not num_keys:
                continue
            if index_bytes is None:
                with _open(_INDEX_FILE.format(self.path, file_id)) as index:
                    index_bytes = index.read()
            hashes, fingerprints = _get_key_hashes(keys)
            pilots = np.frombuffer(index_bytes, PILOT, num_keys)[
                perfect_hash.compute_buckets(hashes, num_keys)
            ]
            slots = perfect_hash.compute_slots(hashes, fingerprints, pilots, num_keys)
            entries = np.frombuffer(
                index_bytes, ENTRY, num_keys, num_keys * PILOT.itemsize
            )[slots]
            locations = {name: entries[name].astype(np.int64) for name in _PLACE}
            candidates = pa.record_batch(
                {"doc_id": keys["doc_id"], "copy": keys["copy"], **locations}
            )
            yield candidates.filter(entries["fingerprint"] == fingerprints)

    def _fetch(self, batches: Batches) -> Batches:
        for batch in batches:
            with _open(
                _SHARD_FILE.format(self.path, batch["shard"][0].as_py())
            ) as shard:
                for rows in balanced_slices(batch["n_tokens"].to_numpy()):
                    locations = batch[rows]
                    starts, counts = (
                        locations["offset"].to_numpy(),
                        locations["n_tokens"].to_numpy(),
                    )
                    # Coalesce contiguous documents into a single read.
                    gaps = np.flatnonzero(starts[1:] != (starts + counts)[:-1]) + 1
                    runs = pairwise([0, *gaps, len(starts)])
                    ids = [
                        self._read_ids(shard, starts[first], counts[first:end].sum())
                        for first, end in runs
                    ]
                    yield locations.append_column(
                        "token_ids",
                        pack_ids(np.concatenate(ids), lengths_to_offsets(counts)),
                    )

    def _read_ids(self, shard: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            shard.read_at(count * self.id_bytes, offset * self.id_bytes),
            f"<u{self.id_bytes}",
            count,
        )


def _write_index_file(folder: str, batches: Batches) -> Batches:
    key_batches = list(batches)
    if not key_batches:
        return
    keys = pa.Table.from_batches(key_batches)
    file_id = key_batches[0]["file"][0].as_py()
    hashes, fingerprints = _get_key_hashes(keys)
    pilots = perfect_hash.find_pilots(hashes, fingerprints)
    slots = perfect_hash.compute_slots(
        hashes,
        fingerprints,
        pilots[perfect_hash.compute_buckets(hashes, len(keys))],
        len(keys),
    )
    entries = np.zeros(len(keys), ENTRY)
    entries["fingerprint"][slots] = fingerprints
    for name in _PLACE:
        entries[name][slots] = keys[name].to_numpy()
    with _open_atomic_write(_INDEX_FILE.format(folder, file_id)) as index:
        index.write(pilots.astype(PILOT).tobytes() + entries.tobytes())
    yield pa.record_batch({"file": [file_id], "keys": [len(keys)]})


def write_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> TokenStore:
    """Tokenize each row's ``text``, append ``end_id``, and write a new store atomically.

    Rows are range-partitioned by ``doc_id`` into ``shards`` shards, defaulting to Spark's shuffle partition count.
    Texts are shuffled once. Null and empty texts are stored as just ``end_id``, and long texts are not truncated.
    Every row is stored: null ids sort last, and rows with the same id are ordered by text hash and distinguished by a
    zero-based ``copy`` index. Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_tokenizer(spark, tokenizer_path, WordEncoder)
    id_bytes = get_encoder().id_bytes(end_id)

    def write_shard(folder: str, batches: Batches) -> Batches:
        first_batch = next(batches, None)
        shard_id = TaskContext.get().partitionId()
        if first_batch is None:
            return
        num_rows = num_tokens = 0
        with _open_atomic_write(_SHARD_FILE.format(folder, shard_id)) as shard:
            for batch in chain([first_batch], batches):
                ids, offsets = append_id(
                    *get_encoder().encode(TextBatch.of(batch["text"])), end_id
                )
                shard.write(ids.astype(f"<u{id_bytes}").tobytes())
                locations = dict(
                    zip(
                        _PLACE,
                        (
                            np.full(len(batch), shard_id),
                            num_tokens + offsets[:-1],
                            np.diff(offsets),
                        ),
                    )
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "row": num_rows + np.arange(len(batch)),
                        **locations,
                    }
                )
                num_rows, num_tokens = num_rows + len(batch), num_tokens + len(ids)

    texts = documents.select(
        col("doc_id").cast("long"),
        to_text().alias("text"),
        xxhash64("text").alias("tie"),
    )
    sort_cols = [asc_nulls_last("doc_id"), col("tie")]
    partitioned = (
        texts.repartitionByRange(shards, *sort_cols)
        if shards
        else texts.repartitionByRange(*sort_cols)
    )

    with filesystem.publishing(spark, path) as staging_dir:
        for name in ("shards", "index"):
            filesystem.make_folder(spark, f"{staging_dir}/{name}")
        catalog = map_batches(
            partitioned.sortWithinPartitions(*sort_cols),
            partial(write_shard, staging_dir),
            _CATALOG_SCHEMA,
        )
        catalog.write.parquet(f"{staging_dir}/catalog")
        manifest = asdict(_index_shards(spark, staging_dir, id_bytes, end_id))
        del manifest["path"]
        filesystem.write_text(
            spark, f"{staging_dir}/manifest.json", json.dumps(manifest)
        )
    return TokenStore.open(spark, path)


def _index_shards(
    spark: SparkSession, folder: str, id_bytes: int, end_id: int
) -> TokenStore:
    """Write the index for the shards in ``folder``. Only one row per file is collected to the driver."""
    catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(
        filesystem.literal(f"{folder}/catalog")
    )
    shard_stats = (
        catalog.groupBy("shard").agg(F.count("*"), F.sum("n_tokens")).collect()
    )
    shard_sizes = np.zeros(
        (max((row.shard for row in shard_stats), default=0) + 1, 2), np.int64
    )
    for shard_id, num_rows, num_tokens in shard_stats:
        shard_sizes[shard_id] = num_rows, num_tokens
    row_starts, token_starts = (
        lengths_to_offsets(column).tolist() for column in shard_sizes.T
    )

    num_files = max(len(shard_sizes), math.ceil(row_starts[-1] / KEYS_PER_INDEX_FILE))
    keys = _partition_by_index_file(_read_catalog(spark, folder, row_starts), num_files)
    key_counts = dict(
        map_batches(
            keys, partial(_write_index_file, folder), "file long, keys long"
        ).collect()
    )
    index_sizes = [key_counts.get(file_id, 0) for file_id in range(num_files)]
    return TokenStore(folder, id_bytes, end_id, row_starts, token_starts, index_sizes)
