"""A Parquet-backed table with atomic, idempotent commits.

Plain Parquet appends are neither atomic nor idempotent. Here each commit is staged and then renamed
to a numbered subdirectory, together with its attachments, such as rejected rows::

    sales/
        schema.json
        0000000001-append-history/rows/
        0000000002-append-4f1c.../rows/, rejected/, files/

A labelled commit is applied exactly once, even across job restarts. A table supports a single writer
at a time, and committed data is never deleted.

Tables that are updated per series are partitioned into hash buckets, as ``rows/_bucket=N/``. An update then
reads, writes and compacts only the buckets of the affected series.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stockcast import schemas
from stockcast.errors import SchemaMismatchError
from stockcast.operators.screening import prefilter_by_keys
from stockcast.runtime import create_local_dataframe
from stockcast.sources import filesystem
from stockcast.sources.filesystem import Writers

SCHEMA_FILE = "schema.json"
# Upserts are merged on read; after this many, a bucket is compacted to keep reads cheap.
UPSERTS_BEFORE_REWRITE = 32

_LABEL = re.compile(r"[A-Za-z0-9_.-]+")
_COMMIT_FOLDER = re.compile(
    rf"([0-9]{{10}})-(append|replace|upsert|compact)-({_LABEL.pattern})"
)


class Commit(NamedTuple):
    """Metadata for a completed commit."""

    number: int
    kind: str
    label: str
    path: str


@dataclass(frozen=True)
class Table:
    """A table with a fixed schema. ``keys`` are the upsert keys, and ``series`` the bucketing columns."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...] = ()
    series: tuple[str, ...] = ()
    buckets: int = 1
    # Cache of bucket IDs per commit. Commits are immutable, so each is listed only once.
    _listed: dict[Commit, frozenset[int]] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
        series: Sequence[str] = (),
    ) -> Table:
        """Create the table if it does not exist; raise if an existing table has a different schema or keys.

        If ``series`` (a subset of ``keys``) is given, the table is bucketed by those columns. The bucket count
        is fixed at creation to the number of shuffle partitions.
        """
        if not set(series) <= set(keys):
            raise ValueError(
                f"the series columns {list(series)} are not among the keys {list(keys)}"
            )
        if not cls.exists(spark, path):
            filesystem.make_folder(spark, path)
            if any(
                not name.startswith(("_", "."))
                for name in filesystem.list_names(spark, path)
            ):
                raise SchemaMismatchError(f"{path} holds other data and is not a table")
            num_buckets = (
                int(spark.conf.get("spark.sql.shuffle.partitions")) if series else 1
            )
            metadata = {
                "schema": schema.jsonValue(),
                "keys": list(keys),
                "series": list(series),
                "buckets": num_buckets,
            }
            filesystem.write_text(spark, f"{path}/{SCHEMA_FILE}", json.dumps(metadata))
            return cls(spark, path, schema, tuple(keys), tuple(series), num_buckets)
        table = cls.open(spark, path)
        if (table.schema, table.keys) != (schema, tuple(keys)):
            raise SchemaMismatchError(
                f"{path} is {table.schema.simpleString()} with keys {list(table.keys)}, "
                f"not {schema.simpleString()} with keys {list(keys)}"
            )
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open the existing table at ``path``."""
        metadata = json.loads(filesystem.read_text(spark, f"{path}/{SCHEMA_FILE}"))
        layout = (
            tuple(metadata["keys"]),
            tuple(metadata.get("series", ())),
            metadata.get("buckets", 1),
        )
        return cls(spark, path, StructType.fromJson(metadata["schema"]), *layout)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table exists at ``path``."""
        return filesystem.exists(spark, f"{path}/{SCHEMA_FILE}")

    def commits(self) -> list[Commit]:
        """List all commits, oldest first."""
        matches = map(
            _COMMIT_FOLDER.fullmatch, filesystem.list_names(self.spark, self.path)
        )
        return [
            Commit(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches if m
        ]

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self.commits())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally semi-joined to the key values in ``matching``.

        If ``matching`` includes all the series columns, other buckets are pruned and never listed or read.
        """
        buckets = range(self.buckets)
        if (
            matching is not None
            and self.series
            and set(self.series) <= set(matching.columns)
        ):
            buckets = [
                row[0] for row in matching.select(self._bucket()).distinct().collect()
            ]
        return self._resolve(self._live(buckets), matching)

    def superseded_folders(self) -> list[str]:
        """List the data directories that the current snapshot no longer needs, for retention cleanup."""
        live_commits = self._live(range(self.buckets))
        commit_buckets = [
            (commit, bucket)
            for commit in self.commits()
            for bucket in sorted(self._buckets_in(commit))
        ]
        return [
            self._folder(commit, bucket)
            for commit, bucket in commit_buckets
            if commit not in live_commits[bucket]
        ]

    def attachment(self, name: str, schema: StructType) -> DataFrame:
        """Read the Parquet attachment ``name`` from all commits into one DataFrame."""
        paths = [f"{commit.path}/{name}" for commit in self.commits()]
        return self._scan(
            [path for path in paths if filesystem.exists(self.spark, path)], schema
        )

    def append(
        self, rows: DataFrame, label: str | None = None, attach: Writers | None = None
    ) -> None:
        """Append ``rows``, dropping columns that are not in the table schema."""
        self._commit("append", self._conform(rows), label, attach)

    def replace(
        self, rows: DataFrame, label: str | None = None, attach: Writers | None = None
    ) -> None:
        """Overwrite the table's contents with ``rows``."""
        self._commit("replace", self._conform(rows), label, attach)

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        attach: Writers | None = None,
        delete: DataFrame | None = None,
    ) -> None:
        """Insert ``rows``, replacing all existing rows whose key appears in ``rows`` or ``delete``.

        Only the delta is written, so the cost is independent of table size. ``rows`` should contain
        one row, or one complete series, per key.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert on")
        self._compact()
        changes = self._conform(rows)
        if delete is not None:
            tombstones = delete.select(*self.keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit("upsert", changes, label, attach)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return (
            rows.select(*self.schema.names)
            .to(self.schema)
            .withColumn("_deleted", lit(False))
        )

    def _compact(self) -> None:
        """Compact the buckets that have reached the upsert threshold."""
        buckets_to_compact = {
            bucket: commits
            for bucket, commits in self._live(range(self.buckets)).items()
            if sum(commit.kind == "upsert" for commit in commits)
            >= UPSERTS_BEFORE_REWRITE
        }
        if buckets_to_compact:
            self._commit(
                "compact",
                self._conform(self._resolve(buckets_to_compact)),
                None,
                None,
                buckets_to_compact,
            )

    def _commit(
        self,
        kind: str,
        rows: DataFrame,
        label: str | None,
        attach: Writers | None,
        compacted_buckets: Collection[int] = (),
    ) -> None:
        label = label or uuid.uuid4().hex
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-', not {label!r}"
            )
        commits = self.commits()
        if any(commit.label == label for commit in commits):
            return
        version = commits[-1].number + 1 if commits else 1
        versioned_df = rows.withColumn("_commit", lit(version).cast(schemas.LONG))

        def write_buckets(path: str) -> None:
            bucketed_df = versioned_df.withColumn("_bucket", self._bucket()).hint(
                "rebalance", "_bucket"
            )
            bucketed_df.write.partitionBy("_bucket").parquet(path)
            # A compacted bucket needs a directory even when empty, so that it supersedes older commits.
            for bucket in compacted_buckets:
                filesystem.make_folder(self.spark, f"{path}/_bucket={bucket}")

        writers = {
            "rows": write_buckets if self.series else versioned_df.write.parquet,
            **(attach or {}),
        }
        filesystem.write_folder_atomically(
            self.spark, f"{self.path}/{version:010d}-{kind}-{label}", writers
        )

    def _bucket(self) -> Column:
        return pmod(
            xxhash64(
                *[col(name).cast(self.schema[name].dataType) for name in self.series]
            ),
            self.buckets,
        )

    def _folder(self, commit: Commit, bucket: int) -> str:
        return (
            f"{commit.path}/rows/_bucket={bucket}"
            if self.series
            else f"{commit.path}/rows"
        )

    def _buckets_in(self, commit: Commit) -> frozenset[int]:
        if not self.series:
            return frozenset([0])
        if commit not in self._listed:
            names = filesystem.list_names(self.spark, f"{commit.path}/rows")
            self._listed[commit] = frozenset(
                int(name.partition("=")[2]) for name in names if "=" in name
            )
        return self._listed[commit]

    def _live(self, buckets: Iterable[int]) -> dict[int, list[Commit]]:
        """Map each bucket to the commits that make up its current snapshot."""
        live_commits = {bucket: [] for bucket in buckets}
        pending_buckets = set(live_commits)
        for commit in reversed(self.commits()):
            matched_buckets = pending_buckets & self._buckets_in(commit)
            for bucket in matched_buckets:
                live_commits[bucket].append(commit)
            if commit.kind == "compact":
                pending_buckets -= matched_buckets
            if commit.kind == "replace" or not pending_buckets:
                break
        return live_commits

    def _resolve(
        self, live_commits: dict[int, list[Commit]], matching: DataFrame | None = None
    ) -> DataFrame:
        storage_schema = schemas.schema(
            self.schema, _deleted=schemas.BOOLEAN, _commit=schemas.LONG
        )
        commit_by_path = {
            self._folder(commit, bucket): commit
            for bucket, commits in live_commits.items()
            for commit in commits
        }
        upsert_commits = {
            commit for commit in commit_by_path.values() if commit.kind == "upsert"
        }

        def read_commits(commits: set[Commit]) -> DataFrame:
            df = self._scan(
                [path for path, commit in commit_by_path.items() if commit in commits],
                storage_schema,
            )
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        rows = read_commits(set(commit_by_path.values()) - upsert_commits)
        if upsert_commits:
            changes = read_commits(upsert_commits)
            is_superseded = [
                col(f"old.{key}") == col(f"new.{key}") for key in self.keys
            ]
            is_superseded.append(col("old._commit") < col("new._commit"))
            candidate_df, unaffected_df = prefilter_by_keys(rows, changes, self.keys)
            retained_df = unaffected_df.union(
                candidate_df.alias("old").join(
                    changes.alias("new"), is_superseded, "left_anti"
                )
            )
            if len(upsert_commits) > 1:
                latest_version = F.max("_commit").over(Window.partitionBy(*self.keys))
                changes = (
                    changes.withColumn("_newest", latest_version)
                    .filter("_commit = _newest")
                    .drop("_newest")
                )
            rows = retained_df.unionByName(changes.filter(~col("_deleted")))
        return rows.select(*self.schema.names)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(filesystem.literal, paths))
