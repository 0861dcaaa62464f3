"""A bucketed table with one row per integer key, where an upsert rewrites only the affected buckets."""

import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from starmill.operators.joins import broadcast_if_small
from starmill.sources.folders import Folder
from starmill.sources.parquet import create_literal_df
from starmill.sources.scratch import estimate_size_bytes
from starmill.sources.warehouse import Warehouse

BUCKET_BYTES_SETTING = "starmill.bucket.targetBytes"
_DEFAULT_BUCKET_BYTES = 128 * 1024 * 1024
# Ranges of 2^16 consecutive keys share a bucket, since new and recently updated records have nearby ids.
_RUN_BITS = 16
_MAX_FILES_PER_BUCKET = 8
_BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class _Commit:
    """Commit metadata: the table schema, the bucket count and the write folder of each non-empty bucket."""

    schema: str
    buckets: int = 16
    writes: dict[str, str] = field(default_factory=dict)


class BucketedTable:
    """A copy-on-write table: each write puts its buckets in a new folder, then commits every bucket's location.

    A write that fails before its commit leaves the previous version readable. The bucket count doubles as the table
    grows, and each resize rewrites the whole table. Keys must not be null, and concurrent writers are not supported.
    """

    def __init__(self, warehouse: Warehouse, name: str, key: str):
        self.key = key
        self._spark = warehouse.spark
        self._commits = warehouse.folder(name)
        self._writes = Folder(warehouse.spark, f"{warehouse.location}/{name}/buckets")
        self._written_here: set[str] = set()

    def read(self) -> DataFrame:
        """Read all rows as of the current commit."""
        commit = self._current()
        if commit is None:
            raise LookupError(f"Nothing has been committed to {self._writes.path}")
        return self._read(commit, commit.writes)

    def rows_near(self, df: DataFrame) -> DataFrame:
        """Read only the buckets that the keys of ``df`` map to."""
        commit = self._current() or _Commit(df.schema.toNullable().toDDL())
        return self._read(commit, self._buckets_of(df, commit))

    def upsert(self, changes: DataFrame) -> None:
        """Update matching keys and insert new ones in a single commit. ``changes`` must be materialized."""
        current = self._current()
        base_commit = current or _Commit(changes.schema.toNullable().toDDL())
        affected = self._buckets_of(changes, base_commit)
        if current and not affected:
            return
        num_buckets = self._buckets_needed(base_commit, affected, changes)
        to_rewrite = (
            affected if num_buckets == base_commit.buckets else set(base_commit.writes)
        )
        existing = self._read(base_commit, to_rewrite)
        skip_compaction = num_buckets == base_commit.buckets and len(
            existing.inputFiles()
        ) <= _MAX_FILES_PER_BUCKET * len(affected)
        write_name = self._write(
            changes, existing, num_buckets, regather=not skip_compaction
        )

        unchanged = {
            bucket: name
            for bucket, name in base_commit.writes.items()
            if bucket not in to_rewrite
        }
        new_commit = _Commit(
            base_commit.schema,
            num_buckets,
            unchanged | dict.fromkeys(self._buckets_in(write_name), write_name),
        )
        self._commits.publish(**asdict(new_commit))
        # Keep the previous commit's files, since a reader may still be using them.
        for unreferenced in self._written_here - {
            *new_commit.writes.values(),
            *base_commit.writes.values(),
        }:
            self._writes.discard_child(unreferenced)
            self._written_here.remove(unreferenced)

    def superseded(self) -> list[str]:
        """List bucket folders not referenced by the current commit, for a retention job to clean up between writes."""
        active = (self._current() or _Commit("")).writes
        folders = [
            (name, bucket)
            for name in self._writes.names()
            for bucket in self._buckets_in(name)
        ]
        return [
            self._writes.path_of(f"{name}/{bucket}")
            for name, bucket in folders
            if active.get(bucket) != name
        ]

    def _buckets_needed(
        self, commit: _Commit, affected: set[str], changes: DataFrame
    ) -> int:
        """Return the required bucket count, estimating the full table size only if the affected buckets are too big."""
        target_bytes = int(
            self._spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        added_bytes = estimate_size_bytes(changes)
        if added_bytes + estimate_size_bytes(
            self._read(commit, affected)
        ) <= target_bytes * max(len(affected), 1):
            return commit.buckets
        total_bytes = added_bytes + estimate_size_bytes(
            self._read(commit, commit.writes)
        )
        return max(
            commit.buckets, 2 ** math.ceil(math.log2(total_bytes / target_bytes))
        )

    def _write(
        self,
        changes: DataFrame,
        existing: DataFrame,
        num_buckets: int,
        *,
        regather: bool,
    ) -> str:
        """Write the merged rows to a new folder and return its name.

        Each existing file holds a single bucket, so only the changes are rebalanced unless ``regather`` is set.
        """
        unchanged = existing.join(
            broadcast_if_small(changes.select(self.key)), self.key, "left_anti"
        )
        changes, unchanged = (
            df.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets))
            for df in (changes, unchanged)
        )
        if regather:
            merged = changes.unionByName(unchanged).hint("rebalance", _BUCKET_COLUMN)
        else:
            merged = changes.hint("rebalance", _BUCKET_COLUMN).unionByName(unchanged)
        write_name = self._writes.make_child("write")
        self._written_here.add(write_name)
        merged.write.mode("append").partitionBy(_BUCKET_COLUMN).parquet(
            self._writes.path_of(write_name)
        )
        return write_name

    def _current(self) -> _Commit | None:
        version = self._commits.current()
        return _Commit(**version.facts) if version else None

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(
            xxhash64(shiftright(col(self.key).cast("long"), _RUN_BITS)),
            lit(num_buckets),
        )

    def _buckets_of(self, df: DataFrame, commit: _Commit) -> set[str]:
        return {
            f"{_BUCKET_COLUMN}={bucket_id}"
            for (bucket_id,) in df.select(self._bucket(commit.buckets))
            .distinct()
            .collect()
        }

    def _buckets_in(self, write_name: str) -> list[str]:
        entries = Folder(self._spark, self._writes.path_of(write_name)).names()
        return [entry for entry in entries if entry.startswith(_BUCKET_COLUMN)]

    def _read(self, commit: _Commit, buckets: Iterable[str]) -> DataFrame:
        existing_buckets = sorted(commit.writes.keys() & buckets)
        if not existing_buckets:
            return create_literal_df(self._spark, [], commit.schema)
        paths = [
            self._writes.path_of(f"{commit.writes[bucket]}/{bucket}")
            for bucket in existing_buckets
        ]
        return self._spark.read.schema(commit.schema).parquet(
            *paths, recursiveFileLookup=True
        )
