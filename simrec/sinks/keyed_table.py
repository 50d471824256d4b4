"""Upserts and deletes on plain Parquet, for tables with small incremental updates."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from simrec import files
from simrec.errors import require_positive
from simrec.operators.joins import LookupTable
from simrec.runtime import create_local_df, unique_name

NUM_BUCKETS = 16

_BUCKET_COLUMN = "key_bucket"
_COMMITS_DIR = "_commits"


class KeyedTable:
    """A versioned, hash-bucketed, merge-on-read table with one row per key.

    An upsert writes only the changed rows, and readers take the latest row per key. Each bucket
    is compacted independently after ``snapshot_every`` changes to bound read amplification. A
    version becomes visible once its commit file, which lists each bucket's directories, exists.
    Files are never deleted here; unreferenced directories can be left to a retention policy.

    Choose ``buckets`` so that a single bucket is cheap to read. An existing table keeps its
    original bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema_ddl: str,
        keys: Sequence[str],
        buckets: int = NUM_BUCKETS,
        snapshot_every: int = 16,
    ):
        require_positive(buckets=buckets, snapshot_every=snapshot_every)
        self.spark = spark
        self.folder = table_dir
        self.keys = list(keys)
        self.columns = schema_ddl
        self.schema = StructType.fromDDL(schema_ddl)
        self.buckets = buckets
        self.snapshot_every = snapshot_every

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self._versions(), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table at its latest version, or at the last version preceding ``before``."""
        return self._newest_rows(self._stored(self._bucket_folders(before)))

    def look_up(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but filter to the keys in ``keys_df`` and scan only their buckets."""
        bucket_paths = self._bucket_folders(before)
        lookup_keys = LookupTable(keys_df.select(*self.keys).distinct())
        bucket_ids = lookup_keys.table.agg(
            F.collect_set(self._bucket(len(bucket_paths)))
        ).first()[0]
        versioned_df = self._stored(bucket_paths[bucket] for bucket in bucket_ids)
        return self._newest_rows(lookup_keys.join(versioned_df, self.keys, "left_semi"))

    def upsert(
        self, updates: DataFrame, version: int, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``updates`` and delete the keys in ``deletes``; keys must be unique across both.

        Replaying the latest version, as a restarted stream does, leaves the table unchanged.
        The input is still evaluated, because streaming state only advances when it is computed.
        """
        expected_version = self.next_version()
        if version < expected_version - 1:
            raise ValueError(
                f"{self.folder} is at version {expected_version - 1}, beyond {version}; "
                "a stream that starts afresh needs a new table"
            )
        changes = self._stamp(updates, version, deleted=False)
        if deletes is not None:
            changes = changes.unionByName(
                self._stamp(deletes.select(*self.keys), version, True)
            )
        bucket_paths = self._bucket_folders(before=version)
        for bucket, path in self._write(
            changes, f"{version:012d}_changes", len(bucket_paths)
        ):
            bucket_paths[bucket].append(path)
        if version < expected_version:
            return

        if to_compact := [
            paths for paths in bucket_paths if len(paths) > self.snapshot_every
        ]:
            compacted_df = self._stamp(
                self._newest_rows(self._stored(to_compact)), version, deleted=False
            )
            bucket_paths = [
                paths if len(paths) <= self.snapshot_every else []
                for paths in bucket_paths
            ]
            for bucket, path in self._write(
                compacted_df, f"{version:012d}_snapshot", len(bucket_paths)
            ):
                bucket_paths[bucket].append(path)
        temp_commit_path = f"{self.folder}/{_COMMITS_DIR}/{unique_name('draft')}"
        files.write_text(self.spark, temp_commit_path, json.dumps(bucket_paths))
        files.move(self.spark, temp_commit_path, self._commit_file(version))

    def _bucket(self, buckets: int) -> Column:
        key_cols = (F.col(name).cast(self.schema[name].dataType) for name in self.keys)
        return F.pmod(F.xxhash64(*key_cols), F.lit(buckets))

    def _write(self, df: DataFrame, prefix: str, buckets: int) -> list[tuple[int, str]]:
        """Write ``df`` to a new directory and return its (bucket ID, relative path) pairs."""
        dir_name = unique_name(prefix)
        bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(buckets))
        writer = bucketed_df.hint("rebalance", _BUCKET_COLUMN).write.partitionBy(
            _BUCKET_COLUMN
        )
        writer.parquet(f"{self.folder}/{dir_name}")
        entries = files.list_directory(self.spark, f"{self.folder}/{dir_name}")
        return [
            (int(entry.split("=")[1]), f"{dir_name}/{entry}")
            for entry in entries
            if "=" in entry
        ]

    def _stamp(self, df: DataFrame, version: int, deleted: bool) -> DataFrame:
        metadata_cols = {
            "_version": F.lit(version).cast("long"),
            "_deleted": F.lit(deleted),
        }
        return df.to(self.schema).withColumns(metadata_cols)

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/{_COMMITS_DIR}/{version:012d}"

    def _versions(self) -> list[int]:
        names = files.list_directory(self.spark, f"{self.folder}/{_COMMITS_DIR}")
        return [int(name) for name in names if name.isdigit()]

    def _bucket_folders(self, before: int | None) -> list[list[str]]:
        """Return each bucket's directories in the latest commit (preceding ``before``, if set)."""
        versions = [
            version
            for version in self._versions()
            if before is None or version < before
        ]
        if not versions:
            return [[] for _ in range(self.buckets)]
        return json.loads(files.read_text(self.spark, self._commit_file(max(versions))))

    def _stored(self, buckets: Iterable[list[str]]) -> DataFrame:
        schema = f"{self.columns}, _version bigint, _deleted boolean"
        paths = [
            f"{self.folder}/{path}"
            for relative_paths in buckets
            for path in relative_paths
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _newest_rows(self, versioned_df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest_row = F.max_by(F.struct(*value_cols, "_deleted"), "_version").alias(
            "newest"
        )
        latest_df = (
            versioned_df.groupBy(*self.keys)
            .agg(latest_row)
            .select(*self.keys, "newest.*")
        )
        return latest_df.filter("NOT _deleted").select(*self.schema.names)
