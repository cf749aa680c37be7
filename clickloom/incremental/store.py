"""Partitioned Parquet tables with atomic, idempotent batch writes.

Overwriting Parquet in place corrupts the table if a job fails midway. Instead, each batch writes to
new folders and then commits a small manifest that lists the current folders of every partition.
Readers use the latest manifest, so a batch is visible in all of its tables or in none.

A batch writes only changed rows. Keyed tables are merge-on-read: readers take the latest row for
each key. A partition is compacted once many batches have appended to it.

A store supports one writer at a time. Files are never deleted; see :meth:`Store.unused_folders`.
"""

import hashlib
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.operators.running import top_n_per_group
from clickloom.operators.skew import lookup
from clickloom.sources import files
from clickloom.sources.literals import create_small_df
from clickloom.sources.typed import union_with_tag
from clickloom.sources.workspace import ScratchScope, materialize

PARTITION_COLUMN = "part"
MAX_PIECES = 32
BUCKETS_CONFIG_KEY = "spark.clickloom.storeBuckets"
DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class Table:
    """A table definition, partitioned by either the date or the hash bucket of a column."""

    name: str
    schema: str
    key: Sequence[str] = ()
    day_of: str | None = None
    bucket_of: str | None = None

    @property
    def file_schema(self) -> str:
        """The on-disk schema. Keyed tables add a batch version and a tombstone flag."""
        return (
            f"{self.schema}, _version bigint, _deleted boolean"
            if self.key
            else self.schema
        )


class Store:
    """A set of tables under one root folder.

    The number of ``buckets`` defaults to ``spark.clickloom.storeBuckets`` and is fixed by the
    first batch. A batch reads only the buckets of its keys, so use more buckets for small batches.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.folder = folder
        self._journal = files.VersionedJsonStore(spark, f"{folder}/manifests")
        buckets = buckets or int(
            spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS))
        )
        self._blank = {
            "buckets": buckets,
            "named_batches": [],
            "last_number": -1,
            "tables": {},
        }

    @property
    def manifest(self) -> dict:
        """The latest manifest: applied batches and the folders of every table and partition."""
        return self._journal.latest or self._blank

    def partitions(self, table: Table) -> set[str]:
        """Return the date or bucket partitions in which a table has files."""
        return set(self.manifest["tables"].get(table.name, {}))

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        among: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read a table as of the last committed batch.

        ``partitions`` prunes partitions, ``among`` keeps rows that match it on all of its columns,
        and ``where`` is a row filter. These are applied before selecting the latest row per key,
        so once a key matches the filters, its later versions must match them too.
        """
        partition_writes = [
            (partition, write_id)
            for partition, write_ids in self.manifest["tables"]
            .get(table.name, {})
            .items()
            if partitions is None or partition in partitions
            for write_id in write_ids
        ]
        if not partition_writes:
            return create_small_df(self.spark, [], table.schema)
        paths = [
            f"{self.folder}/{table.name}/{write_id}/{PARTITION_COLUMN}={part}"
            for part, write_id in partition_writes
        ]
        df = self.spark.read.schema(table.file_schema).parquet(*paths)
        columns = StructType.fromDDL(table.schema).names
        if where is not None:
            df = df.filter(where)
        if among is not None:
            df = lookup(df, among.distinct(), among.columns, columns, how="inner")
        if table.key:
            if len(partition_writes) > len(dict(partition_writes)):
                df = top_n_per_group(df, table.key, [F.desc("_version")], 1, "_age")
            df = df.filter("NOT _deleted")
        return df.select(*columns)

    def apply(
        self, batch_id: str | int, batch_df: DataFrame, merge_fn: "Merge"
    ) -> bool:
        """Merge and commit a batch. Return False if it was already applied.

        A batch ID is a name or an increasing number; for numbers, only the high-water mark is kept.
        The manifest holds only the latest name; each earlier name has its own receipt file.
        """
        manifest = self.manifest
        if isinstance(batch_id, int):
            is_new = batch_id > manifest["last_number"]
            batch_marker = {"last_number": batch_id}
        else:
            is_new = not self._has_applied(batch_id)
            batch_marker = {"named_batches": [batch_id]}
        if is_new:
            write_batch = WriteBatch(self, self._journal.version + 1)
            with ScratchScope():
                merge_fn(write_batch, batch_df)
            self._write_receipts()
            self._journal.publish(
                {**manifest, **batch_marker, "tables": write_batch.tables}
            )
        return is_new

    def unused_folders(self, table: Table) -> list[str]:
        """List superseded or uncommitted partition folders for a retention job to clean up."""
        active_writes = self.manifest["tables"].get(table.name, {})
        root = f"{self.folder}/{table.name}"
        return [
            f"{root}/{write_dir.name}/{PARTITION_COLUMN}={partition}"
            for write_dir in files.list_entries(self.spark, root)
            for partition in _list_partitions(self.spark, f"{root}/{write_dir.name}")
            if write_dir.name not in active_writes.get(partition, [])
        ]

    def _has_applied(self, batch_name: str) -> bool:
        is_latest = batch_name in self.manifest["named_batches"]
        return is_latest or files.exists(self.spark, self._receipt(batch_name))

    def _write_receipts(self) -> None:
        """Write receipts for committed batch names only, so a failed batch never gets one."""
        for batch_name in self.manifest["named_batches"]:
            if not files.exists(self.spark, self._receipt(batch_name)):
                files.write_text(self.spark, self._receipt(batch_name), batch_name)

    def _receipt(self, batch_name: str) -> str:
        return (
            f"{self.folder}/receipts/{hashlib.sha256(batch_name.encode()).hexdigest()}"
        )


class WriteBatch:
    """The staged writes of one batch, one per table. ``read`` sees the pre-batch snapshot."""

    def __init__(self, store: Store, version: int):
        self.store = store
        self.read = store.read
        self.tables = dict(store.manifest["tables"])
        self._version = version

    def partitions_of(self, table: Table, df: DataFrame) -> set[str]:
        """Return the partitions of ``table`` that the rows of ``df`` belong to."""
        return {
            str(row[0])
            for row in df.select(self._partition(table)).distinct().collect()
        }

    def put(
        self, table: Table, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Append rows or, for a keyed table, upsert them and write tombstones for ``deleted``."""
        writes = dict(self.tables.get(table.name, {}))
        changes_df = _conform_to_schema(table, df, self._version)
        if deleted is not None:
            changes_df = changes_df.union(
                _conform_to_schema(table, deleted, self._version, is_deleted=True)
            )
        if to_compact := [
            part for part, write_ids in writes.items() if len(write_ids) >= MAX_PIECES
        ]:
            compacted = self._write(
                table, _conform_to_schema(table, self.read(table, to_compact), 0)
            )
            writes = {
                part: write_ids
                for part, write_ids in writes.items()
                if part not in to_compact
            }
            writes |= compacted
        for part, write_ids in self._write(table, changes_df).items():
            writes[part] = writes.get(part, []) + write_ids
        self.tables[table.name] = writes

    def written(self, table: Table) -> DataFrame:
        """Read back the rows that this batch upserted into a keyed table."""
        spark = self.store.spark
        committed_writes = self.store.manifest["tables"].get(table.name, {})
        paths = [
            f"{self.store.folder}/{table.name}/{write_ids[-1]}/{PARTITION_COLUMN}={part}"
            for part, write_ids in self.tables.get(table.name, {}).items()
            if write_ids != committed_writes.get(part)
        ]
        if not paths:
            return create_small_df(spark, [], table.schema)
        df = spark.read.schema(table.file_schema).parquet(*paths)
        # A partition that was only compacted contains rows from earlier batches.
        upserted_df = df.filter(f"_version = {self._version} AND NOT _deleted")
        return upserted_df.select(*StructType.fromDDL(table.schema).names)

    def lookalikes(self, table: Table, df: DataFrame) -> DataFrame:
        """Return stored rows whose hash matches a row of ``df``. Only hashes are shuffled."""
        stored_df = self.read(table, self.partitions_of(table, df))
        row_hash = F.xxhash64(*stored_df.columns).alias("_digest")
        incoming_hashes = (
            _conform_to_schema(table, df, self._version).select(row_hash).distinct()
        )
        matched_hashes = materialize(
            stored_df.select(row_hash)
            .join(incoming_hashes, "_digest", "left_semi")
            .distinct()
        )
        hashed_df = stored_df.select("*", row_hash)
        return lookup(
            hashed_df, matched_hashes, ["_digest"], stored_df.columns, how="inner"
        ).drop("_digest")

    def put_unseen(self, table: Table, df: DataFrame) -> DataFrame:
        """Insert and return the distinct rows that are not already in the table."""
        existing_df = self.lookalikes(table, df)
        grouped = union_with_tag(
            {"offered": df, "known": existing_df}, "source"
        ).groupBy(*existing_df.columns)
        flagged_df = grouped.agg(F.expr("bool_and(source = 'offered') AS is_new"))
        new_df = materialize(flagged_df.filter("is_new").drop("is_new"))
        self.put(table, new_df)
        return new_df

    def _write(self, table: Table, df: DataFrame) -> dict[str, list[str]]:
        write_id = uuid.uuid4().hex
        path = f"{self.store.folder}/{table.name}/{write_id}"
        # Rebalance so a small partition gets one file and a large one is split across tasks.
        rebalanced_df = df.withColumn(PARTITION_COLUMN, self._partition(table)).hint(
            "rebalance", PARTITION_COLUMN
        )
        # Sort by key so predicate pushdown can skip row groups.
        sorted_df = rebalanced_df.sortWithinPartitions(PARTITION_COLUMN, *table.key)
        sorted_df.write.partitionBy(PARTITION_COLUMN).parquet(path)
        return {part: [write_id] for part in _list_partitions(self.store.spark, path)}

    def _partition(self, table: Table) -> Column:
        if table.day_of:
            return F.expr(f"date({table.day_of})")
        buckets = self.store.manifest["buckets"]
        return F.expr(f"pmod(xxhash64({table.bucket_of}), {buckets})")


MergeFn = Callable[[WriteBatch, DataFrame], None]


def expand_day_partitions(
    days: Collection[str], before: int = 0, after: int = 0
) -> set[str]:
    """Return each day partition plus the ``before`` preceding and ``after`` following days."""
    ordinals = [date.fromisoformat(day).toordinal() for day in days]
    return {
        date.fromordinal(neighbour).isoformat()
        for ordinal in ordinals
        for neighbour in range(
            max(1, ordinal - before), min(ordinal + after, date.max.toordinal()) + 1
        )
    }


def _conform_to_schema(
    table: Table, df: DataFrame, version: int, is_deleted: bool = False
) -> DataFrame:
    fields = StructType.fromDDL(table.schema).fields
    columns = [
        f"cast({field.name} AS {field.dataType.simpleString()})" for field in fields
    ]
    metadata_columns = (
        [f"{version}L AS _version", f"{is_deleted} AS _deleted"] if table.key else []
    )
    return df.selectExpr(*columns, *metadata_columns)


def _list_partitions(spark: SparkSession, path: str) -> list[str]:
    parsed_names = [
        entry.name.partition("=") for entry in files.list_entries(spark, path)
    ]
    return [value for column, _, value in parsed_names if column == PARTITION_COLUMN]
