"""Parquet tables with atomic multi-table commits for incremental jobs.

Plain Parquet cannot safely overwrite part of a table, so data files are immutable: every write goes to a new folder
(a "piece"), and a small commit file lists the folders that make up each table. A job that fails midway publishes no
commit and leaves the tables unchanged. Only the partitions affected by a batch are read or rewritten.
"""

import json
import logging
import math
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from spokeslice.functions.wallclock import date_of
from spokeslice.runtime.folders import Folder, join_path
from spokeslice.sources.tables import literal_table

DAYS_PER_PARTITION_SETTING = "spark.spokeslice.daysPerPartition"
MAX_BROADCAST_KEYS = 1_000_000

_PARTITION_COLUMN = "partition"
# Sentinel partition for rows removed during a rewrite. No commit ever references it.
_REMOVED = -2
_NUM_SALT_BUCKETS = 256

_log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A stored table, range-partitioned on ``partition_by``: a date, timestamp or id that is immutable per ``key``."""

    name: str
    schema: str
    partition_by: str
    key: tuple[str, ...] = ()


@dataclass(frozen=True)
class Layout:
    """A store's partitioning settings, fixed by the first commit. Use narrower ranges for higher-volume feeds."""

    days_per_partition: int = 64
    ids_per_partition: int = 1 << 24
    # Partition numbers wrap around at this limit, so outlier dates and sparse ids cannot bloat the commit file.
    max_partitions: int = 8192
    # A partition is compacted when appends have fragmented it into more folders than this.
    max_pieces: int = 32

    @classmethod
    def for_rows(cls, rows: int) -> "Layout":
        """Return a layout whose partition count and partition size both grow with the square root of the row count."""
        root = math.isqrt(rows) + 1
        return cls(
            days_per_partition=max(1, min(256, (1 << 17) // root)),
            ids_per_partition=max(1 << 16, 128 * root),
        )


class TableStore:
    """The tables in one folder, as of its latest commit. Supports a single writer and any number of readers."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.layout = layout or Layout(
            int(
                spark.conf.get(
                    DAYS_PER_PARTITION_SETTING, str(Layout.days_per_partition)
                )
            )
        )
        self._commits = Folder(spark, join_path(folder, "commits"))
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit, discarding any uncommitted changes."""
        self.version = self._commits.last_numbered(_commit_name)
        state = (
            json.loads(self._commits.read_text(_commit_name(self.version)))
            if self.version
            else {}
        )
        self.last_batch: int = state.get("last_batch", -1)
        self.layout = Layout(**state["layout"]) if state else self.layout
        self._pieces: dict[str, dict[str, list[str]]] = state.get("tables", {})

    @contextmanager
    def transaction(self, batch_id: int | None = None) -> Iterator[None]:
        """Atomically commit all changes made inside the block, along with the id of their micro-batch."""
        self.refresh()
        try:
            yield
            last_batch = self.last_batch if batch_id is None else batch_id
            state = {
                "last_batch": last_batch,
                "layout": asdict(self.layout),
                "tables": self._pieces,
            }
            self._commits.publish_text(
                _commit_name(self.version + 1), json.dumps(state)
            )
            _log.info("committed version %d of %s", self.version + 1, self.folder)
        finally:
            self.refresh()

    def has(self, table: TableSpec) -> bool:
        return table.name in self._pieces

    def folders(
        self, table: TableSpec, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's current data folders, which any Parquet reader can load."""
        return [
            self._path(table, piece, partition)
            for partition, pieces in self._pieces.get(table.name, {}).items()
            if partitions is None or partition in partitions
            for piece in pieces
        ]

    def unused_folders(self, table: TableSpec) -> list[str]:
        """Return superseded or uncommitted folders. They are safe to delete while no job is running."""
        root = join_path(self.folder, table.name)
        all_folders = {
            join_path(root, piece, name)
            for piece in Folder(self.spark, root).names()
            for name in Folder(self.spark, join_path(root, piece)).names()
        }
        return sorted(all_folders.difference(self.folders(table)))

    def read(
        self, table: TableSpec, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later changes to the store do not affect it."""
        return self._read_folders(table, self.folders(table, partitions))

    def partition_of(self, rows: DataFrame, column: str) -> Column:
        """Return an expression that maps ``column`` to a partition number. Nulls get their own partition, -1."""
        if isinstance(rows.schema[column].dataType, IntegralType):
            range_index = col(column) / self.layout.ids_per_partition
        else:
            range_index = unix_date(date_of(column)) / self.layout.days_per_partition
        return coalesce(
            pmod(floor(range_index), lit(self.layout.max_partitions)), lit(-1)
        )

    def partitions_of(self, rows: DataFrame, column: str) -> set[str]:
        """Collect the distinct partitions of a column's values. ``max_partitions`` bounds the size of the result."""
        return {
            str(row[0])
            for row in rows.select(self.partition_of(rows, column)).distinct().collect()
        }

    def append(self, table: TableSpec, rows: DataFrame) -> tuple[DataFrame, set[str]]:
        """Append rows, compacting fragmented partitions. Return the new rows as stored, and their partitions."""
        typed_df = rows.to(StructType.fromDDL(table.schema))
        piece, partitions = self._write_piece(
            table, typed_df, self.partition_of(typed_df, table.partition_by)
        )
        pieces = self._pieces.setdefault(table.name, {})
        for partition in partitions:
            pieces.setdefault(partition, []).append(piece)
        if fragmented := {
            partition
            for partition in partitions
            if len(pieces[partition]) > self.layout.max_pieces
        }:
            self.replace(table, self.read(table, fragmented), fragmented)
        return (
            self._read_folders(
                table, [self._path(table, piece, partition) for partition in partitions]
            ),
            partitions,
        )

    def append_unseen(
        self,
        table: TableSpec,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> tuple[DataFrame, set[str]]:
        """Deduplicate rows by key and append those not already stored. Rows that share a key must be identical.

        Pass ``partitions`` if the rows' partitions are already known.
        """
        key_columns = list(table.key)
        new_df = rows.dropDuplicates(key_columns)
        if self.folders(table):
            partitions = (
                self.partitions_of(rows, table.partition_by)
                if partitions is None
                else partitions
            )
            new_df = new_df.join(self.read(table, partitions), key_columns, "left_anti")
        return self.append(table, new_df)

    def replace(
        self,
        table: TableSpec,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``."""
        pieces = self._pieces.get(table.name, {})
        for partition in list(pieces if partitions is None else partitions):
            pieces.pop(partition, None)
        self.append(table, rows)

    def replace_keys(
        self,
        table: TableSpec,
        keys: DataFrame,
        rows: DataFrame,
        partitions: Collection[str],
        combine: Transform | None = None,
    ) -> DataFrame:
        """Delete the stored rows matching ``keys`` and insert ``rows``; both must fall within ``partitions``.

        If ``combine`` is given, the candidates are the deleted rows plus ``rows``, and it reduces them to the rows to
        insert; ``keys`` must then be unique. Either way, the partitions are read once. Return the candidate rows.
        """
        existing_df = self.read(table, partitions)
        key_columns = list(table.key)
        if combine is None:
            self.replace(
                table,
                existing_df.join(keys, key_columns, "left_anti").unionByName(rows),
                partitions,
            )
            return rows

        flagged_df = existing_df.join(
            keys.select(*key_columns, lit(_REMOVED).alias(_PARTITION_COLUMN)),
            key_columns,
            "left",
        )
        partition_expr = coalesce(
            _PARTITION_COLUMN, self.partition_of(existing_df, table.partition_by)
        )
        piece, written = self._write_piece(table, flagged_df, partition_expr)
        retained = written - {str(_REMOVED)}
        removed_df = self._read_folders(
            table,
            [self._path(table, piece, partition) for partition in written - retained],
        )
        candidates_df = removed_df.unionByName(rows)
        self.replace(table, combine(candidates_df), partitions)
        for partition in retained:
            self._pieces[table.name].setdefault(partition, []).append(piece)
        return candidates_df

    def recompute(
        self,
        table: TableSpec,
        changed: DataFrame,
        source: DataFrame,
        aggregate: Transform,
        partitions: Collection[str],
    ) -> None:
        """Recompute the rows for the keys in ``changed`` from ``source``, deleting keys that no longer produce a row.

        Only source rows with those keys are aggregated. A small key set is broadcast to filter the source during the
        scan. A large one needs a shuffle join, which is salted to avoid skew from hot keys.
        """
        key_columns = list(table.key)
        keys_df = changed.select(*key_columns).distinct()
        if keys_df.count() <= MAX_BROADCAST_KEYS:
            keys_df = broadcast(keys_df)
            affected_df = source.join(keys_df, key_columns, "left_semi")
        else:
            salted_df = source.withColumn(
                "_salt", pmod(xxhash64(*source.columns), lit(_NUM_SALT_BUCKETS))
            )
            salted_keys_df = (
                salted_df.select(*key_columns, "_salt")
                .distinct()
                .join(keys_df, key_columns)
            )
            affected_df = salted_df.join(
                salted_keys_df, [*key_columns, "_salt"], "left_semi"
            ).drop("_salt")
        self.replace_keys(table, keys_df, aggregate(affected_df), partitions)

    def upsert(
        self,
        table: TableSpec,
        rows: DataFrame,
        combine: Transform,
        partitions: Collection[str],
    ) -> None:
        """Merge ``rows`` into their ``partitions``; ``combine`` reduces existing and new rows to those to keep."""
        union_df = self.read(table, partitions).unionByName(
            rows.to(StructType.fromDDL(table.schema))
        )
        self.replace(table, combine(union_df), partitions)

    def _write_piece(
        self, table: TableSpec, rows: DataFrame, partition_expr: Column
    ) -> tuple[str, set[str]]:
        """Write a new piece without registering it in the table. Return its name and partitions."""
        piece = uuid.uuid4().hex
        piece_path = join_path(self.folder, table.name, piece)
        output_df = rows.withColumn(_PARTITION_COLUMN, partition_expr)
        # Rebalancing writes a small partition as one file and splits a skewed one across several tasks.
        output_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(piece_path)
        return piece, {
            name.removeprefix(f"{_PARTITION_COLUMN}=")
            for name in Folder(self.spark, piece_path).names()
        }

    def _path(self, table: TableSpec, piece: str, partition: str) -> str:
        return join_path(
            self.folder, table.name, piece, f"{_PARTITION_COLUMN}={partition}"
        )

    def _read_folders(self, table: TableSpec, folders: list[str]) -> DataFrame:
        if folders:
            return self.spark.read.schema(table.schema).parquet(*folders)
        return literal_table(self.spark, [], table.schema)


def _commit_name(version: int) -> str:
    return f"{version:012d}.json"
