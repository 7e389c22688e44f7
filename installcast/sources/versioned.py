"""Versioned Parquet tables with atomic commits, so a job can be stopped at any point and resumed.

Each change is written to its own version folder and becomes visible only once recorded in the commit log,
so readers never see a partial write. Write cost scales with the data changed rather than the table size.

A table supports one writer at a time. Committed folders are never deleted, since a reader may still be
using them; `superseded` lists those that a retention job can remove.
"""

from collections.abc import Callable, Container, Mapping, Sequence
from urllib import parse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from installcast.sources.folders import (
    count_matches,
    create_marker,
    list_matching_paths,
)
from installcast.sources.tables import create_parameter_table, write_table

_VERSION_COLUMN = "_version"

# Numbers in file names are zero-padded to this width so that they sort lexicographically.
_ZERO_PAD_WIDTH = 10


class CommitLog:
    """An ordered log of committed step names. Each entry is an empty marker file, so commits are atomic."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __len__(self) -> int:
        return count_matches(self._spark, f"{self._folder}/*.done")

    def __contains__(self, entry: str) -> bool:
        return (
            count_matches(self._spark, self._marker("?" * _ZERO_PAD_WIDTH, entry)) > 0
        )

    def entries(self) -> list[str]:
        markers = (
            path.rpartition("/")[2]
            for path in list_matching_paths(self._spark, f"{self._folder}/*.done")
        )
        return [
            parse.unquote(name[_ZERO_PAD_WIDTH + 1 :].removesuffix(".done"))
            for name in markers
        ]

    def record(self, entry: str) -> None:
        create_marker(
            self._spark, self._marker(f"{len(self) + 1:0{_ZERO_PAD_WIDTH}}", entry)
        )

    def _marker(self, sequence_number: str, entry: str) -> str:
        return f"{self._folder}/{sequence_number}-{parse.quote(entry, safe='')}.done"


class _VersionedTable:
    """Base class for tables with a declared schema and versions numbered from 1."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.path = path
        self.changes = CommitLog(spark, f"{path}/_ledger")
        self._spark = spark
        self._schema = schema

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version:0{_ZERO_PAD_WIDTH}}"

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self._schema}, {_VERSION_COLUMN} bigint"
        if not folders:
            return create_parameter_table(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _commit(
        self, df: DataFrame, change: str, version: int, partition_by: Sequence[str] = ()
    ) -> None:
        write_table(
            df.to(StructType.fromDDL(self._schema)), self._folder(version), partition_by
        )
        self.changes.record(change)


class KeyedTable(_VersionedTable):
    """A table with one row per key, updated by upserts.

    `combine` maps a column to the aggregate function that merges its values, such as `F.sum`. All other
    columns take their value from the latest version.

    Every second version is compacted with the previous one, every fourth with the previous three, and
    so on. After n commits, a row has therefore been rewritten at most log2(n) times, and a read merges
    at most log2(n) + 1 folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        super().__init__(spark, path, schema)
        self._keys = tuple(keys)
        self._combine = combine or {}

    def upsert(self, df: DataFrame, change: str) -> None:
        """Insert new keys from `df` and update existing ones. Do nothing if `change` is already committed."""
        if change in self.changes:
            return
        version = len(self.changes) + 1
        active_folders = self._folders_at(version)
        to_compact = self._scan(
            [
                folder
                for folder in self._folders_at(version - 1)
                if folder not in active_folders
            ]
        )
        merged = self._merge(
            to_compact.unionByName(df.withColumn(_VERSION_COLUMN, lit(version)))
        )
        self._commit(merged, change, version)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        folders = self._folders_at(len(self.changes))
        df = self._scan(folders)
        return self._merge(df) if len(folders) > 1 else df.drop(_VERSION_COLUMN)

    def superseded(self) -> list[str]:
        """Return the folders that are no longer part of the current snapshot."""
        latest_version = len(self.changes)
        active_folders = self._folders_at(latest_version)
        return [
            folder
            for folder in map(self._folder, range(1, latest_version))
            if folder not in active_folders
        ]

    def _folders_at(self, version: int) -> list[str]:
        """Return the folders in the snapshot at `version`. For 7, they cover versions 7, 5-6 and 1-4."""
        folders = []
        while version:
            folders.append(self._folder(version))
            version &= version - 1
        return folders

    def _merge(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != _VERSION_COLUMN]
        aggregates = [
            (
                self._combine[name](name)
                if name in self._combine
                else max_by(name, _VERSION_COLUMN)
            ).alias(name)
            for name in columns
            if name not in self._keys
        ]
        return df.groupBy(*self._keys).agg(*aggregates).select(*columns)


class PartitionedTable(_VersionedTable):
    """A table that supports overwriting multiple partitions atomically.

    Spark's dynamic partition overwrite deletes a partition before moving the new one into place. A table
    that is updated from its own rows would lose data if the job stopped between those steps.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        super().__init__(spark, path, schema)
        self._partition_by = partition_by

    def replace_partitions(self, df: DataFrame, change: str) -> None:
        """Overwrite the partitions present in `df`, which may be derived from the current snapshot."""
        self._commit(df, change, len(self.changes) + 1, [self._partition_by])

    def read(self, partitions: Container[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given `partitions`."""
        histories = self._histories()
        selected = [
            value for value in histories if partitions is None or value in partitions
        ]
        return self._scan([histories[value][-1] for value in selected]).drop(
            _VERSION_COLUMN
        )

    def partitions(self) -> list[str]:
        """Return the stored partition values as they appear in folder names."""
        return sorted(self._histories())

    def superseded(self) -> list[str]:
        """Return the folders that are no longer part of the current snapshot."""
        return sorted(
            folder for folders in self._histories().values() for folder in folders[:-1]
        )

    def _histories(self) -> dict[str, list[str]]:
        """Map each partition value to its committed folders, oldest first."""
        latest_version, histories = len(self.changes), {}
        for folder in list_matching_paths(
            self._spark, f"{self.path}/{_VERSION_COLUMN}=*/{self._partition_by}=*"
        ):
            version, partition = (
                name.partition("=")[2] for name in folder.split("/")[-2:]
            )
            if int(version) <= latest_version:
                histories.setdefault(partition, []).append(folder)
        return histories
