"""Parquet tables with atomic commits.

Spark's partition overwrite replaces folders one at a time, so a failure leaves a partial load.
These tables write changed partitions to a new folder instead, then publish a small commit file
listing the folders that make up the table:

    <table>/data/write=<id>/<partition column>=<date>/part-*.parquet
    <table>/commits/<version>.json

Files are never overwritten or deleted: readers keep their snapshot, failed writes are never
visible, and unchanged partitions keep their files. Each table supports one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.files.hadoop import HadoopFileSystem
from spintally.operators.merges import Combine, get_current_rows
from spintally.schemas import Schema, to_ddl
from spintally.workspace import cached, generate_unique_name

# The partition value Spark uses when the partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# After this many appends to a partition, compact them into one folder that is never recompacted.
APPENDS_PER_PACK = 32
_COMPACTED_PREFIX = "packed-"


@dataclass(frozen=True)
class Partitioning:
    """A date partitioning spec, based on a table column or an expression derived from one.

    Files are sorted by the `order` columns, so filters on them can skip most Parquet pages. With
    `rebalance` off, rows are not shuffled and each task writes one file per date it holds.
    """

    name: str
    date: Column
    order: Sequence[str] = ()
    rebalance: bool = True


def by_day(column: str) -> Partitioning:
    """Partition by an existing date column, for large tables that are read by day."""
    return Partitioning(column, F.col(column))


def by_day_of(column: str | Column) -> Partitioning:
    """Partition by the date of a timestamp column."""
    return Partitioning("day", F.to_date(column))


def by_month(column: str | Column) -> Partitioning:
    """Partition by month, for reporting tables with few rows per day."""
    return Partitioning("month", F.trunc(F.to_date(column), "month"))


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version. `folders` are relative to the table's `data` folder.

    `keys` is only set for a `ChangeTable`.
    """

    schema: Schema
    version: int = 0
    last_batch: int = -1
    folders: Sequence[str] = ()
    keys: Sequence[str] = ()


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the table at `path`, regardless of which job writes it."""
    commit = _read_latest_commit(HadoopFileSystem(spark, path), path)
    if commit is None:
        raise FileNotFoundError(f"no table at {path}")
    df = _read(spark, path, commit.schema, commit.folders)
    return get_current_rows(df, commit.keys) if commit.keys else df


class StoredTable:
    """A snapshot of the table at `path` when opened, plus changes made through this instance.

    The table is empty until the first write. Writes may pass an increasing `batch` ID, which is
    committed atomically with the data. A write that repeats the last ID is skipped, making replays
    idempotent. An earlier ID raises an error.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, partitioning: Partitioning
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partitioning = partitioning
        self._files = HadoopFileSystem(spark, self.path)
        self._commit = _read_latest_commit(self._files, self.path) or _Commit(schema)
        if self._commit.schema != schema:
            raise ValueError(
                f"the table at {path} has other columns: {to_ddl(self._commit.schema)}"
            )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return not self._commit.folders

    @property
    def last_batch(self) -> int:
        """The highest committed batch ID, or -1 if there is none."""
        return self._commit.last_batch

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions (`yyyy-MM-dd` or `NULL_PARTITION`)."""
        folders = (
            self._commit.folders if partitions is None else self._folders_of(partitions)
        )
        return _read(self.spark, self.path, self.schema, folders)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of `df`, at most one per calendar day."""
        dates = df.select(self.partitioning.date.alias("date")).distinct()
        return {
            date or NULL_PARTITION
            for (date,) in dates.select(F.col("date").cast("string")).collect()
        }

    def partitions_met_by(self, df: DataFrame) -> set[str]:
        """Return the partitions where `df` may overlap stored rows. An empty table runs no job."""
        return set() if self.is_empty else self.partitions_of(df)

    def overwrite(self, df: DataFrame) -> Self:
        """Overwrite the entire table with `df`."""
        return self._swap(self._commit.folders, df)

    def append(self, df: DataFrame, batch: int | None = None) -> Self:
        """Append `df`, compacting a partition's appends once they reach `APPENDS_PER_PACK`."""
        return self.replace(df, (), batch)._pack()

    def replace(
        self, df: DataFrame, partitions: Collection[str], batch: int | None = None
    ) -> Self:
        """Drop the given partitions and add `df` in a single commit."""
        if self._has_batch(batch):
            return self
        return self._swap(self._folders_of(partitions), df, batch)

    def merge(
        self,
        new: DataFrame,
        keys: Sequence[str],
        merge_fn: Combine,
        batch: int | None = None,
    ) -> Self:
        """Write `merge_fn(existing, new, keys)`, rewriting only the partitions affected by `new`.

        The keys must determine a row's partition.
        """
        if self._has_batch(batch):
            return self
        if self.is_empty:
            return self.append(merge_fn(self.read(), new, keys), batch)
        with cached(new):
            partitions = self.partitions_met_by(new)
            return self.replace(
                merge_fn(self.read(partitions), new, keys), partitions, batch
            )

    def _has_batch(self, batch: int | None) -> bool:
        if batch is not None and batch < self.last_batch:
            raise ValueError(
                f"{self.path} is past batch {batch}; was its job's checkpoint lost?"
            )
        return batch == self.last_batch

    def _folders_of(self, partitions: Collection[str]) -> list[str]:
        return [
            folder
            for folder in self._commit.folders
            if _parse_partition_value(folder) in partitions
        ]

    def _pack(self) -> Self:
        uncompacted = [
            folder for folder in self._commit.folders if _COMPACTED_PREFIX not in folder
        ]
        counts = Counter(map(_parse_partition_value, uncompacted))
        to_compact = [
            folder
            for folder in uncompacted
            if counts[_parse_partition_value(folder)] >= APPENDS_PER_PACK
        ]
        if to_compact:
            df = _read(self.spark, self.path, self.schema, to_compact)
            self._swap(to_compact, self._packed(df), mark=_COMPACTED_PREFIX)
        return self

    def _packed(self, df: DataFrame) -> DataFrame:
        return df

    def _swap(
        self,
        old: Collection[str],
        df: DataFrame,
        batch: int | None = None,
        mark: str = "",
    ) -> Self:
        """Commit a new version that replaces the `old` folders with `df`."""
        base = self._commit
        write_dir = f"write={mark}{generate_unique_name()}"
        added = [
            f"{write_dir}/{name}"
            for name in self._write(df, f"{self.path}/data/{write_dir}")
        ]
        folders = sorted({*base.folders, *added}.difference(old))
        last_batch = base.last_batch if batch is None else batch
        self._publish(
            _Commit(dict(self.schema), base.version + 1, last_batch, folders, base.keys)
        )
        return self

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        """Write `df` and return its partition folder names. Rebalancing splits large partitions."""
        name = self.partitioning.name
        typed_df = df.select(
            *(F.col(column).cast(dtype) for column, dtype in self.schema.items())
        )
        # The union runs the write in the table's session, as a streaming session cannot rebalance.
        rebound_df = _read(self.spark, self.path, self.schema, ()).union(typed_df)
        output_df = rebound_df.withColumn(name, self.partitioning.date)
        if self.partitioning.rebalance:
            output_df = output_df.hint("rebalance", name)
        sorted_df = output_df.sortWithinPartitions(name, *self.partitioning.order)
        sorted_df.write.partitionBy(name).parquet(folder)
        return [
            entry for entry in self._files.names(folder) if entry.startswith(f"{name}=")
        ]

    def _publish(self, commit: _Commit) -> None:
        """Publish `commit` as the current version. Fails if another writer took that version."""
        staging_path = f"{self.path}/commits/{generate_unique_name()}.draft"
        self._files.write_text(staging_path, json.dumps(asdict(commit)))
        self._files.rename(
            staging_path, f"{self.path}/commits/{commit.version:012d}.json"
        )
        self._commit = commit


def _read_latest_commit(files: HadoopFileSystem, path: str) -> _Commit | None:
    commit_files = [
        name for name in files.names(f"{path}/commits") if name.endswith(".json")
    ]
    if not commit_files:
        return None
    return _Commit(**json.loads(files.read_text(f"{path}/commits/{max(commit_files)}")))


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _read(
    spark: SparkSession, path: str, schema: Schema, folders: Sequence[str]
) -> DataFrame:
    if not folders:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)
    reader = spark.read.schema(to_ddl(schema)).option("basePath", f"{path}/data")
    return reader.parquet(*(f"{path}/data/{folder}" for folder in folders)).select(
        *schema
    )
