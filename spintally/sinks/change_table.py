"""Keyed merge-on-read tables that append only the rows changed by each batch."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.operators.merges import (
    BATCH,
    REMOVED,
    get_current_rows,
    get_latest_versions,
)
from spintally.schemas import Schema
from spintally.sinks.table import Partitioning, StoredTable


class ChangeTable(StoredTable):
    """A table with one row per key, for streams where each batch touches many partitions.

    Each row version is stored with its batch ID, and deletes are stored as tombstones.
    Reads return the latest version. Compaction drops superseded versions in the appends it merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        partitioning: Partitioning,
    ):
        super().__init__(
            spark, path, {**schema, BATCH: "bigint", REMOVED: "boolean"}, partitioning
        )
        self.columns, self.keys = list(schema), list(keys)
        self._commit = replace(self._commit, keys=self.keys)

    def read(
        self, partitions: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined to `among`, a DataFrame of key columns."""
        versions = super().read(partitions)
        if among is not None:
            versions = versions.join(among, among.columns, "left_semi").select(
                *self.schema
            )
        return get_current_rows(versions, self.keys)

    def changed_keys(self, partitions: Collection[str], batch: int) -> DataFrame:
        """Return the keys upserted or deleted by `batch`, which must be the latest batch."""
        return super().read(partitions).filter(F.col(BATCH) == batch).select(self.keys)

    def upsert(self, df: DataFrame, batch: int) -> Self:
        """Insert or update the rows of `df` by key."""
        return self.append(
            df.withColumns({BATCH: F.lit(batch), REMOVED: F.lit(False)}), batch
        )

    def revise(self, current_df: DataFrame, updated_df: DataFrame, batch: int) -> Self:
        """Replace the rows in `current_df` with `updated_df`, appending only the differences."""
        old_df, new_df = (
            df.select(*self.keys, F.struct(self.columns).alias(name))
            for name, df in {"old": current_df, "new": updated_df}.items()
        )
        diff_df = old_df.join(new_df, self.keys, "full_outer").filter("NOT old <=> new")
        changes_df = diff_df.select(F.coalesce("new", "old"), F.isnull("new")).toDF(
            "row", REMOVED
        )
        return self.append(
            changes_df.select("row.*", REMOVED, F.lit(batch).alias(BATCH)), batch
        )

    def _packed(self, df: DataFrame) -> DataFrame:
        return get_latest_versions(df, self.keys)
