"""Strategies for merging new rows into stored rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spintally.operators.joins import lookup_join

Combine = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

# Row version metadata columns: the batch that wrote the row, and a tombstone flag.
BATCH, REMOVED = "_batch", "_removed"


def replace_by_key(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete the stored rows whose key occurs in `new`, then insert all of `new`.

    Both sides may have duplicate keys. As in SQL, a stored row with a null in its key is always kept.
    """
    return lookup_join(
        stored, new.select(*keys).distinct(), keys, "left_anti"
    ).unionByName(new)


def update_by_key(
    stored: DataFrame, new: DataFrame, keys: Sequence[str], newer_by: Sequence[str] = ()
) -> DataFrame:
    """Upsert the columns in `new`; other columns are preserved on update and null on insert.

    `new` must have one row per key. With `newer_by`, a stored row is only updated by a row that
    is greater in those columns, with nulls ordered first.
    """
    update_cols = [name for name in new.columns if name not in keys]
    change = F.col("_change")
    changes = new.select(*keys, F.struct(*update_cols).alias("_change"))
    should_update = change.isNotNull()
    if newer_by:
        should_update &= F.struct(
            *(change[name].alias(name) for name in newer_by)
        ) > F.struct(*newer_by)
    values = {
        name: F.when(should_update, change[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return (
        stored.join(changes, list(keys), "full_outer")
        .withColumns(values)
        .drop("_change")
    )


def add_by_key(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each non-key column by key across stored and new rows; null is a valid key value."""
    sums = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return stored.unionByName(new).groupBy(*keys).agg(*sums)


def get_latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version of each key, ordered by batch."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(BATCH)))
    return (
        versions.withColumn("_age", row_number).filter(F.col("_age") == 1).drop("_age")
    )


def get_current_rows(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the current snapshot of a version log, excluding deleted keys."""
    return (
        get_latest_versions(versions, keys).filter(~F.col(REMOVED)).drop(BATCH, REMOVED)
    )


def combine_by_aggregation(aggregate: Callable[[DataFrame], DataFrame]) -> Combine:
    """Build a merge function that aggregates the stored and new rows into one row per key."""
    return lambda stored, new, _keys: aggregate(stored.unionByName(new))
