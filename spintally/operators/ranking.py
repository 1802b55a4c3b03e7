"""Top-N, mode, running total and median operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_by_rank(
    df: DataFrame, group_cols: Sequence[str], score_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return each group's top `n` rows by descending `score_col`, with the rank in `rank_col`.

    Ties share a rank and leave gaps, so a group may return more than `n` rows. Spark applies
    the limit before the shuffle, so each task only shuffles its local top rows.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col))
    return df.withColumn(rank_col, F.rank().over(window)).filter(F.col(rank_col) <= n)


def top_n_by_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first `n` rows by `order_cols`, with a one-based `position`."""
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    return F.min(F.when(value.isNotNull(), F.struct(-count, value.alias("value"))))[
        "value"
    ]


def most_frequent_with_count(
    value: Column, count: Column, value_alias: str, count_alias: str
) -> Sequence[Column]:
    """Return aggregates for the `most_frequent` value and its count, which can be re-aggregated."""
    max_count = F.max(F.when(value.isNotNull(), count))
    return most_frequent(value, count).alias(value_alias), max_count.alias(count_alias)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by `order_cols`, treating nulls as earliest."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols))
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def add_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_col: str,
    weight: Column,
) -> DataFrame:
    """Add the `running_total` and `group_total` of `weight` within each group.

    Rows are ordered by `bucket`, then by `order_col`. Buckets are summed independently, so only
    the bucket totals of a group are shuffled to a single task.
    """
    bucketed_df = df.withColumn("_band", bucket)
    bucket_total = F.col("_band_total")
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        bucketed_df.groupBy(*group_cols, "_band")
        .agg(F.sum(weight).alias("_band_total"))
        .select(
            *group_cols,
            "_band",
            (
                F.sum(bucket_total).over(group_window.orderBy("_band")) - bucket_total
            ).alias("_offset"),
            F.sum(bucket_total).over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_df.join(offsets, [*group_cols, "_band"])
        .withColumn(
            "running_total", F.col("_offset") + F.sum(weight).over(running_window)
        )
        .drop("_band", "_offset")
    )


def weighted_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    median_col: str,
) -> DataFrame:
    """Compute each group's exact median of `value_col`, using `weight_col` as the row frequency.

    Values are bucketed by nearest integer, which works best for measures with a wide range.
    """
    value_weights = df.groupBy(*group_cols, value_col).agg(
        F.sum(weight_col).alias(weight_col)
    )
    cumulative_df = add_running_total(
        value_weights, group_cols, F.rint(value_col), value_col, F.col(weight_col)
    )
    twice_running_total = 2 * F.col("running_total")
    total = F.col("group_total")
    lower = F.min(F.when(twice_running_total >= total, F.col(value_col)))
    upper = F.min(F.when(twice_running_total > total, F.col(value_col)))
    return cumulative_df.groupBy(*group_cols).agg(
        (lower / 2 + upper / 2).alias(median_col)
    )
