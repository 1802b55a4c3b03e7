"""Delivery checks based on file metadata only. File contents are not read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_csv() -> Column:
    """Check whether a landed file's path ends in `.csv` (case-sensitive)."""
    return F.col("path").endswith(".csv")


def source_readiness(files: DataFrame) -> DataFrame:
    """Count non-empty files per drop and source; a drop is `ready` if all three sources have one."""

    def size_if_nonempty(dataset: str) -> Column:
        return F.when((F.col("dataset") == dataset) & (size > 0), size)

    size = F.col("size_bytes")
    counts = files.groupBy("drop_id").agg(
        F.count(size_if_nonempty("songs")).alias("song_files"),
        F.count(size_if_nonempty("users")).alias("user_files"),
        F.count(size_if_nonempty("streams")).alias("stream_files"),
        F.coalesce(F.sum(size_if_nonempty("streams")), F.lit(0)).alias("stream_bytes"),
    )
    return counts.withColumn(
        "ready", F.least("song_files", "user_files", "stream_files") > 0
    )


def get_latest_csv_files(files: DataFrame) -> DataFrame:
    """Return the latest non-empty CSV file per drop and dataset, breaking ties by ascending path."""
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("modified_at")
    latest_file = F.min(F.struct(age.alias("age"), "path", "modified_at", "size_bytes"))
    return (
        files.filter(is_csv() & (F.col("size_bytes") > 0))
        .groupBy("drop_id", "dataset")
        .agg(latest_file.alias("newest"), F.count("*").alias("candidates"))
        .select("drop_id", "dataset", "newest.*", "candidates")
        .drop("age")
    )
