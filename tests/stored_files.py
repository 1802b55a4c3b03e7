"""Helpers for inspecting the Parquet files written by a job."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession


def list_intermediate_files(spark: SparkSession) -> set[Path]:
    """Return all intermediate Parquet files currently in the checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))


def count_rows_with_columns(files: set[Path], *columns: str) -> int:
    """Count the rows in the files whose schema contains all the given columns."""
    matching_files = (
        file for file in files if set(columns) <= set(pq.read_schema(file).names)
    )
    return sum(pq.read_metadata(file).num_rows for file in matching_files)
