"""Read a landing folder with the layout `drop-<number>/<dataset>/...` as one row per file."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.files.folder import list_files
from spintally.functions.times import from_epoch_micros

_DROP_AND_DATASET = r"\Adrop-([0-9]+)/([^/]+)/"

_MIN_TASK_BYTES = 64 * 2**20


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return the files of all drops under `path`, with the `schemas.LANDING_FILES` schema.

    File contents are read on the executors, and only if `body` is used. `body` is null for files
    that cannot be read as UTF-8, which would fail the whole job with Spark's built-in file sources.
    """
    listing = list_files(spark, path, F.col("name").rlike(_DROP_AND_DATASET))
    folder = listing.folder

    def read_text(name: str) -> str | None:
        try:
            with folder.open(name) as file:
                return file.read().decode()
        except (OSError, UnicodeDecodeError):
            return None

    @F.pandas_udf("string")
    def read_text_udf(names: pd.Series) -> pd.Series:
        return names.map(read_text)

    return listing.files.repartition(listing.tasks(_MIN_TASK_BYTES), "name").select(
        F.col("name").alias("path"),
        F.regexp_extract("name", _DROP_AND_DATASET, 1).cast("bigint").alias("drop_id"),
        F.regexp_extract("name", _DROP_AND_DATASET, 2).alias("dataset"),
        "size_bytes",
        from_epoch_micros(F.expr("modified_ns DIV 1000")).alias("modified_at"),
        read_text_udf("name").alias("body"),
    )
