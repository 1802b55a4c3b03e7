"""Row filters."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this pushes down to the scan."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def deduplicate_and_sort(df: DataFrame) -> DataFrame:
    """Deduplicate rows and sort by all columns in a single shuffle.

    Equal values in the first column form runs, which compress well in files and shuffles.
    """
    return (
        df.repartitionByRange(*df.columns).distinct().sortWithinPartitions(*df.columns)
    )
