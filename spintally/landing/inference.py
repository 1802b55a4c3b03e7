"""Column type inference and type drift detection for landed CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.functions.parsing import matches_type_pattern, parse
from spintally.landing.records import split_into_lines, with_header
from spintally.operators.joins import lookup_join
from spintally.operators.ranking import most_frequent
from spintally.workspace import materialize

EMPTY_TYPE = "empty"


def infer_column_types(files: DataFrame) -> DataFrame:
    """Return one row per CSV file and column, with the narrowest type that fits all its values."""
    value = F.col("value")
    raw_value = F.when(
        F.col("record_no") > 0, F.nullif(F.get("fields", F.col("place")), F.lit(""))
    )
    cells = (
        split_into_lines(with_header(files))
        .select("*", F.posexplode("header").alias("place", "column_name"))
        .withColumn("value", raw_value)
    )
    inferred_type = F.when(F.count(value) == 0, EMPTY_TYPE)
    for data_type, matches_type in _build_type_checks(value).items():
        inferred_type = inferred_type.when(
            F.bool_and(value.isNull() | matches_type), data_type
        )
    position = (F.col("place") + 1).alias("position")
    return cells.groupBy("path", "dataset", position, "column_name").agg(
        inferred_type.otherwise("string").alias("inferred_type")
    )


def detect_type_drift(files: DataFrame) -> DataFrame:
    """Compare each inferred type with the column's most common type (`usual_type`) in its dataset."""
    column_types = materialize(infer_column_types(files))
    inferred_type = F.col("inferred_type")
    most_common_types = (
        column_types.filter(inferred_type != EMPTY_TYPE)
        .groupBy("dataset", "column_name", "inferred_type")
        .count()
        .groupBy("dataset", "column_name")
        .agg(most_frequent(inferred_type, F.col("count")).alias("usual_type"))
    )
    has_drift = (inferred_type != EMPTY_TYPE) & (inferred_type != F.col("usual_type"))
    return lookup_join(
        column_types, most_common_types, ["dataset", "column_name"], "left"
    ).select(
        "path",
        "position",
        "column_name",
        "inferred_type",
        "usual_type",
        has_drift.alias("drifts"),
    )


def _build_type_checks(text: Column) -> dict[str, Column]:
    """Map each candidate type, narrowest first, to a predicate for whether `text` matches it."""
    return {
        "bigint": parse(text, "bigint").isNotNull(),
        "double": matches_type_pattern(text, "double"),
        "boolean": matches_type_pattern(text, "boolean"),
        "date": parse(text, "date").isNotNull(),
        "timestamp": parse(text, "timestamp_ntz").isNotNull(),
    }
