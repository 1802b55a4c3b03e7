"""The records of landed CSV files, taken by column name and typed.

The first line of a body is its header and each later line one record, numbered from 1. Names
match exactly, the first occurrence of a name counts, and nothing is trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.functions.csv_text import first_line, split_fields, split_lines
from spintally.functions.parsing import is_malformed, parse
from spintally.landing.listing import is_csv
from spintally.operators.skew import repartition_if_small
from spintally.schemas import LISTENS, REQUIRED_COLUMNS, SONGS, Schema

FILE_COLUMNS = ("path", "drop_id", "dataset", "modified_at")


def with_header(files: DataFrame) -> DataFrame:
    """The CSV files among `files`, with the names in their `header`; null if there is none."""
    return (
        repartition_if_small(files.filter(is_csv()), "path")
        .withColumn("header", first_line(F.col("body")))
        .withColumn("header", _evaluate_once(split_fields(F.col("header"))))
    )


def split_into_lines(headed: DataFrame) -> DataFrame:
    """One row per line in place of `body`: its `record_no`, `raw_line` and `fields`.

    The header is record 0. A file without lines keeps one row, with nulls.
    """
    lines = F.posexplode_outer(split_lines(F.col("body"))).alias(
        "record_no", "raw_line"
    )
    return (
        headed.select("*", lines)
        .drop("body")
        .withColumn("record_no", F.col("record_no").cast("bigint"))
        .withColumn("fields", _evaluate_once(split_fields(F.col("raw_line"))))
    )


def get_field(name: str) -> Column:
    """The text under the header `name` in a line of `split_into_lines`; null if empty or absent."""
    text = F.get("fields", F.array_position("header", name).cast("int") - 1)
    return F.nullif(text, F.lit(""))


def has_too_many_fields() -> Column:
    """Whether a line of `split_into_lines` has more fields than its header."""
    return F.array_size("fields") > F.array_size("header")


def record_error(checked: Schema) -> Column:
    """The first thing wrong with a record: `too_many_fields`, `bad_<column>`, or null."""
    fault = F.when(has_too_many_fields(), "too_many_fields")
    for name, kind in checked.items():
        if kind != "string":
            fault = fault.when(is_malformed(get_field(name), kind), f"bad_{name}")
    return fault


def parse_records(files: DataFrame, dataset: str) -> DataFrame:
    """The records of those CSV files of a dataset that have all its required columns."""
    required = F.lit(list(REQUIRED_COLUMNS[dataset]))
    headed = with_header(files.filter(F.col("dataset") == dataset))
    complete = headed.filter(F.array_size(F.array_except(required, "header")) == 0)
    return split_into_lines(complete).filter(F.col("record_no") > 0)


def parse_fields(schema: Schema) -> Sequence[Column]:
    """The columns of `schema` from a record; a value that does not fit is null."""
    return [parse(get_field(name), kind).alias(name) for name, kind in schema.items()]


def parse_valid_listens(files: DataFrame) -> DataFrame:
    """The faultless records of all stream files, whatever the order of their columns."""
    good = parse_records(files, "streams").filter(record_error(LISTENS).isNull())
    return good.select("path", "record_no", *parse_fields(LISTENS))


def get_rejected_listens(files: DataFrame) -> DataFrame:
    """The stream records that `typed_listens` leaves out, with `reason` and `raw_line`."""
    return (
        parse_records(files, "streams")
        .withColumn("reason", record_error(LISTENS))
        .filter(F.col("reason").isNotNull())
        .select("path", "modified_at", "record_no", "reason", "raw_line")
    )


def parse_songs(files: DataFrame) -> DataFrame:
    """All records of the catalogue files; `bad_values` counts the values that became null."""
    texts = parse_records(files, "songs").select(
        "path", "record_no", *(get_field(name).alias(f"{name}_text") for name in SONGS)
    )
    typed = texts.withColumns(
        {name: parse(F.col(f"{name}_text"), kind) for name, kind in SONGS.items()}
    )
    lost = (F.col(f"{name}_text").isNotNull() & F.col(name).isNull() for name in SONGS)
    bad_values = sum(flag.cast("int") for flag in lost)
    return typed.select("path", "record_no", *SONGS, bad_values.alias("bad_values"))


def _evaluate_once(value: Column) -> Column:
    """`value` as the output of a generator, so that later filters do not each recompute it."""
    return F.explode(F.array(value))
