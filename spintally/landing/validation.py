"""Validation of landing files and the drops (deliveries) they belong to.

Bad data never raises: an invalid file fails its own drop without blocking the other drops.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spintally.landing.records import (
    FILE_COLUMNS,
    has_too_many_fields,
    record_error,
    split_into_lines,
    with_header,
)
from spintally.schemas import REQUIRED_COLUMNS, Schema

STATUS_OK = "ok"

_NO_VALUE_CHECKS: Mapping[str, Schema] = MappingProxyType({})


def build_file_report(
    files_df: DataFrame, value_checks: Mapping[str, Schema] = _NO_VALUE_CHECKS
) -> DataFrame:
    """Report `record_count`, `missing_columns` and `status` for each CSV file of a known dataset.

    The status is the first match among `unreadable`, `empty`, `missing_columns`,
    `too_many_fields`, `bad_values` and `ok`. Values are validated only in the columns that
    `value_checks` lists for the file's dataset.
    """
    required_columns = _lookup_by_dataset(
        {name: F.lit(sorted(cols)) for name, cols in REQUIRED_COLUMNS.items()}
    )
    error = _lookup_by_dataset(
        {name: record_error(value_checks.get(name, {})) for name in REQUIRED_COLUMNS}
    )
    with_header_df = with_header(
        files_df.filter(F.col("dataset").isin(*REQUIRED_COLUMNS))
    ).withColumns(
        {
            "unreadable": F.col("body").isNull(),
            "missing_columns": F.array_join(
                F.array_except(required_columns, "header"), ","
            ),
        }
    )
    status = (
        F.when(F.col("unreadable"), "unreadable")
        .when(F.col("missing_columns").isNull(), "empty")
        .when(F.col("missing_columns") != "", "missing_columns")
        .when(F.bool_or(has_too_many_fields()), "too_many_fields")
        .when(F.count(F.when(F.col("record_no") > 0, error)) > 0, "bad_values")
        .otherwise(STATUS_OK)
    )
    return (
        split_into_lines(with_header_df)
        .groupBy(*FILE_COLUMNS, "unreadable", "missing_columns")
        .agg(
            F.count_if(F.col("record_no") > 0).alias("record_count"),
            status.alias("status"),
        )
        .select(*FILE_COLUMNS, "record_count", "missing_columns", "status")
    )


def get_invalid_files(report_df: DataFrame) -> DataFrame:
    """Return the rows of a `build_file_report` result whose status is not `ok`."""
    return report_df.filter(F.col("status") != STATUS_OK)


def drop_verdicts(files_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Report which datasets of each drop in `files_df` are valid and whether its run may `proceed`.

    A dataset is valid if it has at least one CSV file and all of them are `ok` in `report_df`.
    For a failed drop, `reason` lists one error per invalid dataset.
    """

    def get_dataset_error(dataset: str) -> Column:
        in_dataset = F.col("dataset") == dataset
        file_error = F.when(
            in_dataset & (F.col("status") != STATUS_OK),
            F.concat_ws(": ", "path", "status"),
        )
        return F.when(F.count_if(in_dataset) == 0, f"no {dataset} file").otherwise(
            F.min(file_error)
        )

    errors_df = (
        report_df.unionByName(files_df.select("drop_id"), allowMissingColumns=True)
        .groupBy("drop_id")
        .agg(
            *(get_dataset_error(dataset).alias(dataset) for dataset in REQUIRED_COLUMNS)
        )
    )
    return errors_df.select(
        "drop_id",
        *(
            F.col(dataset).isNull().alias(f"{dataset}_valid")
            for dataset in REQUIRED_COLUMNS
        ),
        F.coalesce(*REQUIRED_COLUMNS).isNull().alias("proceed"),
        F.nullif(F.concat_ws("; ", *REQUIRED_COLUMNS), F.lit("")).alias("reason"),
    )


def _lookup_by_dataset(values: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("dataset") == name, value) for name, value in values.items())
    )
