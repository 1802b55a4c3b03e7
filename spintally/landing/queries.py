"""Report queries for the landed files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spintally.landing import inference, listing, records, validation
from spintally.sources.tables import read_table


def source_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which deliveries have data in all three sources and are ready to process."""
    return listing.source_readiness(read_table(spark, data_dir, "landing_files"))


def latest_csv_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently modified CSV file in each source directory."""
    return listing.get_latest_csv_files(read_table(spark, data_dir, "landing_files"))


def file_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count, missing columns and status of each landed CSV file."""
    return validation.build_file_report(
        read_table(spark, data_dir, "landing_files")
    ).drop("modified_at")


def songs_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw catalogue files into typed records."""
    return records.parse_songs(read_table(spark, data_dir, "landing_files"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred column types of each landed file and flag type drift across files."""
    return inference.detect_type_drift(read_table(spark, data_dir, "landing_files"))
