"""Read the Parquet tables in a data directory, each stored at `<data_dir>/<name>.parquet`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spintally import schemas
from spintally.sources.arrivals import stream_parquet_files

TABLES: Mapping[str, schemas.Schema] = {
    "streams": schemas.UPLOADED_LISTENS,
    "songs": schemas.SONGS,
    "users": schemas.USERS,
    "landing_files": schemas.LANDING_FILES,
    "kpi_exports": schemas.KPI_EXPORTS,
    "song_kpi_store": schemas.SONG_KPI_STORE,
    "genre_kpi_store": schemas.GENRE_KPIS,
    "hourly_kpi_store": schemas.HOURLY_KPIS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as either a single file or a directory of files."""
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    # The braces turn the path into a glob, which the file source accepts even for a single file.
    return stream_parquet_files(
        spark, table_path(data_dir, f"{{{name}}}"), TABLES[name]
    )
