"""CSV exports with header rows, for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from spintally.files.hadoop import HadoopFileSystem
from spintally.schemas import Schema, to_ddl
from spintally.workspace import generate_unique_name

# Unlike Spark's default dialect, quotes are escaped by doubling and backslashes are literal.
_EXPORT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with `df` as CSV files, each with a header row.

    The export is written to a sibling staging folder and renamed when complete, so a failed write
    leaves the previous export intact. Replaced exports are kept under `<folder>.replaced`.
    """
    folder = folder.rstrip("/")
    export_id = generate_unique_name()
    staging_path = f"{folder}.draft-{export_id}"
    df.write.options(**_EXPORT_CSV_OPTIONS).csv(staging_path)
    fs = HadoopFileSystem(df.sparkSession, folder)
    if fs.exists(folder):
        fs.rename(folder, f"{folder}.replaced/{export_id}")
    fs.rename(staging_path, folder)


def read_export(
    spark: SparkSession, folder: str, schema: Schema, *, keep_empty_text: bool = False
) -> DataFrame:
    """Read `export_csv` output. Empty strings become null unless `keep_empty_text` is set."""
    reader = spark.read.schema(to_ddl(schema)).options(**_EXPORT_CSV_OPTIONS)
    if keep_empty_text:
        # Use a null sentinel that matches no value, so only unquoted empty fields become null.
        reader = reader.option("nullValue", generate_unique_name())
    return reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")
