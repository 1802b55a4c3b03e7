"""Read KPI export files that are pending load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.files.folder import list_files
from spintally.schemas import KPI_EXPORTS, SONG_METRICS, SONG_KEY, select_fields
from spintally.sources.csv_folder import (
    PLAIN_CSV,
    file_name_matches,
    is_nonempty_file,
    read_csv_files,
)

# Spark names the part files of a write `part-<task>-<write ID>-c<count>.csv`.
_PART_FILE = r"part-\d+-([^/]+)-c\d+\.csv\z"


def read_latest_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw key and metric columns, by name, from the most recently modified `.csv` file.

    If it is a Spark part file, all parts of the same write are read. Marker files and empty files
    are skipped. `line_id` orders rows by file name, then by position within the file.
    """
    export_id = F.regexp_replace("name", _PART_FILE, "$1")
    listing = list_files(
        spark, folder, file_name_matches(PLAIN_CSV) & is_nonempty_file()
    )
    (latest_export_id,) = listing.files.agg(
        F.max_by(export_id, F.struct("modified_ns", "name"))
    ).first()
    part_files = listing.narrowed(listing.files.filter(export_id == latest_export_id))
    fields = select_fields(KPI_EXPORTS, *SONG_KEY, *SONG_METRICS)
    records = read_csv_files(part_files, fields, [*fields, "file", "position"])
    return records.select(*fields, F.struct("file", "position").alias("line_id"))
