"""Archive processed files on the executors without losing or duplicating any."""

import hashlib
import posixpath
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.files.folder import FILE_LISTING_SCHEMA, Folder, resolve_folder
from spintally.session import estimate_size_bytes
from spintally.sinks.table import Partitioning, StoredTable
from spintally.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target bytes of file listing per task, roughly 100 files.
_LISTING_ENTRY_BYTES = 2**12

_MOVED_FILES_SCHEMA = pa.schema(
    {"source": pa.string(), "target": pa.string(), "size_bytes": pa.int64()}
)


def move_files(moves: DataFrame, source_folder: str, target_folder: str) -> DataFrame:
    """Move each `source` to its `target`. Paths are relative to folders on the same file system.

    Returns each `source` with its final `target` and the target's `size_bytes`, or null if it is
    missing. Moves are renames; object stores complete the copy before deleting the source.
    Completed moves are skipped, so task retries and job reruns are idempotent. If `moves` includes
    `size_bytes` and `modified_ns` from a listing, files that have since changed are not moved.
    """
    spark = moves.sparkSession
    src_dir = resolve_folder(spark, source_folder)
    dst_dir = resolve_folder(spark, target_folder)

    def move_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = batch.to_pylist()
            for move in records:
                listing_entry = (
                    move["source"],
                    move.get("size_bytes"),
                    move.get("modified_ns"),
                )
                if None in listing_entry or src_dir.is_as_listed(*listing_entry):
                    move["target"] = _move_file(
                        src_dir, move["source"], dst_dir, move["target"]
                    )
                move["size_bytes"] = dst_dir.size(move["target"])
            yield pa.RecordBatch.from_pylist(records, _MOVED_FILES_SCHEMA)

    max_tasks = spark.sparkContext.defaultParallelism
    partitioned = moves.repartition(
        min(estimate_size_bytes(moves) // _LISTING_ENTRY_BYTES + 1, max_tasks), "target"
    )
    return materialize(
        partitioned.mapInArrow(
            move_batches, "source string, target string, size_bytes long"
        )
    )


def _move_file(src_dir: Folder, source: str, dst_dir: Folder, target: str) -> str:
    """Move a file and return its final name, adding a hash suffix if `target` has other content."""
    if src_dir.path(source) == dst_dir.path(target) or src_dir.size(source) is None:
        return target
    if dst_dir.size(target) is not None:
        digest = _hash_file(src_dir, source)
        if digest != _hash_file(dst_dir, target):
            stem, extension = posixpath.splitext(target)
            target = f"{stem}.{digest}{extension}"
    src_dir.system.move(src_dir.path(source), dst_dir.prepare(target))
    return target


def _hash_file(folder: Folder, name: str) -> str:
    with folder.open(name) as stream:
        return hashlib.file_digest(
            stream, lambda: hashlib.blake2b(digest_size=16)
        ).hexdigest()


def validate_archive_path(spark: SparkSession, input_folder: str, path: str) -> None:
    """Check that the archive is outside the input folder and on the same file system.

    Files cannot be renamed across file systems, and a nested archive would be ingested again.
    """
    input_dir = resolve_folder(spark, input_folder)
    archive_dir = resolve_folder(spark, path)
    if archive_dir.system.type_name != input_dir.system.type_name:
        raise ValueError(
            f"the archive {path} must be on the file system of {input_folder}"
        )
    if f"{archive_dir.root}/".startswith(f"{input_dir.root}/"):
        raise ValueError(f"the archive {path} must lie outside {input_folder}")


class Archive:
    """An archive for input files whose rows have been loaded.

    An interruption during archiving would leave some files behind, and the next run would overwrite
    complete totals with partial ones. To prevent this, a manifest of all loaded files is committed
    before any file is moved, and each run starts with `resume`.
    """

    def __init__(self, spark: SparkSession, input_folder: str, path: str):
        validate_archive_path(spark, input_folder, path)
        self.input_folder = input_folder
        self.path = path
        partitioning = Partitioning("loaded_on", F.current_date())
        self._receipt = StoredTable(
            spark, f"{path}/_receipt", FILE_LISTING_SCHEMA, partitioning
        )

    def store(self, files: DataFrame) -> None:
        """Commit `files`, a listing of the input folder, as the manifest and archive them."""
        self._receipt.overwrite(files)
        self.resume()

    def resume(self) -> None:
        """Complete the last `store`. New files reusing a loaded file's name are left to load."""
        if not self._receipt.is_empty:
            path_cols = dict.fromkeys(["source", "target"], F.col("name"))
            move_files(
                self._receipt.read().withColumns(path_cols),
                self.input_folder,
                self.path,
            )
