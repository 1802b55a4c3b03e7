"""File access that also works inside tasks, where Hadoop's file systems are unavailable.

Arrow's file systems cover local and mounted paths, HDFS and the common object stores. This
module is pickled by value, so executors do not need the package installed.
"""

import posixpath
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spintally.files.hadoop import HadoopFileSystem
from spintally.schemas import Schema, to_ddl
from spintally.workspace import materialize, materialize_with_metrics

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_LISTING_SCHEMA: Schema = {
    "name": "string",
    "size_bytes": "bigint",
    "modified_ns": "bigint",
}

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LISTING_ARROW_SCHEMA = pa.schema(
    {"name": pa.string(), "size_bytes": pa.int64(), "modified_ns": pa.int64()}
)
_WRITER_ARTIFACT_PATTERN = re.compile(r"(^|/)(_temporary(/|$)|\.[^/]+\.crc$)")

# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 2**20
_BYTES_PER_TASK = 128 * 2**20


@dataclass(frozen=True)
class Folder:
    """A folder on an Arrow file system. Files are addressed by paths relative to its root."""

    system: fs.FileSystem
    root: str

    def path(self, name: str) -> str:
        """Return a file's full path, rejecting `..` path traversal."""
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} leads out of {self.root}")
        return f"{self.root}/{name}"

    def prepare(self, name: str) -> str:
        """Create a file's parent directories and return its full path."""
        self.system.create_dir(posixpath.dirname(self.path(name)))
        return self.path(name)

    def size(self, name: str) -> int | None:
        """Return a file's size in bytes, or None if it does not exist."""
        return self.system.get_file_info(self.path(name)).size

    def is_as_listed(self, name: str, size_bytes: int, modified_ns: int) -> bool:
        """Check whether a file's size and modification time still match the listing."""
        file_info = self.system.get_file_info(self.path(name))
        return (file_info.size, file_info.mtime_ns) == (size_bytes, modified_ns)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file as a raw byte stream, without decompression."""
        return self.system.open_input_stream(self.path(name), compression=None)


def resolve_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve `path` as Spark would, using the default file system if it has no scheme."""
    uri = urlsplit(HadoopFileSystem(spark, path).uri(path))
    if uri.scheme == "file":
        return Folder(fs.LocalFileSystem(), unquote(uri.path))
    scheme = _ARROW_SCHEMES.get(uri.scheme, uri.scheme)
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}://{uri.netloc}{uri.path}")
    return Folder(filesystem, root.rstrip("/"))


@dataclass(frozen=True)
class Listing:
    """A snapshot of the `files` under `path`, relative to `folder`, with their count and size.

    Files that arrive later are never included. `passed_over` holds any non-empty files that the
    listing's filter excluded.
    """

    path: str
    folder: Folder
    files: DataFrame
    count: int
    size_bytes: int
    passed_over: DataFrame | None

    def narrowed(self, files: DataFrame) -> "Listing":
        """Return a copy of the listing restricted to the given subset of files."""
        files = materialize(files)
        count, size_bytes = files.agg(F.count("*"), F.sum("size_bytes")).first()
        return replace(self, files=files, count=count, size_bytes=size_bytes or 0)

    def tasks(self, min_task_bytes: int) -> int:
        """Return the number of read tasks: at least one per core if each gets `min_task_bytes`."""
        cost_bytes = self.size_bytes + self.count * _FILE_OPEN_COST_BYTES
        cores = self.files.sparkSession.sparkContext.defaultParallelism
        return max(
            min(cost_bytes // min_task_bytes + 1, cores), cost_bytes // _BYTES_PER_TASK
        )


def list_files(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> Listing:
    """Recursively list all files under `path`, optionally filtered by `predicate`.

    Only writers' `_temporary` folders and checksum files are always ignored. A missing folder gives
    an empty listing, and a file path lists just that file. One task lists the top level, subfolders
    are listed in parallel, and the result is materialized in the shared folder.
    """
    resolved = resolve_folder(spark, path)
    parent, name = posixpath.split(resolved.root)
    is_file = resolved.system.get_file_info(resolved.root).is_file
    folder = replace(resolved, root=parent) if is_file else resolved

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _list_entries(
            folder, [folder.path(name)] if is_file else _make_file_selector(folder.root)
        )

    def list_nested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subfolder in batch["name"].to_pylist():
                yield _list_entries(
                    folder, _make_file_selector(folder.path(subfolder), recursive=True)
                ).drop_null()

    predicate = F.lit(True) if predicate is None else predicate
    is_skipped = ~predicate & (F.col("size_bytes") > 0)
    is_folder = F.col("size_bytes").isNull()
    metrics = (
        F.count_if(predicate),
        F.sum(F.when(predicate, F.col("size_bytes"))),
        F.count_if(is_skipped),
    )
    top_level = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, to_ddl(FILE_LISTING_SCHEMA)
    )
    files, (num_subfolders, count, size_bytes, num_skipped) = materialize_with_metrics(
        top_level, F.count_if(is_folder), *metrics
    )
    if num_subfolders:
        num_tasks = min(num_subfolders, spark.sparkContext.defaultParallelism)
        nested_files = (
            files.filter(is_folder)
            .repartition(num_tasks)
            .mapInArrow(list_nested, top_level.schema)
        )
        all_files = files.filter(~is_folder).union(nested_files)
        files, (count, size_bytes, num_skipped) = materialize_with_metrics(
            all_files, *metrics
        )
    skipped_files = files.filter(is_skipped) if num_skipped else None
    return Listing(
        path, folder, files.filter(predicate), count, size_bytes or 0, skipped_files
    )


def _make_file_selector(path: str, recursive: bool = False) -> fs.FileSelector:
    return fs.FileSelector(path, allow_not_found=True, recursive=recursive)


def _list_entries(
    folder: Folder, selector_or_paths: fs.FileSelector | list[str]
) -> pa.RecordBatch:
    """List files and folders. Folders have a null size."""
    entries = [
        {"name": name, "size_bytes": entry.size, "modified_ns": entry.mtime_ns}
        for entry in folder.system.get_file_info(selector_or_paths)
        if not _WRITER_ARTIFACT_PATTERN.search(
            name := entry.path.removeprefix(f"{folder.root}/")
        )
    ]
    return pa.RecordBatch.from_pylist(entries, _LISTING_ARROW_SCHEMA)
