"""Metadata operations on any file system that the Spark session can write to."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """The session's Hadoop file system for a path. It cannot be used inside tasks."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(path).getFileSystem(hadoop_conf)

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI that Spark resolves `path` to."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        """Check whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the names of a folder's direct children, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
