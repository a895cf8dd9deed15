"""File system utilities for any storage Spark can read: local disk, HDFS or an object store."""

from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters in a path."""
    return "".join("\\" + char if char in "\\*?[]{}" else char for char in path)


class Folder:
    """A directory on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @property
    def arrow_uri(self) -> str:
        """The directory URI in `pyarrow.fs` format, for tasks that open files directly."""
        scheme, _, location = self.path.partition(":")
        return f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._location)

    def has_file(self, name: str) -> bool:
        """Return whether `name` is a normalized relative path to a file under the directory."""
        is_normalized = "\0" not in name and {"", ".", ".."}.isdisjoint(name.split("/"))
        return is_normalized and self._system.isFile(self._child(name))

    def walk(self, prefix: str = "") -> Iterator[str]:
        """Recursively yield relative file paths, including hidden files that Spark skips."""
        for entry in self._system.listStatus(self._child(prefix)):
            name = prefix + entry.getPath().getName()
            yield from self.walk(f"{name}/") if entry.isDirectory() else [name]

    def rename(self, name: str, new_name: str) -> None:
        """Move a file within the directory."""
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not create {self.path}/{new_name}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._system.exists(self._location)

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of the directory, or of the named file in it."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to the directory."""
        matches = self._system.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        return [
            match.getPath().toString()[len(self.path) + 1 :] for match in matches or ()
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.draft"
        stream = self._system.create(self._child(temp_name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)
