"""Directory access on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A Hadoop FileSystem wrapper for listing a directory and reading and writing small binary files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        root = self._hadoop_path(self.path)
        if not self._files.exists(root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(root)
        )

    def is_complete(self, name: str) -> bool:
        """Return whether a subdirectory has a ``_SUCCESS`` marker."""
        return self._files.exists(self._child(f"{name}/{SUCCESS_MARKER}"))

    def mark_complete(self, name: str) -> None:
        """Write a ``_SUCCESS`` marker to a subdirectory, as Spark's own writers do."""
        self.write_bytes(f"{name}/{SUCCESS_MARKER}", b"")

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, raising an error if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes:
        """Read the full contents of a file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
