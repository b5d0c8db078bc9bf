"""Small-file I/O and directory listings on any file system configured in Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._locate(name))

    def names(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, raising ``FileExistsError`` if it exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.child(name)} was written by another job")

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))
