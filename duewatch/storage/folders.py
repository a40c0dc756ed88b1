"""File system operations that DataFrame readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Spark-accessible file system, backed by the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._to_hadoop(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the file system scheme and host."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._hadoop_path):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        ]

    def touch(self, name: str) -> None:
        """Create an empty file in the folder, failing if it already exists."""
        self._files.create(self._to_hadoop(self._hadoop_path, name), False).close()


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted on application exit unless removed earlier.

    The library never deletes any other folders.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._hadoop_path)
        self._files.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.cancelDeleteOnExit(self._hadoop_path)
        self._files.delete(self._hadoop_path, True)
