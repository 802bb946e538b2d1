"""Small-file operations on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop FileSystem API. It does not need to exist yet."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List a subfolder's entries in sorted order, excluding the hidden ones that Spark also ignores."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        parent = name.rpartition("/")[0]
        temp_name = f"{parent}/.{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted on application exit or by calling ``remove``."""

    def __init__(self, spark: SparkSession | SparkContext, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._at(""))

    def remove(self) -> None:
        self._fs.delete(self._at(""), True)
        self._fs.cancelDeleteOnExit(self._at(""))
