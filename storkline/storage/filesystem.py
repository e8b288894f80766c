"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from copy import copy
from urllib.parse import urlsplit
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_location(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Location.uri` to an Arrow file system and path for use in Python workers."""
    scheme, host, path, *_ = urlsplit(uri)
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{path}")


class Location:
    """A file or directory on the local file system, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> "Location":
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def modified_millis(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: "Location") -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(
                f"could not rename {self._path.toString()} to {target._path.toString()}"
            )

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created in the current run."""
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new file under a temporary name, then rename it so that readers never see a partial write."""
        temp_path = self._path.suffix(".unfinished")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")


class TemporaryFolder(Location):
    """A new, uniquely named directory under `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/storkline-{uuid4().hex}"
        super().__init__(spark, self.path)
        if self.exists() or not self._system.mkdirs(self._path):
            raise OSError(f"could not create a new folder {self.path}")
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._path)
