"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems that Arrow supports.
_ARROW_SCHEMES = {"s3a": "s3"} | {
    name: name for name in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to an Arrow URI. Arrow reads credentials from the environment, not the Spark session."""
    scheme, _, rest = uri.partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ValueError(
            f"this step opens files through Arrow, which can't reach {uri}"
        )
    return f"{_ARROW_SCHEMES[scheme]}:{rest}"


class StoragePath:
    """A file or directory on shared storage. Not for row data, which goes through DataFrame readers and writers."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries, or an empty list if it doesn't exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "StoragePath") -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes) -> None:
        """Create this file atomically, so readers never see partial ``content``. Fails if it already exists."""
        temp_path = StoragePath(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_path.move_to(self)


class OwnFolder(StoragePath):
    """A uniquely named directory created by this run. It is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}_{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.make_folder()

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    @contextmanager
    def removed_on_failure(self) -> Iterator["OwnFolder"]:
        """Delete the directory if the ``with`` block raises an exception; otherwise keep it."""
        try:
            yield self
        except Exception:
            self.remove()
            raise

    def remove(self) -> None:
        self._files.delete(self._path, True)
