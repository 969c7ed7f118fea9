"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def new_staging_name() -> str:
    """Return a unique relative path for staging a write. Spark's readers ignore it."""
    return f"_drafts/{uuid.uuid4().hex}"


class Folder:
    """A directory with file operations on relative paths. No operation deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._at(name))

    def create(self, name: str = "") -> str:
        """Create a directory if it does not exist, and return its path."""
        self._files.mkdirs(self._at(name))
        return self / name

    def names(self, name: str = "") -> list[str]:
        """List a directory's entries, or ``[]`` if it does not exist. They are fetched from the JVM as one string."""
        if not self.exists(name):
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._at(name))
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically."""
        staging_path = new_staging_name()
        stream = self._files.create(self._at(staging_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(staging_path, name)

    def publish(self, source: str, name: str) -> None:
        """Rename a fully written file or directory to ``name``, which must not already exist."""
        target = self._at(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._at(source), target
        ):
            error_type = FileExistsError if self._files.exists(target) else OSError
            raise error_type(f"Could not create {self / name}")

    def _at(self, name: str):
        return self._hadoop_path(self / name)
