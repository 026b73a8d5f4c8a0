"""File system operations not covered by the DataFrame API, for any Hadoop-compatible storage."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FileEntry:
    name: str
    is_folder: bool
    modified_at: float


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The path with its special characters percent-encoded."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def entries(self, pattern: str = "*") -> list[FileEntry]:
        """List entries matching the glob ``pattern``; empty if the directory is missing. For small listings only."""
        if not self.exists():
            return []
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return [
            FileEntry(
                status.getPath().getName(),
                status.isDirectory(),
                status.getModificationTime() / 1000,
            )
            for status in self._system.listStatus(self._path, glob_filter)
        ]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def move_to(self, path: str) -> None:
        """Rename to ``path``, which must not already exist."""
        target = Location(self._spark, path)
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def write(self, text: str = "") -> None:
        """Create or overwrite a small file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedLocation(Location):
    """A path that did not exist before this process took ownership of it, and is therefore safe to delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    @classmethod
    def of_checkpoint(cls, df: DataFrame) -> "OwnedLocation":
        """Take ownership of the checkpoint directory just created for ``df``. It is deleted on application exit."""
        checkpoint_dir = cls.__new__(cls)
        Location.__init__(checkpoint_dir, df.sparkSession, checkpoint_path(df))
        checkpoint_dir._system.deleteOnExit(checkpoint_dir._path)
        return checkpoint_dir

    def make_temporary_folder(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def checkpoint_path(df: DataFrame) -> str:
    """Return the directory that holds the result of ``DataFrame.checkpoint``."""
    return df._jdf.logicalPlan().rdd().getCheckpointFile().get()


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))
