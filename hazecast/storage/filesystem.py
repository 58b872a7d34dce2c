"""Path utilities for any file system that Spark supports: HDFS, an object store or a local disk."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the name, size and modification time of every file under ``paths`` without reading its content."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    metadata_hash = xxhash64("_metadata.file_name", "length", "modificationTime")
    count, digest = files.agg(F.count("*"), bit_xor(metadata_hash)).first()
    return f"{count}:{digest}"


class StoragePath:
    """A Hadoop path with the metadata operations that DataFrame readers and writers lack. It never deletes data."""

    def __init__(
        self, spark: SparkSession, location: str, file_system: JavaObject | None = None
    ) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._file_system = file_system or self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self._location}/{name}", self._file_system)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path, which must exist, is a folder."""
        return self._file_system.getFileStatus(self._path).isDirectory()

    def child_names(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Read the content of a small UTF-8 file."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".pending")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._file_system.rename(temp_path, self._path):
            raise OSError(f"could not create {self}")


class ManagedPath(StoragePath):
    """A folder that contains only data written by this run and is therefore safe to delete."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._path, True)


class ManagedFolder(ManagedPath):
    """A managed folder with a unique random name."""

    def __init__(self, parent: StoragePath, label: str) -> None:
        super().__init__(
            parent.spark, f"{parent}/{label}-{uuid.uuid4().hex}", parent._file_system
        )


class ManagedCheckpoint(ManagedPath):
    """The folder that Spark created for a newly checkpointed DataFrame."""

    def __init__(self, checkpoint_df: DataFrame) -> None:
        location = (
            checkpoint_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        super().__init__(checkpoint_df.sparkSession, location)
