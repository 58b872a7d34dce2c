"""The output folder for a job's tables, exports and reports."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazecast.session import run_concurrently
from hazecast.storage.filesystem import StoragePath
from hazecast.storage.scratch import new_scratch_folder
from hazecast.storage.tables import (
    FileFormat,
    KeyedTable,
    PartitionedTable,
    StoredTable,
)

logger = logging.getLogger(__name__)

type Rows = DataFrame | Callable[[], DataFrame]


class OutputFolder:
    """Named tables under one path, which defaults to a new path in the cluster's shared folder.

    Writing to an existing name replaces that table. Passing a ``stamp``, a fingerprint of the job's
    input and parameters, makes the job resumable: tables already committed with the same stamp are
    skipped. Rows may be passed as a callable, which is only invoked if the table has to be written.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, stamp: str | None = None
    ) -> None:
        self.spark = spark
        self.path = StoragePath(spark, path or str(new_scratch_folder(spark, "output")))
        self.stamp = stamp

    def subfolder(self, name: str) -> "OutputFolder":
        """Return a subfolder that inherits this folder's stamp."""
        return OutputFolder(self.spark, str(self.path / name), self.stamp)

    def restamped(self, *params: object) -> "OutputFolder":
        """Return the same folder with ``params`` added to its stamp, so tables are recomputed when they change."""
        return OutputFolder(
            self.spark, str(self.path), " ".join(map(str, (self.stamp, *params)))
        )

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, str(self.path / name))

    def partitioned_table(
        self, name: str, partition: str, rebalance: bool = True
    ) -> PartitionedTable:
        """Return a handle to the named table for partition-level updates."""
        return PartitionedTable(self.spark, str(self.path / name), partition, rebalance)

    def keyed_table(
        self,
        name: str,
        partition: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> KeyedTable:
        """Return a handle to the named table for row-level upserts."""
        return KeyedTable(
            self.spark, str(self.path / name), partition, key, order_by, rebalance
        )

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table or export."""
        return self.table(name).read()

    def is_finished(self, *names: str) -> bool:
        """Return whether all the named tables are already committed with this folder's stamp."""
        if self.stamp is None:
            return False
        commits = (self.table(name).last_commit() for name in names)
        return all(
            commit is not None and commit.stamp == self.stamp for commit in commits
        )

    def save(self, name: str, rows: Rows) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputation."""
        self._write(name, rows, "parquet")
        return self.read(name)

    def export(self, name: str, rows: Rows, n_rows: int = 0) -> None:
        """Export a table as UTF-8 CSV with a header and byte order mark, gzipped if ``n_rows`` is very large."""
        self._write(name, rows, "csv", n_rows)

    def write_all(
        self,
        tables: Mapping[str, Rows] | None = None,
        exports: Mapping[str, Rows] | None = None,
        n_rows: Mapping[str, int] | None = None,
    ) -> None:
        """Write independent Parquet tables and CSV exports concurrently. ``n_rows`` estimates large exports' sizes."""
        row_counts = n_rows or {}
        writes = [
            partial(self._write, name, rows, "parquet")
            for name, rows in (tables or {}).items()
        ]
        writes += [
            partial(self._write, name, rows, "csv", row_counts.get(name, 0))
            for name, rows in (exports or {}).items()
        ]
        run_concurrently(self.spark, *writes)

    def _write(
        self, name: str, rows: Rows, file_format: FileFormat, n_rows: int = 0
    ) -> None:
        if self.is_finished(name):
            logger.info("keeping finished table %s", self.path / name)
            return
        self.table(name).replace(
            rows if isinstance(rows, DataFrame) else rows(),
            file_format,
            self.stamp,
            n_rows,
        )
