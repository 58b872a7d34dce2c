"""Versioned tables with atomic commits that stay readable if a write is interrupted.

Overwriting a folder deletes the old rows before the new ones exist. Instead, every write goes to a
new version folder (``v000001``, ``v000002``, ...) and becomes visible once its ``_commit.json`` exists.
Readers use the latest commit. Files are never deleted, and a table supports one writer at a time.
"""

import json
import logging
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from hazecast.operators.columns import empty_table
from hazecast.operators.dedup import keep_first
from hazecast.storage.csv_files import read_csv, write_csv
from hazecast.storage.filesystem import StoragePath
from hazecast.storage.splits import read_with_max_split_bytes

logger = logging.getLogger(__name__)

type FileFormat = Literal["parquet", "csv"]
type Merge = Callable[[DataFrame, DataFrame], DataFrame]

_COMMIT_FILE = "_commit.json"
_WHOLE_TABLE = "all"
_PARTITION = "part"
_VERSION = "_version"
_REMOVED = "_removed"
# A partition is compacted once it has this many deltas, which bounds the merge-on-read cost.
MAX_DELTAS = 32


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed snapshot of a table.

    ``folders`` maps each partition to its base folder, and ``deltas`` to the folders of later changes.
    Rows are deduplicated by ``key``, keeping the first by the SQL expressions ``order_by`` and
    breaking ties by latest version.
    """

    schema: dict
    folders: dict[str, str]
    file_format: FileFormat = "parquet"
    stamp: str | None = None
    deltas: dict[str, list[str]] = field(default_factory=dict)
    key: Sequence[str] = ()
    order_by: Sequence[str] = ()

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        """Return the base and delta folders of the given partitions, skipping partitions that do not exist."""
        existing_partitions = (name for name in self.folders if name in partitions)
        return [
            folder
            for name in existing_partitions
            for folder in (self.folders[name], *self.deltas.get(name, ()))
        ]


class StoredTable:
    """A versioned table that is fully overwritten on each write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = StoragePath(spark, path)
        self._last_written: tuple[str, Commit] | None = None

    def last_commit(self) -> Commit | None:
        """Return the latest commit, or ``None`` if nothing has been committed."""
        if self._knows_newest():
            return self._last_written[1]
        for version in reversed(self._versions()):
            commit_file = self.path / version / _COMMIT_FILE
            if commit_file.exists():
                return Commit(**json.loads(commit_file.read_text()))
        return None

    def live_folders(self) -> list[str]:
        """Return the folders of the current snapshot, for use by external tools."""
        commit = self._required_commit()
        return [str(self.path / folder) for folder in commit.folders_of(commit.folders)]

    def superseded_folders(self) -> list[str]:
        """Return the version folders that a retention policy may delete once no reader uses an older snapshot."""
        versions = self._versions()
        while versions and not (self.path / versions[-1] / _COMMIT_FILE).exists():
            versions.pop()
        if not versions:
            return []
        commit = Commit(
            **json.loads((self.path / versions.pop() / _COMMIT_FILE).read_text())
        )
        live_versions = {
            folder.partition("/")[0] for folder in commit.folders_of(commit.folders)
        }
        return [
            f"{self.path}/{version}"
            for version in versions
            if version not in live_versions
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commit = self._required_commit()
        return self._scan(commit, commit.folders)

    def replace(
        self,
        df: DataFrame,
        file_format: FileFormat = "parquet",
        stamp: str | None = None,
        n_rows: int = 0,
    ) -> None:
        """Overwrite the table with ``df``. ``stamp`` identifies its inputs and ``n_rows`` estimates its row count."""
        version = self._next_version()
        if file_format == "csv":
            write_csv(df, str(self.path / version), n_rows=n_rows)
        else:
            df.write.parquet(str(self.path / version))
        self._commit(
            version,
            Commit(df.schema.jsonValue(), {_WHOLE_TABLE: version}, file_format, stamp),
        )

    def _required_commit(self) -> Commit:
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return commit

    def _scan(self, commit: Commit, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, applying merge-on-read only to those with deltas."""
        schema = StructType.fromJson(commit.schema)
        base_partitions = [name for name in partitions if name not in commit.deltas]
        base_df = self._read_folders(self.spark, commit, base_partitions, schema)
        delta_partitions = [name for name in partitions if name in commit.deltas]
        return (
            base_df.unionByName(
                _resolve_versions(self._all_versions(commit, delta_partitions), commit)
            )
            if delta_partitions
            else base_df
        )

    def _all_versions(self, commit: Commit, partitions: Collection[str]) -> DataFrame:
        schema = (
            StructType.fromJson(commit.schema)
            .add(_VERSION, "integer")
            .add(_REMOVED, "boolean")
        )
        return read_with_max_split_bytes(
            self.spark,
            lambda session: self._read_folders(session, commit, partitions, schema),
        )

    def _read_folders(
        self,
        spark: SparkSession,
        commit: Commit,
        partitions: Collection[str],
        schema: StructType,
    ) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in commit.folders_of(partitions)]
        if not paths:
            return empty_table(spark, schema)
        if commit.file_format == "csv":
            return read_csv(spark, paths, schema)
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _knows_newest(self) -> bool:
        """Return whether this instance's last write is still the latest, so streams can skip directory listings."""
        return (
            self._last_written is not None
            and not (self.path / _successor(self._last_written[0])).exists()
        )

    def _versions(self) -> list[str]:
        names = (
            name for name in self.path.child_names() if re.fullmatch(r"v[0-9]+", name)
        )
        return sorted(names, key=lambda name: int(name[1:]))

    def _next_version(self) -> str:
        versions = [self._last_written[0]] if self._knows_newest() else self._versions()
        return _successor(versions[-1] if versions else "v0")

    def _commit(self, version: str, commit: Commit) -> None:
        (self.path / version / _COMMIT_FILE).create_text(json.dumps(asdict(commit)))
        self._last_written = version, commit
        logger.info("wrote %s", self.path / version)


class PartitionedTable(StoredTable):
    """A table whose updates read and rewrite only the affected partitions.

    ``partition`` is a SQL expression that evaluates to an integer for each row. Its values are listed in
    the commit file, so it must have low, calendar-bound cardinality: a year, month or day, but never a
    station. Disable ``rebalance`` to write without a shuffle when the caller already partitions the rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition: str, rebalance: bool = True
    ) -> None:
        super().__init__(spark, path)
        self._rebalance = rebalance
        self._layout = f"partitioned by {partition}"
        self._partition = expr(f"coalesce(CAST({partition} AS INT), 0)")
        commit = self.last_commit()
        if commit is not None and commit.stamp != self._layout:
            raise ValueError(f"the table at {path} exists and is not {self._layout}")

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return {
            str(value) for (value,) in df.select(self._partition).distinct().collect()
        }

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the current rows of the given partitions."""
        return self._scan(self._required_commit(), partitions)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, or the whole table if ``partitions`` is ``None``."""
        base_commit = self.last_commit()
        if base_commit is None or partitions is None:
            base_commit = Commit({}, {}, stamp=self._layout)
        folders = {
            name: folder
            for name, folder in base_commit.folders.items()
            if name not in partitions
        }
        deltas = {
            name: delta_folders
            for name, delta_folders in base_commit.deltas.items()
            if name not in partitions
        }
        version = self._next_version()
        folders |= self._write(df, version)
        self._commit(
            version,
            replace(
                base_commit,
                schema=df.schema.jsonValue(),
                folders=folders,
                deltas=deltas,
            ),
        )

    def _write(self, df: DataFrame, version: str) -> dict[str, str]:
        """Write ``df`` and return each partition's folder. Rebalancing limits small files and splits skewed partitions."""
        output_df = df.withColumn(_PARTITION, self._partition)
        if self._rebalance:
            output_df = output_df.hint("rebalance", _PARTITION)
        output_df.write.partitionBy(_PARTITION).parquet(str(self.path / version))
        children = (
            child.partition("=") for child in (self.path / version).child_names()
        )
        return {
            name: f"{version}/{column}={name}"
            for column, _, name in children
            if column == _PARTITION
        }

    def upsert(
        self,
        changes: DataFrame,
        merge: Merge,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge(existing rows, changes)``.

        Passing ``partitions``, if known, saves a pass over the changes. If ``merge`` is idempotent,
        an interrupted upsert is safe to retry.
        """
        if self.last_commit() is None:
            self.replace_partitions(
                merge(empty_table(self.spark, changes.schema), changes)
            )
            return
        affected_partitions = (
            self.partitions_of(changes) if partitions is None else partitions
        )
        if affected_partitions:
            self.replace_partitions(
                merge(self.read_partitions(affected_partitions), changes),
                affected_partitions,
            )


class KeyedTable(PartitionedTable):
    """A merge-on-read table with one row per ``key``, whose updates write only the incoming rows.

    For each key, the first row by the ascending SQL expressions ``order_by`` is kept, with ties broken
    by latest version. Updates are appended as deltas, which are merged on read until they are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        super().__init__(spark, path, partition, rebalance)
        self._key = list(key)
        self._order_by = list(order_by)

    def append(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Idempotently upsert ``rows`` and delete the keys in ``removed`` that are not also in ``rows``.

        Without ``order_by``, the rows must have distinct keys. With it, deletes are not supported.
        """
        if removed is not None and self._order_by:
            raise ValueError("keys can be removed only where the newest row counts")
        commit = self.last_commit() or Commit(
            rows.schema.jsonValue(), {}, stamp=self._layout
        )
        commit = replace(commit, key=self._key, order_by=self._order_by)
        version = self._next_version()
        changes = (
            keep_first(rows, self._key, list(map(expr, self._order_by)))
            if self._order_by
            else rows
        )
        if removed is not None:
            tombstones = removed.select(*self._key, lit(True).alias(_REMOVED))
            changes = changes.unionByName(
                tombstones.filter(self._partition.isin(*map(int, commit.folders))), True
            )

        new_folders = self._write(
            changes.withColumn(_VERSION, lit(int(version[1:]))), version
        )
        updated_deltas = {
            name: [*commit.deltas.get(name, ()), folder]
            for name, folder in new_folders.items()
            if name in commit.folders
        }
        self._commit(
            version,
            replace(
                commit,
                folders=new_folders | commit.folders,
                deltas=commit.deltas | updated_deltas,
            ),
        )
        self.compact(MAX_DELTAS)

    def rows_for(
        self, keys: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Look up the current rows for ``keys``, which has some of the key columns. Only matches are deduplicated."""
        commit = self._required_commit()
        versions_df = self._all_versions(
            commit, commit.folders if partitions is None else partitions
        )
        join_key = struct(*keys.columns).alias("_wanted")
        matched_df = versions_df.select("*", join_key).join(
            keys.select(join_key), "_wanted", "left_semi"
        )
        # Adding the join key to the deduplication key reuses the join's partitioning and avoids another shuffle.
        return _resolve_versions(
            matched_df, replace(commit, key=["_wanted", *commit.key])
        ).drop("_wanted")

    def compact(
        self,
        min_deltas: int = 1,
        rows_of: Callable[[Collection[str]], DataFrame] | None = None,
    ) -> None:
        """Rewrite partitions that have at least ``min_deltas`` deltas as plain Parquet.

        ``rows_of`` optionally supplies the partitions' current rows when that is cheaper than merging the deltas.
        """
        partitions_to_compact = [
            name
            for name, deltas in self._required_commit().deltas.items()
            if len(deltas) >= min_deltas
        ]
        if partitions_to_compact:
            self.replace_partitions(
                (rows_of or self.read_partitions)(partitions_to_compact),
                partitions_to_compact,
            )


def _resolve_versions(versions_df: DataFrame, commit: Commit) -> DataFrame:
    precedence = [
        *map(expr, commit.order_by),
        desc_nulls_last(_VERSION),
        asc_nulls_first(_REMOVED),
    ]
    return (
        keep_first(versions_df, commit.key, precedence)
        .filter(isnull(_REMOVED))
        .drop(_VERSION, _REMOVED)
    )


def _successor(version: str) -> str:
    return f"v{int(version[1:]) + 1:06d}"
