"""Materialise intermediate results in the cluster's shared folder, so they survive executor loss."""

import gc
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from hazecast.session import is_local
from hazecast.storage.filesystem import (
    ManagedCheckpoint,
    ManagedFolder,
    ManagedPath,
    StoragePath,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()
_scoped_paths: ContextVar[list[ManagedPath] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    context = spark.sparkContext
    with _setup_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                spark.conf.get(SHARED_FOLDER_SETTING, None)
                or _create_local_folder(context.master)
            )
        return context.getCheckpointDir()


def _create_local_folder(master: str) -> str:
    if not is_local(master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="hazecast-")


def new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a unique, unused path in the shared folder."""
    return ManagedFolder(StoragePath(spark, get_shared_folder(spark)), label)


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage, preserving its partitions and their row order."""
    get_shared_folder(df.sparkSession)
    result = df.checkpoint(eager=True)
    _register_for_cleanup(ManagedCheckpoint(result))
    return result


def staged(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    Unlike a checkpoint, this allows column pruning and gives the planner accurate size statistics, so
    it broadcasts the result exactly when it is small enough. With ``release_shuffles``, Spark deletes
    the upstream shuffle files immediately instead of waiting for garbage collection.
    """
    folder = new_scratch_folder(df.sparkSession, "staged")
    _register_for_cleanup(folder)
    return _materialise_to_parquet(folder, df, release_shuffles)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete everything that ``staged`` and ``checkpoint_eagerly`` wrote inside the block.

    DataFrames created inside the block must not be used afterwards. Tables staged outside a scope are kept.
    """
    created_paths: list[ManagedPath] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            path.remove()


def leaves_only_result[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to stage its result and delete all its intermediate tables."""

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with staging_scope():
            result = step(*args, **kwargs)
            folder = new_scratch_folder(result.sparkSession, "staged")
            result = _materialise_to_parquet(folder, result, release_shuffles=True)
        _register_for_cleanup(folder)
        # Py4J handles form reference cycles, which keep the step's plans and broadcasts alive in the JVM.
        gc.collect()
        return result

    return wrapper


def _register_for_cleanup(path: ManagedPath) -> None:
    scope = _scoped_paths.get()
    if scope is not None:
        scope.append(path)


def _materialise_to_parquet(
    folder: ManagedFolder, df: DataFrame, release_shuffles: bool
) -> DataFrame:
    spark = df.sparkSession
    with _shuffle_cleanup(spark) if release_shuffles else nullcontext():
        df.write.parquet(str(folder))
    return spark.read.schema(df.schema).parquet(str(folder))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_RELEASE_SHUFFLES_SETTING)
    spark.conf.set(_RELEASE_SHUFFLES_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES_SETTING, previous_value)
