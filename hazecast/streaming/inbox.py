"""Helpers for streaming files from a folder and running queries until all available input is processed.

None of the streams uses a watermark, because late data is always accepted. Keeping every hour in
Spark's state store indefinitely would not scale, so the stored tables serve as the state: each micro-batch
is merged into them at a cost proportional to the batch size. All merges are idempotent, so results are
exactly-once even when Spark replays an incomplete batch.
"""

import json
import math
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hazecast.sources.inputs import read_table, table_path, replace_nan_with_null
from hazecast.storage.filesystem import StoragePath, compute_fingerprint
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staging_scope
from hazecast.storage.splits import read_with_max_split_bytes
from hazecast.storage.tables import StoredTable

REPLAY_BATCHES = 3
FILES_PER_BATCH = 1000


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
    excluded_names: Collection[str] = (),
) -> DataFrame:
    """Read a folder of Parquet files as a stream, skipping files listed in ``excluded_names``."""

    def read_stream(session: SparkSession) -> DataFrame:
        stream = (
            session.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )
        return (
            stream.filter(~col("_metadata.file_name").isin(*excluded_names))
            if excluded_names
            else stream
        )

    return replace_nan_with_null(read_with_max_split_bytes(spark, read_stream))


def replay_table(
    output: OutputFolder,
    data_dir: str,
    name: str,
    arrival_col: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replay an input table as a stream of several micro-batches. Later runs pick up newly added files.

    Files are streamed in place. If the table starts with too few files for several batches, those files
    are first copied and range-partitioned by ``arrival_col``; the originals must not be replaced afterwards.
    """
    spark = output.spark
    inbox = _inbox_table(output, name)
    df = read_table(spark, data_dir, name)
    path = StoragePath(spark, table_path(data_dir, name))
    commit = inbox.last_commit()
    if commit is None and len(df.inputFiles()) >= REPLAY_BATCHES:
        return _stream_in_batches(df, str(path), files_per_batch)

    initial_files = json.loads(commit.stamp) if commit else sorted(df.inputFiles())
    input_fingerprint = json.dumps(
        {file: compute_fingerprint(spark, [unquote(file)]) for file in initial_files}
    )
    initial_stream = replay_rows(
        output, name, df, arrival_col, input_fingerprint, files_per_batch
    )
    if not path.is_folder():
        return initial_stream
    excluded_names = [file.rpartition("/")[2] for file in initial_files]
    return initial_stream.unionByName(
        read_inbox(spark, str(path), df.schema, files_per_batch, excluded_names)
    )


def replay_rows(
    output: OutputFolder,
    name: str,
    df: DataFrame,
    arrival_col: str,
    input_fingerprint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Replay a DataFrame as a stream of several micro-batches, each covering roughly one range of ``arrival_col``.

    The rows are copied to ``inbox/<name>`` once, so a restart reads the same files. ``input_fingerprint``
    identifies the input; resuming with different input raises ``ValueError`` instead of silently ignoring it.
    """
    inbox = _inbox_table(output, name)
    commit = inbox.last_commit()
    if commit is None:
        n_files = REPLAY_BATCHES * max(df.rdd.getNumPartitions(), 1)
        inbox.replace(
            df.repartitionByRange(n_files, arrival_col), stamp=input_fingerprint
        )
    elif commit.stamp != input_fingerprint:
        raise ValueError(
            f"{output.path} holds a stream that began with other input; use a new output folder"
        )
    return _stream_in_batches(inbox.read(), *inbox.live_folders(), files_per_batch)


def _inbox_table(output: OutputFolder, name: str) -> StoredTable:
    return output.table(f"inbox/{name}")


def _stream_in_batches(
    source_df: DataFrame, folder: str, files_per_batch: int
) -> DataFrame:
    files_per_trigger = min(
        math.ceil(len(source_df.inputFiles()) / REPLAY_BATCHES) or 1, files_per_batch
    )
    return read_inbox(
        source_df.sparkSession, folder, source_df.schema, files_per_trigger
    )


def build_merge_writer(
    output: OutputFolder,
    name: str,
    stream: DataFrame,
    merge: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that calls an idempotent ``merge`` on each micro-batch and checkpoints under ``name``."""

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        with staging_scope():
            merge(batch)

    writer = stream.writeStream.outputMode("update").foreachBatch(merge_batch)
    return writer.option("checkpointLocation", _checkpoint_location(output, name))


def build_append_writer(
    output: OutputFolder, name: str, stream: DataFrame
) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to a Parquet folder; see ``read_appended``."""
    writer = stream.writeStream.format("parquet").option(
        "path", str(output.path / name)
    )
    return writer.option("checkpointLocation", _checkpoint_location(output, name))


def read_appended(
    output: OutputFolder, name: str, schema: StructType | str
) -> DataFrame:
    """Read all micro-batches committed by a writer from ``build_append_writer``."""
    return output.spark.read.schema(schema).parquet(str(output.path / name))


def run_available_now(*writers: DataStreamWriter) -> None:
    """Process all available input, then stop. To run continuously, start the writers directly instead."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _checkpoint_location(output: OutputFolder, name: str) -> str:
    return str(output.path / "progress" / name)
