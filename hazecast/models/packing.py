"""Pack encoded training rows into compressed Arrow blocks. Row conversion costs far more than a pass's arithmetic."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from hazecast.domain import LABEL, NUMERIC_PREDICTORS
from hazecast.models.encoding import SLOT_COLUMNS
from hazecast.storage.scratch import checkpoint_eagerly


def pack_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint each record batch as one binary ``block``, reusable across model families and class weightings."""

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write(batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    selected_df = rows.select("place", LABEL, *NUMERIC_PREDICTORS, *SLOT_COLUMNS)
    return checkpoint_eagerly(selected_df.mapInArrow(serialise_batches, "block binary"))


def unpack_rows(packed_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialise one partition of the output of ``pack_rows`` back into record batches."""
    for batch in packed_batches:
        for block in batch["block"]:
            yield pa.ipc.open_stream(block.as_py()).read_next_batch()
