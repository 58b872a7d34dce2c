"""Character encoding detection and decoding for raw files."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, is_valid_utf8, when

from hazecast.functions.text import BYTE_ORDER_MARK, strip_byte_order_mark

# Fallbacks, tried in order, for files that are not valid UTF-8. Latin-1 accepts any byte sequence.
LEGACY_ENCODINGS = ("big5", "cp950", "latin1")


def decode_files(
    files: DataFrame,
    content: str = "file_bytes",
    fallbacks: Sequence[str] = LEGACY_ENCODINGS,
) -> DataFrame:
    """Decode a binary column, adding ``encoding``, ``has_bom`` and ``text`` with the byte order mark stripped.

    The first encoding that decodes all bytes is used, so no character is ever replaced. If none does,
    ``encoding`` and ``text`` are null. UTF-8 is decoded in the JVM. Only non-UTF-8 files go to a Python
    UDF, because Spark does not support Big5 by default and cannot try an encoding without failing.
    """
    as_utf8 = col(content).cast("string")
    is_utf8 = is_valid_utf8(as_utf8)
    legacy = _decode_legacy(when(~is_utf8, col(content)), tuple(fallbacks))
    decoded = files.withColumn("_legacy", legacy).withColumns(
        {
            "encoding": when(is_utf8, "utf-8").otherwise(col("_legacy.encoding")),
            "text": when(is_utf8, as_utf8).otherwise(col("_legacy.text")),
        }
    )
    has_bom = col("text").startswith(BYTE_ORDER_MARK)
    return decoded.withColumns(
        {"has_bom": has_bom, "text": strip_byte_order_mark(col("text"))}
    ).drop("_legacy")


def _decode_legacy(content: Column, encodings: tuple[str, ...]) -> Column:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def try_decode(raw: bytes) -> tuple[str, str] | None:
        for encoding in encodings:
            try:
                return encoding, raw.decode(encoding)
            except UnicodeDecodeError:
                continue
        return None

    @arrow_udf("encoding string, text string")
    def decode_legacy(batch: pa.Array) -> pa.Array:
        decoded = [
            None if raw is None else try_decode(raw) for raw in batch.to_pylist()
        ]
        return pa.array(
            decoded, pa.struct([("encoding", pa.string()), ("text", pa.string())])
        )

    return decode_legacy(content)
