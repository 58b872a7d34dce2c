"""Read and write CSV files with headers that open correctly in spreadsheets and round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazecast.functions.text import BYTE_ORDER_MARK

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved. An explicit
# line separator prevents line breaks inside values from being normalised.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}

# About 300 MB of text, far more than a spreadsheet can open.
MAX_PLAIN_CELLS = 32_000_000


def write_csv(df: DataFrame, path: str, bom: bool = True, n_rows: int = 0) -> None:
    """Write a new folder of UTF-8 CSV files with headers. Nulls and empty strings are written identically.

    Spreadsheets need the byte order mark (BOM) to recognise UTF-8. It is prepended to the first column
    name, so each task writes its own and no post-processing is needed. The files are gzipped if the
    estimated ``n_rows`` amount to more than ``MAX_PLAIN_CELLS`` cells.
    """
    first_column, *other_columns = df.columns
    output_df = df.toDF(BYTE_ORDER_MARK + first_column, *other_columns) if bom else df
    compression_options = _GZIP if n_rows * len(df.columns) > MAX_PLAIN_CELLS else {}
    output_df.write.options(**_DIALECT, **compression_options, emptyValue="").csv(path)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read files written by ``write_csv``. If no schema is given, inferring it takes an extra pass."""
    return spark.read.options(**_DIALECT, multiLine=True).csv(
        paths, schema, inferSchema=schema is None
    )
