"""Delimited text readers and writers.

Raw extracts arrive as Latin-1 text with a header: obligations and phones
tab-separated, payments pipe-separated; their readers apply the rules of
delivered files (``sources.delivered``). The enriched table leaves as two
UTF-8 copies, comma- and pipe-separated; the pipe copy is the model's input
and is read back with its types.

Writer options make the export an exact round trip: fields are quoted only
when needed, inner quotes are doubled, spaces are kept, null is an empty
field and empty text is ``""``. The reader sets ``multiLine`` because text
columns may hold line breaks; each part file is then read by one task, so
writers bound part-file size with ``maxRecordsPerFile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from recaudo.sources.delivered import (
    OBLIGATIONS_FILE,
    PAYMENTS_FILE,
    PHONES_FILE,
    read_extract_file,
)

# Marker the reader uses for an unquoted empty field, so that it can be told
# apart from quoted empty text.
_UNQUOTED_EMPTY = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

READ_EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": _UNQUOTED_EMPTY,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def normalize_header(name: str) -> str:
    """Trim, lowercase and turn each space into ``_``; accents are kept."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with ``normalize_header``; raise on a collision."""
    names = [normalize_header(c) for c in df.columns]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if repeated:
        raise ValueError(f"columns collide after header normalisation: {repeated}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename the columns present in ``renames``; absent ones are ignored."""
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})


def read_obligations(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated Latin-1 obligations extract, every column as text.

    Follows the delivered-file rules (``sources.delivered``): header checked
    first, over-long lines left out, null tokens as null.
    """
    return read_extract_file(spark, path, OBLIGATIONS_FILE)


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated Latin-1 payments extract, every column as text."""
    return read_extract_file(spark, path, PAYMENTS_FILE)


def read_phones(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated Latin-1 phones extract; ``telefono_1`` becomes ``telefono``."""
    return read_extract_file(spark, path, PHONES_FILE)


def write_delimited(df: DataFrame, path: str, sep: str, max_records_per_file: int = 1_000_000,
                    partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with UTF-8 delimited part files and a header."""
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS).option("sep", sep).option(
        "maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_csv(df: DataFrame, path: str, **kwargs) -> None:
    """Comma-separated UTF-8 export."""
    write_delimited(df, path, ",", **kwargs)


def write_pipe(df: DataFrame, path: str, **kwargs) -> None:
    """Pipe-separated UTF-8 export, the model's input."""
    write_delimited(df, path, "|", **kwargs)


def read_export(spark: SparkSession, path: str, types: dict[str, DataType], sep: str = "|",
                columns: list[str] | None = None) -> DataFrame:
    """Read an export written by ``write_delimited`` back with its types.

    Numbers already use ``.`` as decimal mark and are cast, never cleaned
    again. Columns are taken from ``columns`` (the written order) or the
    keys of ``types``; columns absent from ``types`` are text.
    """
    names = columns or list(types)
    schema = StructType([StructField(n, StringType()) for n in names])
    raw = spark.read.options(**READ_EXPORT_OPTIONS).option("sep", sep).schema(schema).csv(path)
    return raw.select(*[F.col(n).cast(types[n]).alias(n) if n in types else F.col(n) for n in names])
