"""Headerless CSV folders with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options that keep values exactly as they are: no whitespace trimming,
# nulls as a marker of their own, empty strings quoted, quotes doubled, and line
# breaks inside quoted values.
CSV_OPTIONS = {
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": "true",
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A file with line breaks inside values is read by one task, so files must not grow with the table.
FILE_ROWS = 500_000


class SinkSchemaError(ValueError):
    """The result does not match the sink's declared schema."""


def check_schema(df: DataFrame, declared: T.StructType) -> None:
    """Refuse a result whose columns differ from ``declared`` in number or
    type (by position; names are bound by position as in an insert)."""
    got = [f.dataType for f in df.schema.fields]
    want = [f.dataType for f in declared.fields]
    if len(got) != len(want):
        raise SinkSchemaError(f"sink expects {len(want)} columns, result has {len(got)}")
    for i, (g, w) in enumerate(zip(got, want)):
        if g != w:
            raise SinkSchemaError(f"column {i + 1}: sink expects {w.simpleString()}, result has {g.simpleString()}")


def write_csv(df: DataFrame, path: str, declared: T.StructType, mode: str = "append") -> None:
    """Check ``df`` against ``declared``, then write it as a headerless CSV
    folder under the declared column names, at most ``FILE_ROWS`` rows a file."""
    check_schema(df, declared)
    df.toDF(*declared.fieldNames()).write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with its declared schema."""
    return spark.read.schema(declared).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
