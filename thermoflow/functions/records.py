"""Text forms of readings for topics, key-value stores and search documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoflow.functions.numbers import double_to_text


def reading_text(id_col: str = "id", ts_col: str = "ts", temp_col: str = "temp") -> Column:
    """The plain-text record form of a reading:
    ``SensorReading{id='<id>', timestamp=<ts>, temperature=<temp>}``, id as
    stored, ts as an integer and temp in Java's shortest double form."""
    return F.concat(F.lit("SensorReading{id='"), F.col(id_col), F.lit("', timestamp="),
                    F.col(ts_col).cast("string"), F.lit(", temperature="),
                    double_to_text(F.col(temp_col)), F.lit("}"))


def as_string_map(*cols: str) -> Column:
    """A record as a string-to-string map (field name to text)."""
    entries = []
    for c in cols:
        entries += [F.lit(c), F.col(c).cast("string")]
    return F.create_map(*entries)
