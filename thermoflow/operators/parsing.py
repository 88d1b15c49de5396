"""Parsing raw topic messages into typed readings, and quarantining the rest.

A message value is one reading as headerless CSV: ``id,ts,temp``. The checks
run in a fixed order and the first one that fails names the reason, so the
valid rows and the quarantined rows partition the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.numbers import java_trim, parse_decimal, parse_long

# Quarantine reasons, in the order the checks run.
REASONS = ("null_value", "too_few_fields", "empty_id", "bad_ts", "bad_temp")


def with_parsed_reading(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``id``, ``ts``, ``temp`` and ``reason`` (null when the value parses).

    Rules: the value is not null; it has at least three comma-separated fields
    after empty fields at the end are dropped (further fields are ignored); the
    id (field 1) is not empty and kept as is; the time (field 2) is an optionally
    signed run of ASCII digits that fits 64 bits; the temperature (field 3),
    trimmed of characters at or below U+0020, is a finite decimal number.

    Each step is its own column, referenced by name afterwards, so every split,
    pattern match and cast runs once per row.
    """
    value = F.col(value_col)
    # A limit of 4 keeps the rest of the line (fields 4 and on) in one piece.
    step1 = messages.withColumn("_parts", F.split(value, ",", 4))
    parts = F.col("_parts")
    rest = F.get(parts, 3)
    step2 = (step1
             .withColumn("_f_id", F.get(parts, 0))
             .withColumn("_three", (F.size(parts) >= 3)
                         & ((F.get(parts, 2) != "") | (rest.isNotNull() & rest.rlike("[^,]"))))
             .withColumn("_ts", parse_long(F.get(parts, 1)))
             .withColumn("_temp_raw", parse_decimal(java_trim(F.get(parts, 2)))))
    temp_raw = F.col("_temp_raw")
    step3 = step2.withColumn("_temp", F.when(F.abs(temp_raw) < F.lit(float("inf")), temp_raw))
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(~F.col("_three"), F.lit("too_few_fields"))
              .when(F.col("_f_id") == "", F.lit("empty_id"))
              .when(F.col("_ts").isNull(), F.lit("bad_ts"))
              .when(F.col("_temp").isNull(), F.lit("bad_temp")))
    ok = F.col("reason").isNull()
    return (step3.withColumn("reason", reason)
            .withColumn("id", F.when(ok, F.col("_f_id")))
            .withColumn("ts", F.when(ok, F.col("_ts")))
            .withColumn("temp", F.when(ok, F.col("_temp")))
            .drop("_parts", "_f_id", "_three", "_ts", "_temp_raw", "_temp"))


def _rows_if(keep: Column, row: Column) -> Column:
    """The row where ``keep`` holds, else none. A filter would be moved below the
    parsing steps and parse every value once more."""
    return F.inline(F.filter(F.array(row), lambda r: keep))


def parse_readings(messages: DataFrame, keep: tuple[str, ...] = ("topic_partition", "msg_offset"),
                   value_col: str = "value") -> DataFrame:
    """Typed readings from every message whose value parses: ``keep`` columns,
    then ``id``, ``ts``, ``temp``."""
    parsed = with_parsed_reading(messages, value_col)
    return parsed.select(*keep, _rows_if(F.col("reason").isNull(), F.struct("id", "ts", "temp")))


def quarantine(messages: DataFrame, keep: tuple[str, ...] = ("topic_partition", "msg_offset"),
               value_col: str = "value") -> DataFrame:
    """Every message whose value does not parse, with the first failing check
    as ``reason``: ``keep`` columns, ``value`` as stored, ``reason``."""
    parsed = with_parsed_reading(messages, value_col)
    return parsed.select(*keep, _rows_if(F.col("reason").isNotNull(), F.struct(value_col, "reason")))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset): redelivered copies are exact
    copies, so any of them stands for the message. Aggregates map-side before
    the shuffle, so heavy redelivery does not grow the exchange."""
    return messages.dropDuplicates(["topic_partition", "msg_offset"])


def value_fields(messages: DataFrame, value_col: str = "value",
                 keep: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """One row per comma-separated field of each non-null value: ``keep``
    columns, ``field_no`` (1-based) and ``field``. Empty fields at the start or
    in the middle stay; empty fields at the end are dropped; an empty value
    gives one empty field."""
    from thermoflow.functions.strings import split_drop_trailing
    fields = split_drop_trailing(F.col(value_col), ",")
    return (messages.where(F.col(value_col).isNotNull())
            .select(*keep, F.posexplode(fields).alias("pos", "field"))
            .select(*keep, (F.col("pos") + 1).cast("int").alias("field_no"), "field"))


def with_prefix(messages: DataFrame, prefix: str, value_col: str = "value") -> DataFrame:
    """Rows whose value starts with ``prefix``, compared character by character
    (case-sensitive, no trimming). Null values never match."""
    return messages.where(F.col(value_col).startswith(prefix))


def audit_delivery(messages: DataFrame) -> DataFrame:
    """What each partition of the topic delivered: topic_partition, first_offset,
    last_offset, n_messages, n_copies, n_missing, n_valid, n_invalid.

    Copies of a message count once, but for ``n_copies``; offsets that no row
    has between the first and the last are missing."""
    valid = F.col("reason").isNull().cast("int")
    per_message = (with_parsed_reading(messages).groupBy("topic_partition", "msg_offset")
                   .agg(F.count(F.lit(1)).alias("n"), F.max(valid).alias("valid")))
    span = F.max("msg_offset") - F.min("msg_offset") + 1
    n = F.count(F.lit(1))
    return per_message.groupBy("topic_partition").agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"), n.alias("n_messages"),
        (F.sum("n") - n).alias("n_copies"), (span - n).alias("n_missing"), F.sum("valid").alias("n_valid"),
        (n - F.sum("valid")).alias("n_invalid"))
