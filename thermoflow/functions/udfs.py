"""User-defined functions callable from SQL and from the DataFrame API.

Scalar and table functions are registered as SQL functions, so they compile to
JVM expressions like built-ins and stay inside whole-stage code generation.

The user-defined aggregate is split the way a mergeable aggregate works:
native partial aggregates build the accumulator (sum, count) per salted group,
and a registered pandas aggregate merges the partials and finishes the result.
No pandas group ever holds more than ``salt`` partial rows, however hot its key.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.workers import ship_by_value

# The parameterised hash: Java's String.hashCode of s (computed by the JVM via
# reflect) times factor, wrapped to a signed 32-bit int. Null stays null.
ID_HASH_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT)
RETURNS INT
RETURN CASE WHEN s IS NULL THEN NULL ELSE CAST(
  CASE WHEN pmod(CAST(reflect('java.util.Objects', 'hashCode', s) AS INT) * CAST(factor AS BIGINT), 4294967296L)
            >= 2147483648L
       THEN pmod(CAST(reflect('java.util.Objects', 'hashCode', s) AS INT) * CAST(factor AS BIGINT), 4294967296L)
            - 4294967296L
       ELSE pmod(CAST(reflect('java.util.Objects', 'hashCode', s) AS INT) * CAST(factor AS BIGINT), 4294967296L)
  END AS INT) END
"""

# Table function: the pieces of s split at every literal sep, with 1-based
# number and length in UTF-16 code units. Leading and inner empty pieces stay,
# trailing ones are dropped; '' gives one empty piece, separators only none.
SPLIT_PARTS_SQL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, sep STRING)
RETURNS TABLE (part_no INT, part STRING, part_len INT)
RETURN SELECT pos + 1, part, CAST(octet_length(encode(part, 'UTF-16BE')) / 2 AS INT)
FROM (SELECT posexplode(
  CASE WHEN s = '' THEN array('')
       WHEN regexp_replace(s, concat('(?:\\Q', sep, '\\E)+\\z'), '') = '' THEN CAST(array() AS ARRAY<STRING>)
       ELSE split(regexp_replace(s, concat('(?:\\Q', sep, '\\E)+\\z'), ''), concat('\\Q', sep, '\\E'), -1)
  END) AS (pos, part))
"""


def register_id_hash(spark: SparkSession, name: str = "id_hash") -> str:
    """Register ``name(s, factor)`` for SQL; returns the name."""
    spark.sql(ID_HASH_SQL.format(name=name))
    return name


def register_split_parts(spark: SparkSession, name: str = "split_parts") -> str:
    """Register the table function ``name(s, sep)`` for lateral calls in SQL."""
    spark.sql(SPLIT_PARTS_SQL.format(name=name))
    return name


@F.pandas_udf(T.DoubleType())
def merge_mean(sums: pd.Series, counts: pd.Series) -> float:
    """Merge (sum, count) accumulators and finish the mean."""
    n = counts.sum()
    return float(sums.sum() / n) if n else float("nan")


def register_mean_merge(spark: SparkSession, name: str = "mean_merge") -> str:
    """Register the merge-and-finish step of the mean aggregate for SQL."""
    ship_by_value()
    spark.udf.register(name, merge_mean)
    return name


def mean_accumulators(value: Column | str) -> list[Column]:
    """Native partial aggregates forming the mean's accumulator."""
    return [F.sum(value).alias("_acc_sum"), F.count(value).alias("_acc_cnt")]


def user_mean(df: DataFrame, key: str, value: str, salt: int = 64, out: str = "mean") -> DataFrame:
    """Mean of ``value`` per ``key`` through the user-defined aggregate: native
    accumulators per (key, salt bucket), merged per key by ``merge_mean``."""
    ship_by_value()
    bucket = F.pmod(F.xxhash64(*[c for c in df.columns if c != key]), F.lit(salt))
    partial = df.groupBy(key, bucket.alias("_salt")).agg(*mean_accumulators(value))
    return partial.groupBy(key).agg(merge_mean("_acc_sum", "_acc_cnt").alias(out))
