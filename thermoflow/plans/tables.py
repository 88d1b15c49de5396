"""Table and SQL jobs over sensor readings: selections, grouped results,
changelogs, user-defined functions and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions import udfs
from thermoflow.functions.strings import utf16_length
from thermoflow.operators import changelog, routing
from thermoflow.operators.ordered import WIDTH
from thermoflow.sources import read_readings, valid_readings

READINGS_VIEW = "readings"


def register_readings(spark: SparkSession, data_dir: str, view: str = READINGS_VIEW) -> str:
    """Register the readings table as a temporary view; returns its name."""
    read_readings(spark, data_dir).createOrReplaceTempView(view)
    return view


def sensor_filter_select(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """One sensor's readings as stored, through SQL over a named view:
    seq, id, temp."""
    view = register_readings(spark, data_dir)
    return spark.sql(f"SELECT seq, id, temp FROM {view} WHERE id = :sensor", args={"sensor": sensor_id})


def sensor_filter_select_columns(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """The same selection written as column expressions."""
    return read_readings(spark, data_dir).where(F.col("id") == sensor_id).select("seq", "id", "temp")


def group_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean temperature per sensor: id, cnt, avg_temp."""
    v = valid_readings(read_readings(spark, data_dir))
    return v.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temp").alias("avg_temp"))


def group_count_avg_changelog(spark: SparkSession, data_dir: str, width: int = WIDTH) -> DataFrame:
    """Per-sensor count and mean as withdraw/add messages in seq order:
    seq, is_add, id, cnt, avg_temp."""
    return changelog.count_avg_changelog(valid_readings(read_readings(spark, data_dir)), width)


def user_avg_per_sensor(spark: SparkSession, data_dir: str, salt: int = 64) -> DataFrame:
    """Mean temperature per sensor by the user-defined (sum, count) aggregate,
    called from SQL by name: id, avg_temp."""
    view = register_readings(spark, data_dir)
    merge = udfs.register_mean_merge(spark)
    return spark.sql(f"""
        SELECT id, {merge}(acc_sum, acc_cnt) AS avg_temp
        FROM (SELECT id, pmod(xxhash64(seq), {int(salt)}) AS salt,
                     sum(temp) AS acc_sum, count(temp) AS acc_cnt
              FROM {view}
              WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
              GROUP BY id, pmod(xxhash64(seq), {int(salt)}))
        GROUP BY id""")


def id_hash(spark: SparkSession, data_dir: str, factor: int = 23) -> DataFrame:
    """Java string hash of each reading's id times ``factor``, through a SQL
    function registered by name: seq, id, ts, hash_code."""
    view = register_readings(spark, data_dir)
    fn = udfs.register_id_hash(spark)
    return spark.sql(f"SELECT seq, id, ts, {fn}(id, :factor) AS hash_code FROM {view} WHERE id IS NOT NULL",
                     args={"factor": int(factor)})


def id_split_parts(spark: SparkSession, data_dir: str, separator: str = "_") -> DataFrame:
    """Each id split at ``separator`` by a table function joined laterally:
    seq, id, part_no, part, part_len."""
    view = register_readings(spark, data_dir)
    fn = udfs.register_split_parts(spark)
    return spark.sql(f"""
        SELECT r.seq, r.id, p.part_no, p.part, p.part_len
        FROM {view} r, LATERAL {fn}(r.id, :sep) p
        WHERE r.id IS NOT NULL""", args={"sep": separator})


def keyed_process_id_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid reading, the length of its id in UTF-16 code units:
    seq, id, id_len."""
    v = valid_readings(read_readings(spark, data_dir))
    return v.select("seq", "id", utf16_length("id").alias("id_len"))


def split_by_threshold(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Each valid reading routed high (temp > threshold) or low:
    seq, id, ts, temp, route."""
    v = valid_readings(read_readings(spark, data_dir))
    return routing.route_by_threshold(v.select("seq", "id", "ts", "temp"), threshold)
