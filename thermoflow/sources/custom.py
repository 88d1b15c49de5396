"""A user-pluggable reading source: a Python data source over Parquet files.

``ReadingsSource`` shows how a team plugs its own reader into batch and
streaming jobs: Spark plans one input partition per Parquet row group and runs
``read`` on the executors, so the source scales with the number of row groups.
As a stream it offers the row groups in order, a few per micro-batch; offsets
are row-group positions, so a restarted query resumes where it stopped.

Register with ``spark.dataSource.register(ReadingsSource)`` and read with
``spark.read.format("thermoflow_readings").load(path)`` or ``readStream``.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from thermoflow.sources.tables import READING_SCHEMA
from thermoflow.workers import ship_by_value

FORMAT_NAME = "thermoflow_readings"


class RowGroup(InputPartition):
    def __init__(self, path: str, group: int):
        super().__init__((path, group))
        self.path = path
        self.group = group


def _files(path: str) -> list[str]:
    if os.path.isdir(path):
        return sorted(glob.glob(os.path.join(path, "*.parquet")))
    return [path]


def _row_groups(path: str) -> list[RowGroup]:
    import pyarrow.parquet as pq
    out = []
    for f in _files(path):
        n = pq.ParquetFile(f).num_row_groups
        out += [RowGroup(f, g) for g in range(n)]
    return out


def _read_group(part: RowGroup, columns: list[str]):
    import pyarrow.parquet as pq
    table = pq.ParquetFile(part.path).read_row_group(part.group, columns=columns)
    yield from table.to_batches()


class ReadingsSource(DataSource):
    """Sensor readings (seq, id, ts, temp) from Parquet files at ``path``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self):
        return READING_SCHEMA

    def reader(self, schema):
        return _BatchReader(self.options["path"], schema.fieldNames())

    def streamReader(self, schema):
        return _StreamReader(self.options["path"], schema.fieldNames(),
                             int(self.options.get("groupsPerBatch", "4")))


class _BatchReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path = path
        self.columns = columns

    def partitions(self):
        return _row_groups(self.path)

    def read(self, partition):
        yield from _read_group(partition, self.columns)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, path: str, columns: list[str], per_batch: int):
        self.path = path
        self.columns = columns
        self.per_batch = per_batch

    def initialOffset(self):
        return {"group": 0}

    def latestOffset(self):
        return {"group": len(_row_groups(self.path))}

    def partitions(self, start, end):
        groups = _row_groups(self.path)[start["group"]:end["group"]]
        return groups

    def read(self, partition):
        yield from _read_group(partition, self.columns)

    def commit(self, end):
        pass


def register(spark) -> str:
    """Register the source with the session; returns its format name."""
    ship_by_value()
    spark.dataSource.register(ReadingsSource)
    return FORMAT_NAME
