"""User-written sinks holding one connection per task.

A sink is any object with ``open(partition_id) -> bool``, ``process(row)`` and
``close(error)``, the contract of Spark's ``foreach`` writer, so the same class
serves ``writeStream.foreach(sink)`` and the batch ``deliver`` below.
"""

from __future__ import annotations

from typing import Any, Callable

from pyspark import TaskContext
from pyspark.sql import DataFrame

from thermoflow.workers import ship_by_value


class JsonLinesSink:
    """Example sink: writes each row as a JSON line to one file per task and
    epoch in a folder on shared storage (a stand-in for a connection to a
    store). A retried task rewrites its own file, so delivery is idempotent.
    ``process_batch`` writes a whole Arrow batch at once."""

    def __init__(self, folder: str):
        self.folder = folder
        self.handle = None

    def open(self, partition_id: int, epoch_id: int = 0) -> bool:
        import os
        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, f"part-{epoch_id:06d}-{partition_id:05d}.jsonl")
        self.handle = open(path, "w", encoding="utf-8")
        return True

    def process(self, row) -> None:
        import json
        self.handle.write(json.dumps(row.asDict(), ensure_ascii=False, default=str) + "\n")

    def process_batch(self, pdf) -> None:
        if len(pdf):
            self.handle.write(pdf.to_json(orient="records", lines=True, force_ascii=False, date_format="iso"))
            self.handle.write("\n")

    def close(self, error) -> None:
        if self.handle:
            self.handle.close()


def deliver(df: DataFrame, sink_factory: Callable[[], Any]) -> DataFrame:
    """Send every row of ``df`` through a new sink per task and return one
    receipt per task: (partition, rows). Rows travel as Arrow batches; a sink
    with ``process_batch`` takes each batch whole, otherwise ``process`` is
    called per row. Lazy: the delivery runs when the receipts are computed."""
    ship_by_value()

    def run(batches):
        import pandas as pd
        from pyspark.sql import Row
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        sink = sink_factory()
        n = 0
        error = None
        try:
            if sink.open(pid):
                for pdf in batches:
                    if hasattr(sink, "process_batch"):
                        sink.process_batch(pdf)
                    else:
                        for rec in pdf.to_dict(orient="records"):
                            sink.process(Row(**rec))
                    n += len(pdf)
        except Exception as e:
            error = e
            raise
        finally:
            sink.close(error)
        yield pd.DataFrame({"partition": [pid], "rows": [n]})

    return df.mapInPandas(run, "partition int, rows bigint")
