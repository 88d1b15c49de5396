"""Stateful stream processors (``transformWithStateInPandas``).

Each processor keeps one sensor's state between micro-batches. A micro-batch may
hand a sensor's rows in several chunks and in any order, so rows are gathered
and sorted by ``seq`` (arrival order) first. State carries a time-to-live so
sensors that stop reporting are forgotten. Checkpoints make a restarted query
resume without losing or repeating output; they need the RocksDB state store
(``STATE_STORE_CONF``).
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from thermoflow.operators.alerts import SMALLEST_POSITIVE_DOUBLE
from thermoflow.workers import ship_by_value

# Session settings the processors need.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

JUMP_SCHEMA = StructType([StructField("seq", LongType()), StructField("id", StringType()),
                          StructField("previous", DoubleType()), StructField("current", DoubleType())])


def _sorted_rows(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True).sort_values("seq", kind="stable")


class JumpAlertProcessor(StatefulProcessor):
    """Emits (seq, id, previous, current) when consecutive readings differ by
    at least ``threshold``; holds the last temperature per sensor."""

    def __init__(self, threshold: float = 10.0, idle_ms: int | None = None):
        self.threshold = threshold
        self.idle_ms = idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = StructType([StructField("temp", DoubleType())])
        self.last = handle.getValueState("last", schema, self.idle_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted_rows(rows)
        prev = self.last.get()[0] if self.last.exists() else None
        out = []
        for seq, temp in zip(pdf["seq"].tolist(), pdf["temp"].tolist()):
            if prev is not None and abs(temp - prev) >= self.threshold:
                out.append((seq, key[0], prev, temp))
            prev = temp
        self.last.update((prev,))
        yield pd.DataFrame(out, columns=["seq", "id", "previous", "current"])

    def close(self) -> None:
        pass


class IdLengthProcessor(StatefulProcessor):
    """Per-key process function: for each reading, the id's length in UTF-16
    code units (seq, id, id_len)."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted_rows(rows)
        n = len(key[0].encode("utf-16-le")) // 2
        yield pd.DataFrame({"seq": pdf["seq"], "id": key[0], "id_len": n})

    def close(self) -> None:
        pass


class RisingAlertProcessor(StatefulProcessor):
    """Rising alert on event time: a rise with no pending deadline arms one at
    ts + interval, a fall clears it, a reading past the deadline fires it. A
    deadline also fires from an event-time timer once the watermark passes it,
    which stands in for the end of input. Emits (armed_seq, id, armed_at,
    fired_at)."""

    def __init__(self, interval: int = 10, initial_last: float = SMALLEST_POSITIVE_DOUBLE):
        self.interval = interval
        self.initial_last = initial_last

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        schema = StructType([StructField("last", DoubleType()), StructField("deadline", LongType()),
                             StructField("armed_seq", LongType()), StructField("armed_at", LongType())])
        self.state = handle.getValueState("rising", schema)

    def _emit(self, key, armed_seq, armed_at):
        return (armed_seq, key[0], armed_at, armed_at + self.interval)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted_rows(rows)
        if self.state.exists():
            last, deadline, armed_seq, armed_at = self.state.get()
        else:
            last, deadline, armed_seq, armed_at = self.initial_last, None, None, None
        old_deadline = deadline
        out = []
        for seq, ts, temp in zip(pdf["seq"].tolist(), pdf["ts"].tolist(), pdf["temp"].tolist()):
            if deadline is not None and ts > deadline:
                out.append(self._emit(key, armed_seq, armed_at))
                deadline = None
            if temp > last and deadline is None:
                deadline, armed_seq, armed_at = ts + self.interval, seq, ts
            elif temp < last:
                deadline = None
            last = temp
        if old_deadline is not None and old_deadline != deadline:
            self.handle.deleteTimer(old_deadline * 1000)
        if deadline is not None and deadline != old_deadline:
            self.handle.registerTimer(deadline * 1000)
        self.state.update((last, deadline, armed_seq, armed_at))
        yield pd.DataFrame(out, columns=["armed_seq", "id", "armed_at", "fired_at"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, deadline, armed_seq, armed_at = self.state.get()
        out = []
        if deadline is not None and deadline * 1000 == expiredTimerInfo.getExpiryTimeInMs():
            out.append(self._emit(key, armed_seq, armed_at))
            self.state.update((last, None, None, None))
        yield pd.DataFrame(out, columns=["armed_seq", "id", "armed_at", "fired_at"])

    def close(self) -> None:
        pass


class ProcessingTimeAlertProcessor(StatefulProcessor):
    """Wall-clock callback ``delay_ms`` after each reading; a later reading of
    the same sensor cancels the pending callback and sets a new one. When a
    callback fires, it emits (id, last_seq, fired_at_ms)."""

    def __init__(self, delay_ms: int = 1000):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", StructType([StructField("at", LongType()),
                                                                   StructField("seq", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _sorted_rows(rows)
        if self.pending.exists():
            self.handle.deleteTimer(self.pending.get()[0])
        at = timerValues.getCurrentProcessingTimeInMs() + self.delay_ms
        self.handle.registerTimer(at)
        self.pending.update((at, int(pdf["seq"].iloc[-1])))
        yield pd.DataFrame(columns=["id", "last_seq", "fired_at_ms"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        at, seq = self.pending.get()
        self.pending.clear()
        yield pd.DataFrame({"id": [key[0]], "last_seq": [seq], "fired_at_ms": [at]})

    def close(self) -> None:
        pass


def jump_alert_stream(readings: DataFrame, threshold: float = 10.0,
                      idle_ms: int | None = None) -> DataFrame:
    """Jump alerts on a stream of valid readings (append mode). With
    ``idle_ms`` the last value of a sensor silent that long (wall clock) is
    dropped; that runs the processor in processing-time mode, which keeps a
    query polling, so bound such runs with a trigger or ``stop()``."""
    ship_by_value()
    mode = "ProcessingTime" if idle_ms else "None"
    return (readings.select("seq", "id", "temp").groupBy("id")
            .transformWithStateInPandas(JumpAlertProcessor(threshold, idle_ms), JUMP_SCHEMA, "Append", mode))


def id_length_stream(readings: DataFrame) -> DataFrame:
    """Per-key id length for every reading of a stream (append mode)."""
    ship_by_value()
    return (readings.select("seq", "id").groupBy("id")
            .transformWithStateInPandas(IdLengthProcessor(), "seq long, id string, id_len int", "Append", "None"))


def rising_alert_stream(readings: DataFrame, interval: int = 10, delay: str = "2 seconds") -> DataFrame:
    """Rising alerts on a stream of valid readings, with an event-time watermark
    on ts (append mode)."""
    from pyspark.sql import functions as F
    ship_by_value()
    timed = readings.withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", delay)
    return (timed.select("seq", "id", "ts", "temp", "rt").groupBy("id")
            .transformWithStateInPandas(RisingAlertProcessor(interval),
                                        "armed_seq long, id string, armed_at long, fired_at long",
                                        "Append", "EventTime"))


def processing_time_alert_stream(readings: DataFrame, delay_ms: int = 1000) -> DataFrame:
    """Per-sensor wall-clock callbacks, cancelled by later readings."""
    ship_by_value()
    return (readings.select("seq", "id").groupBy("id")
            .transformWithStateInPandas(ProcessingTimeAlertProcessor(delay_ms),
                                        "id string, last_seq long, fired_at_ms long", "Append", "ProcessingTime"))
