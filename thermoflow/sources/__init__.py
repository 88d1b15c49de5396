"""Readers: the standard tables, text lines, in-memory rows and user sources."""

from thermoflow.sources.tables import (
    MESSAGE_SCHEMA,
    READING_SCHEMA,
    SENSOR_TEMP_SCHEMA,
    WORD_LINE_SCHEMA,
    read_messages,
    read_readings,
    read_sensor_temp,
    read_table,
    read_word_lines,
    valid_readings,
)

__all__ = [
    "MESSAGE_SCHEMA", "READING_SCHEMA", "SENSOR_TEMP_SCHEMA", "WORD_LINE_SCHEMA",
    "read_messages", "read_readings", "read_sensor_temp", "read_table",
    "read_word_lines", "valid_readings",
]
