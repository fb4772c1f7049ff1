"""Sources: stored tables, text and CSV files, and the readings topic."""

from sensorflow.sources.tables import (
    GATE_CONTROLS_SCHEMA, READINGS_SCHEMA, SENSOR_FEED_SCHEMA, TEMPERATURES_SCHEMA,
    TEXT_LINES_SCHEMA, load_table, read_table,
)

__all__ = [
    "GATE_CONTROLS_SCHEMA", "READINGS_SCHEMA", "SENSOR_FEED_SCHEMA", "TEMPERATURES_SCHEMA",
    "TEXT_LINES_SCHEMA", "load_table", "read_table",
]
