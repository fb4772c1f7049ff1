"""Declared schemas of the stored tables and readers that never infer a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

GATE_CONTROLS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ctl_time", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
])

SENSOR_FEED_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TEMPERATURES_SCHEMA = T.StructType([
    T.StructField("sensor", T.StringType()),
    T.StructField("temp", T.DoubleType()),
])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "gate_controls": GATE_CONTROLS_SCHEMA,
    "sensor_feed": SENSOR_FEED_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "temperatures": TEMPERATURES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored table from ``path`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet``."""
    return read_table(spark, table_path(folder, name), name)
