"""Jobs over the readings topic and the stored temperature table: validation and
ingestion with a quarantine, topic-to-topic filtering, text publishing, CSV export,
upserts, and the streaming jobs that consume the topic or the readings exactly once.

Streaming jobs replay the stored table as a file stream (a Kafka topic plugs in
through :func:`sensorflow.sources.feed.read_topic` with the same columns), run it to
the end of the available input, and return their final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.strings import plain_double_string
from sensorflow.operators import quality
from sensorflow.plans.common import readings, table
from sensorflow.session import scratch_path
from sensorflow.sinks.files import write_csv
from sensorflow.sinks.kafka import publish_to_folder, reading_messages
from sensorflow.sinks.upsert import create_folder, current_table, latest_per_key, upsert_folder
from sensorflow.streaming import jobs
from sensorflow.streaming.sinks import latest_per_key as latest_change
from sensorflow.streaming.sinks import read_batches

# Validity of a topic message, shared by the statements below.
_PARSED = r"""
WITH f AS (SELECT *, string_split(value, ',') AS parts FROM sensor_feed),
g AS (SELECT *, parts[2] AS f2,
             regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3 FROM f),
p AS (
  SELECT *, (value IS NOT NULL AND len(parts) >= 3
             AND coalesce(regexp_full_match(f2, '[+-]?[0-9]+'), false)
             AND try_cast(f2 AS BIGINT) IS NOT NULL
             AND coalesce(regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)) AS valid,
         parts[1] AS pid, try_cast(f2 AS BIGINT) AS pts, try_cast(f3 AS DOUBLE) AS ptemp
  FROM g)
"""


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "sensor_feed")


def ingest_sensor_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of the valid messages, copies included.

    One pass over the feed writes the typed rows and the quarantined raw rows (with
    partition and offset) side by side; the typed table is returned read back.
    """
    path = scratch_path(spark, "ingest_sensor_csv")
    quality.write_ingest(_feed(spark, folder), path)
    typed = spark.read.schema(
        "topic_partition INT, msg_offset BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE, status STRING").parquet(path)
    return typed.where("status = 'valid'").select("topic_partition", "msg_offset", "id", "timestamp", "temperature")


INGEST_SENSOR_CSV_SQL = _PARSED + """
SELECT topic_partition, msg_offset, pid AS id, pts AS timestamp, ptemp AS temperature FROM p WHERE valid
"""


def feed_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: delivered, messages, copies, tombstones, invalid, valid."""
    return quality.feed_report(_feed(spark, folder))


FEED_VALIDATION_REPORT_SQL = _PARSED + """,
m AS (SELECT topic_partition, msg_offset, count(*) AS delivered, bool_or(value IS NULL) AS tomb,
             bool_or(valid) AS ok
      FROM p GROUP BY topic_partition, msg_offset)
SELECT topic_partition, sum(delivered)::BIGINT AS delivered, count(*) AS messages,
       (sum(delivered) - count(*))::BIGINT AS copies,
       count(*) FILTER (WHERE tomb) AS tombstones,
       count(*) FILTER (WHERE NOT tomb AND NOT ok) AS invalid,
       count(*) FILTER (WHERE ok) AS valid
FROM m GROUP BY topic_partition
"""


def topic_sensor_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages of sensor_1 re-encoded as ``sensor_1,<temperature>`` bodies, the
    temperature as its shortest plain decimal (``23.0``, ``35.8``, never ``1.0E7``),
    published to an output topic; returns what the topic holds."""
    valid = quality.valid_readings(_feed(spark, folder)).where(F.col("id") == "sensor_1")
    messages = valid.select("topic_partition", "msg_offset",
                            F.concat(F.col("id"), F.lit(","), plain_double_string("temperature")).alias("value"))
    return publish_to_folder(messages, scratch_path(spark, "topic_sensor_filter"))


TOPIC_SENSOR_FILTER_SQL = _PARSED + """
SELECT topic_partition, msg_offset, 'sensor_1,' || CAST(ptemp AS VARCHAR) AS value FROM p
WHERE valid AND pid = 'sensor_1'
"""


def reading_text_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete reading as a ``SensorReading(id,timestamp,temperature)`` body,
    published to a topic; returns what the topic holds."""
    return publish_to_folder(reading_messages(readings(spark, folder)), scratch_path(spark, "reading_text_publish"))


READING_TEXT_PUBLISH_SQL = """
SELECT seq, 'SensorReading(' || id || ',' || CAST(timestamp AS VARCHAR) || ','
            || CAST(temperature AS VARCHAR) || ')' AS value
FROM readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
"""


def csv_table_export(spark: SparkSession, folder: str) -> DataFrame:
    """sensor_1 readings written as headerless CSV ``(id, temp)`` and read back."""
    rows = readings(spark, folder).where(F.col("id") == "sensor_1").select("id", "temperature")
    path = scratch_path(spark, "csv_table_export")
    write_csv(rows, path, names=["id", "temp"])
    return spark.read.schema("id STRING, temp DOUBLE").option("header", "false").csv(path)


CSV_TABLE_EXPORT_SQL = "SELECT id, temperature AS temp FROM readings WHERE id = 'sensor_1'"


def latest_temperature_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each sensor's last-arriving temperature into a stored copy of the
    temperatures table, and return that table."""
    winners = latest_per_key(readings(spark, folder).where(F.col("temperature").isNotNull()),
                             key="id", value="temperature", order=["seq"])
    path = scratch_path(spark, "latest_temperature_upsert")
    create_folder(table(spark, folder, "temperatures"), path)
    upsert_folder(winners, path, version=1)
    return current_table(spark, path)


LATEST_TEMPERATURE_UPSERT_SQL = """
WITH w AS (SELECT id, arg_max(temperature, seq) AS t FROM readings WHERE temperature IS NOT NULL GROUP BY id)
SELECT coalesce(s.sensor, w.id) AS sensor, CASE WHEN w.id IS NOT NULL THEN w.t ELSE s.temp END AS temp
FROM temperatures s FULL OUTER JOIN w ON s.sensor = w.id
"""

# --- streaming jobs -------------------------------------------------------------------


def ingest_sensor_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic, load each distinct valid message once into a typed table and
    quarantine the invalid ones; returns the typed table."""
    run = scratch_path(spark, "ingest_sensor_topic")
    feed = jobs.stream_table(spark, folder, "sensor_feed")
    jobs.run_ingest(feed, f"{run}/typed", f"{run}/quarantine", f"{run}/checkpoint")
    return jobs.typed_table(spark, f"{run}/typed")


INGEST_SENSOR_TOPIC_SQL = _PARSED + """
SELECT DISTINCT topic_partition, msg_offset, ingest_time, pid AS id, pts AS timestamp, ptemp AS temperature
FROM p WHERE valid
"""


def topic_sensor_count(spark: SparkSession, folder: str) -> DataFrame:
    """Current count of distinct valid messages per sensor over the topic stream."""
    run = scratch_path(spark, "topic_sensor_count")
    feed = jobs.stream_table(spark, folder, "sensor_feed")
    jobs.run_topic_counts(feed, f"{run}/out", f"{run}/checkpoint")
    return latest_change(read_batches(spark, f"{run}/out"), ["id"]).select("id", "cnt")


TOPIC_SENSOR_COUNT_SQL = _PARSED + """
SELECT pid AS id, count(DISTINCT (topic_partition, msg_offset)) AS cnt FROM p WHERE valid GROUP BY pid
"""


def topic_latest_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """A stored copy of the temperatures table, into which each micro-batch of the topic
    stream merges the latest valid message per sensor."""
    run = scratch_path(spark, "topic_latest_temperature")
    feed = jobs.stream_table(spark, folder, "sensor_feed")
    jobs.create_latest(table(spark, folder, "temperatures"), f"{run}/table")
    jobs.run_latest(feed, f"{run}/table", f"{run}/checkpoint")
    return current_table(spark, f"{run}/table").drop("message")


TOPIC_LATEST_TEMPERATURE_SQL = _PARSED + """,
w AS (SELECT pid AS id, ptemp AS t FROM p WHERE valid
      QUALIFY row_number() OVER (PARTITION BY pid ORDER BY ingest_time DESC, topic_partition DESC,
                                 msg_offset DESC) = 1)
SELECT coalesce(s.sensor, w.id) AS sensor, CASE WHEN w.id IS NOT NULL THEN w.t ELSE s.temp END AS temp
FROM temperatures s FULL OUTER JOIN w ON s.sensor = w.id
"""


def resumable_reading_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and latest arrival per sensor, counted by a checkpointed stream."""
    run = scratch_path(spark, "resumable_reading_count")
    rows = jobs.stream_table(spark, folder, "readings")
    jobs.run_sensor_stats(rows, f"{run}/out", f"{run}/checkpoint")
    return latest_change(read_batches(spark, f"{run}/out"), ["id"]).select(
        "id", F.col("cnt").cast("bigint").alias("cnt"), "last_arrival")


RESUMABLE_READING_COUNT_SQL = """
SELECT id, count(*) AS cnt, max(arrival_ts) AS last_arrival FROM readings GROUP BY id
"""

