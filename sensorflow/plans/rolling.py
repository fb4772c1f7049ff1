"""Running aggregates per sensor in arrival order, counts and their changelog, the
global running record number, and the per-sensor state profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import rolling
from sensorflow.plans.common import readings
from sensorflow.session import prepare, scratch_path
from sensorflow.streaming import jobs
from sensorflow.streaming.sinks import read_batches


def rolling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running temperature sum per sensor; timestamp of the sensor's first reading."""
    return rolling.rolling_sum(readings(spark, folder))


ROLLING_SUM_SQL = """
SELECT seq, id, first_value(timestamp) OVER w AS timestamp,
       sum(temperature) OVER w AS temperature_sum
FROM readings WHERE temperature IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def rolling_min(spark: SparkSession, folder: str) -> DataFrame:
    """Running minimum temperature per sensor; timestamp of its first reading."""
    return rolling.rolling_min(readings(spark, folder))


ROLLING_MIN_SQL = """
SELECT seq, id, first_value(timestamp) OVER w AS timestamp, min(temperature) OVER w AS temperature_min
FROM readings WHERE temperature IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def rolling_min_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, the sensor's reading holding the running minimum (earliest wins)."""
    return rolling.rolling_min_by(readings(spark, folder))


ROLLING_MIN_BY_SQL = """
WITH m AS (
  SELECT seq, id, min({'v': temperature, 's': seq, 't': timestamp}) OVER (
           PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM readings WHERE temperature IS NOT NULL)
SELECT seq, id, b.s AS min_seq, b.t AS timestamp, b.v AS temperature FROM m
"""


def rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Running (latest event time, lowest temperature) per sensor."""
    return rolling.rolling_reduce(readings(spark, folder))


ROLLING_REDUCE_SQL = """
SELECT seq, id, max(timestamp) OVER w AS max_timestamp, min(temperature) OVER w AS min_temperature
FROM readings WHERE temperature IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def sensor_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor."""
    return rolling.count_per_key(readings(spark, folder))


SENSOR_COUNT_SQL = "SELECT id, count(*) AS cnt FROM readings GROUP BY id"


def sensor_count_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL form of :func:`sensor_count` over the registered table."""
    readings(spark, folder).createOrReplaceTempView("readings")
    return spark.sql("SELECT id, count(id) AS cnt FROM readings GROUP BY id")


def sensor_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The per-sensor count as a retract changelog."""
    return rolling.count_changelog(readings(spark, folder))


SENSOR_COUNT_CHANGELOG_SQL = """
WITH n AS (SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM readings)
SELECT seq, false AS is_add, id, n - 1 AS cnt FROM n WHERE n > 1
UNION ALL
SELECT seq, true AS is_add, id, n AS cnt FROM n
"""


def running_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading numbered 1, 2, 3, ... in arrival order across all sensors.

    A checkpointed stream notes the readings, so a stopped run goes on where it stopped;
    the numbers follow from all that were noted, wherever it stopped.
    """
    prepare(spark)
    run = scratch_path(spark, "running_record_count")
    jobs.run_record_log(jobs.stream_table(spark, folder, "readings"), f"{run}/log", f"{run}/checkpoint")
    return rolling.running_record_count(read_batches(spark, f"{run}/log"))


RUNNING_RECORD_COUNT_SQL = "SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM readings"


def sensor_state_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: count, last temperature, last five temperatures, latest event time
    and lowest temperature."""
    return rolling.state_profile(readings(spark, folder), history=5)


SENSOR_STATE_PROFILE_SQL = """
WITH s AS (
  SELECT id, count(*) AS cnt, max(timestamp) AS max_timestamp, min(temperature) AS min_temp,
         arg_max(temperature, seq) FILTER (WHERE temperature IS NOT NULL) AS last_temp
  FROM readings GROUP BY id),
r AS (
  SELECT id, list(temperature ORDER BY seq) AS recent FROM (
    SELECT id, seq, temperature FROM readings WHERE temperature IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) <= 5)
  GROUP BY id)
SELECT s.id, cnt, last_temp, coalesce(recent, []::DOUBLE[]) AS recent, max_timestamp, min_temp
FROM s LEFT JOIN r ON s.id = r.id
"""
