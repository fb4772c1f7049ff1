"""Late-data jobs: the watermark each reading met, its lateness class against its
10-second window (2 s disorder, 60 s allowed lateness), the windowed counts with their
firings, the expired side output, and the per-sensor lateness rates.

The watermark is shared by all sensors, so it is a prefix maximum over the whole
arrival order; :mod:`sensorflow.operators.scan` computes it in seq buckets, so no task
holds more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import lateness
from sensorflow.plans.common import readings
from sensorflow.session import scratch_path


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.classify(readings(spark, folder), window_s=10, delay_s=2, lateness_s=60)


def watermark_lateness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the periodic watermark it met (largest earlier time - 1 s)."""
    return lateness.watermark_audit(readings(spark, folder), delay_ms=1000)


WATERMARK_LATENESS_AUDIT_SQL = """
SELECT seq, id, timestamp,
       1000 * max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm_ms
FROM readings WHERE timestamp IS NOT NULL
"""


def marker_watermark_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the punctuated watermark it met (only sensor_1 advances it)."""
    return lateness.marker_watermark_audit(readings(spark, folder), "sensor_1", delay_ms=1000)


MARKER_WATERMARK_AUDIT_SQL = """
SELECT seq, id, timestamp,
       1000 * max(CASE WHEN id = 'sensor_1' THEN timestamp END)
         OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm_ms
FROM readings WHERE timestamp IS NOT NULL
"""

# Readings with their watermark, window and lateness class, shared by the statements
# below.
_CLASSIFIED = """
WITH m AS (
  SELECT seq, id, timestamp, temperature,
         1000 * max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm,
         (timestamp - ((timestamp % 10) + 10) % 10) * 1000 AS start_ms
  FROM readings WHERE timestamp IS NOT NULL),
c AS (
  SELECT *, start_ms + 10000 AS end_ms,
         CASE WHEN wm IS NULL OR wm < start_ms + 9999 THEN 'on_time'
              WHEN wm < start_ms + 9999 + 60000 THEN 'late'
              ELSE 'expired' END AS cls
  FROM m)
"""


def late_data_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final 10-second window counts per sensor with late rows counted and expired
    rows left out; the expired rows are written to their own output."""
    path = scratch_path(spark, "late_data_window_count")
    classified = _classified(spark, folder).select("seq", "id", "timestamp", "temperature", "start_ms", "end_ms", "lateness")
    classified.write.partitionBy("lateness").parquet(path)  # expired readings get a folder of their own
    return lateness.late_window_counts(spark.read.schema(classified.schema).parquet(path))


LATE_DATA_WINDOW_COUNT_SQL = _CLASSIFIED + """
SELECT id, start_ms, end_ms, count(*) AS cnt FROM c WHERE cls <> 'expired' GROUP BY id, start_ms, end_ms
"""


def expired_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrived after their window's allowed lateness, written to their
    own output and returned read back."""
    rows = lateness.expired_rows(_classified(spark, folder))
    path = scratch_path(spark, "expired_rows")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema("seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE").parquet(path)


EXPIRED_ROWS_SQL = _CLASSIFIED + """
SELECT seq, id, timestamp, temperature FROM c WHERE cls = 'expired'
"""


def window_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Every emission of the late-data window count: the first firing, then one per
    late row."""
    return lateness.window_firings(_classified(spark, folder))


WINDOW_FIRINGS_SQL = _CLASSIFIED + """,
o AS (SELECT id, start_ms, count(*) AS n_on FROM c WHERE cls = 'on_time' GROUP BY id, start_ms),
l AS (SELECT c.id, c.start_ms, c.end_ms, coalesce(o.n_on, 0) AS n_on,
             row_number() OVER (PARTITION BY c.id, c.start_ms ORDER BY c.seq) AS j
      FROM c LEFT JOIN o ON c.id = o.id AND c.start_ms = o.start_ms WHERE c.cls = 'late')
SELECT id, start_ms, start_ms + 10000 AS end_ms, 1 AS firing_no, n_on AS cnt FROM o
UNION ALL
SELECT id, start_ms, end_ms, CAST(j + CASE WHEN n_on > 0 THEN 1 ELSE 0 END AS INTEGER) AS firing_no,
       n_on + j AS cnt
FROM l
"""


def late_rate_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: on-time, late and expired readings."""
    return lateness.lateness_by_key(_classified(spark, folder))


LATE_RATE_BY_SENSOR_SQL = _CLASSIFIED + """
SELECT id, count(*) FILTER (WHERE cls = 'on_time') AS on_time, count(*) FILTER (WHERE cls = 'late') AS late,
       count(*) FILTER (WHERE cls = 'expired') AS expired
FROM c GROUP BY id
"""


def ascending_time_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """10-second counts when the input is declared in time order: rows whose window an
    earlier row's time has already closed are dropped."""
    return lateness.ascending_window_counts(readings(spark, folder), 10)


ASCENDING_TIME_WINDOW_COUNT_SQL = """
WITH m AS (
  SELECT id, timestamp - ((timestamp % 10) + 10) % 10 AS s,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM readings WHERE timestamp IS NOT NULL)
SELECT id, s * 1000 AS start_ms, s * 1000 + 10000 AS end_ms, count(*) AS cnt FROM m
WHERE before IS NULL OR before < s + 10
GROUP BY id, s
"""
