"""Window jobs: tumbling, offset, sliding and arrival-time windows, sessions, hourly
summaries, row frames, silent gaps and approximate hourly statistics.

Tumbling and sliding windows are ``groupBy(id, window)`` aggregates: partial counts
are combined before the shuffle, so a hot sensor costs one row per window and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import approx, windows
from sensorflow.plans.common import readings

# Window arithmetic in the statements below floors with a positive modulus, so that
# times before 1970 fall into the right window too.


def tumbling_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor and 10-second event-time window, bounds in epoch ms."""
    return windows.tumbling_counts_ms(readings(spark, folder), "10 seconds")


TUMBLING_WINDOW_COUNT_SQL = """
WITH w AS (SELECT id, timestamp - ((timestamp % 10) + 10) % 10 AS s FROM readings
           WHERE timestamp IS NOT NULL)
SELECT id, s * 1000 AS start_ms, s * 1000 + 10000 AS end_ms, count(*) AS cnt FROM w GROUP BY id, s
"""


def window_end_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor and 10-second window with the window end."""
    return windows.window_end_counts(readings(spark, folder), "10 seconds")


WINDOW_END_SQL = """
SELECT id, count(id) AS cnt, window.end AS window_end
FROM {view} WHERE timestamp IS NOT NULL
GROUP BY id, window(timestamp_seconds(timestamp), '10 seconds')
"""


def window_end_count_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL form of :func:`window_end_count`."""
    readings(spark, folder).createOrReplaceTempView("readings")
    return spark.sql(WINDOW_END_SQL.format(view="readings"))


WINDOW_END_COUNT_SQL = """
WITH w AS (SELECT id, timestamp - ((timestamp % 10) + 10) % 10 AS s FROM readings
           WHERE timestamp IS NOT NULL)
SELECT id, count(*) AS cnt, to_timestamp(s + 10) AS window_end FROM w GROUP BY id, s
"""


def tumbling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and 10-second window: latest event time and lowest temperature."""
    return windows.tumbling_reduce(readings(spark, folder), "10 seconds")


TUMBLING_REDUCE_SQL = """
WITH w AS (SELECT id, timestamp, temperature, timestamp - ((timestamp % 10) + 10) % 10 AS s
           FROM readings WHERE timestamp IS NOT NULL)
SELECT id, s * 1000 AS start_ms, s * 1000 + 10000 AS end_ms, max(timestamp) AS max_timestamp,
       min(temperature) AS min_temperature
FROM w GROUP BY id, s
"""


def offset_daily_window(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor and calendar day of UTC+8 (daily windows offset by -8 h)."""
    return windows.bounded_counts(readings(spark, folder), "1 day", "1 day", "-8 hours")


OFFSET_DAILY_WINDOW_SQL = """
WITH w AS (SELECT id, timestamp - (((timestamp - 57600) % 86400) + 86400) % 86400 AS s
           FROM readings WHERE timestamp IS NOT NULL)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 86400) AS window_end, count(*) AS cnt
FROM w GROUP BY id, s
"""


def sliding_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per sensor in 15-minute event-time windows sliding every 5 minutes."""
    return windows.bounded_counts(readings(spark, folder), "15 minutes", "5 minutes")


SLIDING_WINDOW_COUNT_SQL = """
WITH b AS (SELECT id, timestamp - ((timestamp % 300) + 300) % 300 AS s0 FROM readings
           WHERE timestamp IS NOT NULL),
w AS (SELECT id, s0 - k * 300 AS s FROM b, (VALUES (0), (1), (2)) AS v(k))
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 900) AS window_end, count(*) AS cnt
FROM w GROUP BY id, s
"""


def sliding_arrival_window(spark: SparkSession, folder: str, size: str = "15 minutes",
                           slide: str = "5 minutes") -> DataFrame:
    """Readings per sensor in sliding windows over the recorded arrival clock."""
    df = readings(spark, folder)
    return windows.bounded_counts(df, size, slide, time_col=F.col("arrival_ts"))


SLIDING_ARRIVAL_WINDOW_SQL = """
WITH b AS (SELECT id, epoch_us(arrival_ts) AS us FROM readings),
c AS (SELECT id, (us - ((us % 300000000) + 300000000) % 300000000) // 1000000 AS s0 FROM b),
w AS (SELECT id, s0 - k * 300 AS s FROM c, (VALUES (0), (1), (2)) AS v(k))
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 900) AS window_end, count(*) AS cnt
FROM w GROUP BY id, s
"""


def session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor event-time sessions closed by a one-minute gap."""
    return windows.sessions(readings(spark, folder), 60, value=None)


_SESSIONS = """
WITH t AS (
  SELECT id, timestamp, temperature,
    CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) <= 60
         THEN 0 ELSE 1 END AS new_session
  FROM readings WHERE timestamp IS NOT NULL),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY id ORDER BY timestamp
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM t)
"""

SESSION_WINDOWS_SQL = _SESSIONS + """
SELECT id, to_timestamp(min(timestamp)) AS session_start, to_timestamp(max(timestamp) + 60) AS session_end,
       count(*) AS cnt
FROM g GROUP BY id, sid
"""


def sensor_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor session (one-minute gap): span, readings and temperature range."""
    return windows.sessions(readings(spark, folder), 60, value="temperature")


SENSOR_SESSION_STATS_SQL = _SESSIONS + """
SELECT id, to_timestamp(min(timestamp)) AS session_start, to_timestamp(max(timestamp) + 60) AS session_end,
       count(*) AS cnt, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM g GROUP BY id, sid
"""


def hourly_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC hour: readings, temperature count, min, max and mean."""
    return windows.hourly_stats(readings(spark, folder))


HOURLY_SENSOR_STATS_SQL = """
WITH w AS (SELECT id, temperature, timestamp - ((timestamp % 3600) + 3600) % 3600 AS s
           FROM readings WHERE timestamp IS NOT NULL)
SELECT id, to_timestamp(s) AS hour_start, count(*) AS cnt, count(temperature) AS n_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp,
       CASE WHEN count(temperature) > 0
            THEN sum(temperature) / count(temperature) END AS avg_temp
FROM w GROUP BY id, s
"""


def over_rows_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean temperature over each reading and its sensor's two preceding
    readings in event-time order."""
    return windows.over_rows(readings(spark, folder), preceding=2)


OVER_ROWS_SPARK_SQL = """
SELECT seq, id, timestamp_seconds(timestamp) AS ts, count(*) OVER w AS cnt,
       sum(temperature) OVER w
         / nullif(count(temperature) OVER w, 0) AS avg_temp
FROM {view} WHERE timestamp IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def over_rows_avg_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The three-row frame written as SQL with a named window clause."""
    readings(spark, folder).createOrReplaceTempView("readings")
    return spark.sql(OVER_ROWS_SPARK_SQL.format(view="readings"))


OVER_ROWS_AVG_SQL = """
SELECT seq, id, to_timestamp(timestamp) AS ts, count(*) OVER w AS cnt,
       sum(temperature) OVER w
         / nullif(count(temperature) OVER w, 0) AS avg_temp
FROM readings WHERE timestamp IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def silent_sensor_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of more than 30 minutes of event time without a reading of a sensor."""
    return windows.silent_gaps(readings(spark, folder), 1800)


SILENT_SENSOR_GAPS_SQL = """
WITH d AS (SELECT DISTINCT id, timestamp FROM readings WHERE timestamp IS NOT NULL),
p AS (SELECT id, timestamp, lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS prev FROM d)
SELECT id, prev AS gap_start, timestamp AS gap_end, timestamp - prev AS gap_s FROM p
WHERE timestamp - prev > 1800
"""


def approx_hourly_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of temperature per sensor and hour."""
    return approx.hourly_quantiles(readings(spark, folder))


def approx_active_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct sensors reporting per event-time hour."""
    return approx.hourly_active(readings(spark, folder))
