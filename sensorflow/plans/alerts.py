"""Alert jobs: jump alerts in three forms, the rising-temperature alert with its
timer, the control gate, and the daily alert summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import alerts
from sensorflow.plans.common import readings, table
from sensorflow.session import prepare, scratch_path
from sensorflow.streaming import wallclock
from sensorflow.streaming.jobs import stream_table
from sensorflow.streaming.sinks import BATCH, start
from sensorflow.streaming.spans import Log

JUMP_THRESHOLD = 10.0
RISE_INTERVAL_S = 10


def jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """``(seq, id, previous, current)`` where a reading jumps by more than 10 from the
    sensor's previous one (0.0 before the first)."""
    return alerts.jump_alerts(readings(spark, folder), JUMP_THRESHOLD, mode="alerts")


_JUMPS = """
WITH j AS (
  SELECT seq, id, timestamp, temperature,
         lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev
  FROM readings WHERE temperature IS NOT NULL)
"""

JUMP_ALERT_SQL = _JUMPS + """
SELECT seq, id, coalesce(prev, 0.0) AS previous, temperature AS current FROM j
WHERE abs(temperature - coalesce(prev, 0.0)) > 10
"""


def jump_alert_padded(spark: SparkSession, folder: str) -> DataFrame:
    """The jump alert as a map: every reading gives the pair on alert, zeros else."""
    return alerts.jump_alerts(readings(spark, folder), JUMP_THRESHOLD, mode="padded")


JUMP_ALERT_PADDED_SQL = _JUMPS + """
SELECT seq, id,
  CASE WHEN abs(temperature - coalesce(prev, 0.0)) > 10 THEN coalesce(prev, 0.0) ELSE 0.0 END AS previous,
  CASE WHEN abs(temperature - coalesce(prev, 0.0)) > 10 THEN temperature ELSE 0.0 END AS current
FROM j
"""


def jump_alert_skip_first(spark: SparkSession, folder: str) -> DataFrame:
    """The jump alert where a sensor's first reading only seeds the state."""
    return alerts.jump_alerts(readings(spark, folder), JUMP_THRESHOLD, mode="skip_first")


JUMP_ALERT_SKIP_FIRST_SQL = _JUMPS + """
SELECT seq, id, prev AS previous, temperature AS current FROM j
WHERE prev IS NOT NULL AND abs(temperature - prev) > 10
"""


def rising_alert(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, armed_at, fired_at)`` when a sensor's temperature has not fallen for 10 s
    of its event-time clock."""
    return alerts.rising_alerts(readings(spark, folder), RISE_INTERVAL_S)


# The alert's state machine stepped through each sensor's rows one at a time.
_RISING = """
WITH RECURSIVE r AS (
  SELECT id, timestamp AS t, temperature AS v, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
  FROM readings WHERE timestamp IS NOT NULL AND temperature IS NOT NULL),
s(id, rn, last, due, armed, f_armed, f_due) AS (
  SELECT id, rn, v, CASE WHEN v >= 0 THEN t + 10 END, CASE WHEN v >= 0 THEN t END,
         NULL::BIGINT, NULL::BIGINT
  FROM r WHERE rn = 1
  UNION ALL
  SELECT id, rn, v,
         CASE WHEN v >= last1 THEN coalesce(due1, t + 10) END,
         CASE WHEN v >= last1 THEN coalesce(armed1, t) END,
         f_armed, f_due
  FROM (
    SELECT r.id, r.rn, r.t, r.v,
           CASE WHEN s.due <= r.t THEN 0.0 ELSE s.last END AS last1,
           CASE WHEN s.due <= r.t THEN NULL ELSE s.due END AS due1,
           CASE WHEN s.due <= r.t THEN NULL ELSE s.armed END AS armed1,
           CASE WHEN s.due <= r.t THEN s.armed END AS f_armed,
           CASE WHEN s.due <= r.t THEN s.due END AS f_due
    FROM s JOIN r ON r.id = s.id AND r.rn = s.rn + 1)),
alerts AS (
  SELECT id, f_armed AS armed_at, f_due AS fired_at FROM s WHERE f_due IS NOT NULL
  UNION ALL
  SELECT s.id, s.armed, s.due FROM s
  JOIN (SELECT id, max(rn) AS rn FROM r GROUP BY id) e ON s.id = e.id AND s.rn = e.rn
  WHERE s.due IS NOT NULL)
"""

RISING_ALERT_SQL = _RISING + "SELECT id, armed_at, fired_at FROM alerts"


def control_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrive while a control keeps their sensor's gate open."""
    return alerts.control_gate(readings(spark, folder), table(spark, folder, "gate_controls"))


CONTROL_GATE_SQL = """
WITH ev AS (
  SELECT seq, id, timestamp, temperature, NULL::BIGINT AS deadline, 0 AS is_control FROM readings
  UNION ALL
  SELECT seq, id, NULL, NULL, 1000 * ctl_time + duration_ms, 1 FROM gate_controls
  WHERE duration_ms IS NOT NULL),
g AS (
  SELECT *, max(deadline) OVER (PARTITION BY id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_until
  FROM ev)
SELECT seq, id, timestamp, temperature FROM g
WHERE is_control = 0 AND timestamp IS NOT NULL AND 1000 * timestamp < open_until
"""


def _day(seconds: str) -> F.Column:
    return F.date_from_unix_date(F.floor(F.col(seconds) / 86400).cast("int"))


def daily_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: rising alerts (by due time) and jump alerts (by the
    alerting reading's event time)."""
    df = readings(spark, folder)
    rising = alerts.rising_alerts(df, RISE_INTERVAL_S).select(
        "id", _day("fired_at").alias("day"), F.lit(1).alias("_rising"), F.lit(0).alias("_jump"))
    jumps = (alerts.jump_alerts(df, JUMP_THRESHOLD, mode="alerts", keep=["timestamp"])
             .where(F.col("timestamp").isNotNull())
             .select("id", _day("timestamp").alias("day"), F.lit(0).alias("_rising"),
                     F.lit(1).alias("_jump")))
    return (rising.unionByName(jumps).groupBy("id", "day")
            .agg(F.sum("_rising").cast("bigint").alias("rising"),
                 F.sum("_jump").cast("bigint").alias("jumps")))


DAILY_ALERT_SUMMARY_SQL = _RISING + """,
jl AS (
  SELECT id, timestamp, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev
  FROM readings WHERE temperature IS NOT NULL),
tagged AS (
  SELECT id, DATE '1970-01-01' + CAST(floor(fired_at / 86400) AS INTEGER) AS day, 1 AS rising, 0 AS jumps
  FROM alerts
  UNION ALL
  SELECT id, DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), 0, 1 FROM jl
  WHERE timestamp IS NOT NULL AND abs(temperature - coalesce(prev, 0.0)) > 10)
SELECT id, day, sum(rising)::BIGINT AS rising, sum(jumps)::BIGINT AS jumps FROM tagged GROUP BY id, day
"""


# --- live forms on the wall clock -------------------------------------------------

def _live(spark: SparkSession, rows: DataFrame, name: str, schema: str, settle_s: float) -> DataFrame:
    """Run a wall-clock stream until its input and timers are done; returns all it put out."""
    run = scratch_path(spark, name)
    out = Log(spark, f"{run}/out", schema)
    wallclock.run_live(start(rows, out.add, f"{run}/checkpoint", available_now=False, processing_time="1 second"), settle_s)
    return out.read().drop(BATCH)


def wallclock_rising_alert(spark: SparkSession, folder: str, interval_ms: int = 10_000) -> DataFrame:
    """The rising alert with timers on the wall clock, over the readings replayed as a
    stream; the query keeps running one interval past the end of its input so that
    pending timers fire.  Alert times are wall-clock times."""
    prepare(spark)
    rows = wallclock.rising_alerts_live(stream_table(spark, folder, "readings"), interval_ms)
    return _live(spark, rows, "wallclock_rising_alert", wallclock.RISING_OUTPUT, interval_ms / 1000 + 3)


def wallclock_control_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The control gate with open periods on the wall clock from each control's arrival,
    over readings and controls replayed as one stream."""
    prepare(spark)
    rows = wallclock.control_gate_live(stream_table(spark, folder, "readings"), stream_table(spark, folder, "gate_controls"))
    return _live(spark, rows, "wallclock_control_gate", wallclock.GATE_OUTPUT, 2)
