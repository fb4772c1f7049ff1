"""Jobs that keep a result up to date from streams, and check it against the batch job.

The first three take the streams and the same tables as stored, run until the streams have no
more input, and fail if their result differs from what the batch job finds.  The others take in
what is new since their last run on the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import alerts, lateness
from sensorflow.operators.routing import filter_id
from sensorflow.operators.scan import tasks_for
from sensorflow.session import scratch_path
from sensorflow.sinks.files import stream_csv
from sensorflow.sources.topic import read_topic_folder
from sensorflow.streaming.sinks import run_to_end, start
from sensorflow.streaming.spans import GatedReadings, LateWindows, Log, RisingAlerts, gate_input


def differences(result: DataFrame, expected: DataFrame, rows: int = 0) -> DataFrame:
    """Rows that one has more often than the other.  ``rows``: about how many both have at most;
    more rows are compared in more tasks."""
    signed = result.withColumn("_n", F.lit(1)).union(expected.select(*result.columns).withColumn("_n", F.lit(-1)))
    dealt = signed.repartition(tasks_for(signed, rows), *result.columns)  # first, so that no task groups more
    return dealt.groupBy(*result.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")


def require_same(result: DataFrame, expected: DataFrame, what: str, rows: int = 0) -> None:
    """Raise unless both have the same rows, each as often."""
    if differing := differences(result, expected, rows).count():
        raise ValueError(f"{differing} {what} differ between the stream and the batch job")


def late_data_windows(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """10-second counts per sensor that late readings update, with expired ones counted apart."""
    folder = scratch_path(stored.sparkSession, "late_data_windows")
    windows = LateWindows(stored.sparkSession, folder)
    run_to_end(start(readings, windows.handle, f"{folder}/checkpoint"))
    windows.finish()
    result = windows.result()
    require_same(result.where("cnt > 0").drop("expired"), lateness.late_window_counts(lateness.classify(stored)), "windows",
                 2 * windows.readings())
    return result


def rising_alerts(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Alerts for temperatures that have not fallen for 10 seconds."""
    folder = scratch_path(stored.sparkSession, "rising_alerts")
    rising = RisingAlerts(stored.sparkSession, folder)
    run_to_end(start(readings, rising.handle, f"{folder}/checkpoint"))
    require_same(rising.result(), alerts.rising_alerts(stored), "alerts", 2 * rising.at_most())
    return rising.result()


def gated_readings(readings: DataFrame, controls: DataFrame, stored: DataFrame, stored_controls: DataFrame) -> DataFrame:
    """Readings that arrive while a control keeps their sensor's gate open."""
    folder = scratch_path(stored.sparkSession, "gated_readings")
    gate = GatedReadings(stored.sparkSession, folder)
    run_to_end(start(gate_input(readings, controls), gate.handle, f"{folder}/checkpoint"))
    require_same(gate.result(), alerts.control_gate(stored, stored_controls), "readings", 2 * stored.count())
    return gate.result()


def append_temperatures(readings: DataFrame, folder: str, sensor: str = "sensor_1") -> DataFrame:
    """Append id and temperature of a sensor's new readings to CSV files; returns all of them."""
    rows = filter_id(readings, sensor, ["id", "temperature"])
    run_to_end(stream_csv(rows, f"{folder}/temperatures", f"{folder}/checkpoint"))
    return readings.sparkSession.read.schema(rows.schema).csv(f"{folder}/temperatures")


MESSAGE = "topic_partition INT, msg_offset BIGINT, value STRING"


def receive_messages(spark: SparkSession, topic: str, folder: str, messages_per_run: int = 0) -> DataFrame:
    """Take in the messages published to a topic's folder since the last run, or, at the first
    run, note where the topic ends; returns all messages taken in so far."""
    received = Log(spark, f"{folder}/received", MESSAGE)
    messages = read_topic_folder(spark, topic, messages_per_run).select("topic_partition", "msg_offset", "value")
    run_to_end(start(messages, received.add, f"{folder}/checkpoint"))
    return received.read().select("topic_partition", "msg_offset", "value")
