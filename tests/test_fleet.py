"""Hand-worked cases of the fleet jobs and of the sinks that change what is stored."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.udfs import max_of, rich_map, user_aggregate
from sensorflow.operators import rolling
from sensorflow.plans import fleet
from sensorflow.sinks.files import UpdatingResultError, write_csv
from sensorflow.sinks.kafka import publish_to_folder
from sensorflow.sinks.upsert import create_folder, current_table, upsert_folder
from sensorflow.sources.text import register_csv_readings, write_csv_readings
from sensorflow.streaming import jobs
from sensorflow.streaming.sinks import read_batches
from sensorflow.streaming.wallclock import RisingAlertProcessor

READING = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_outliers_use_the_sensors_own_median(spark):
    values = [20.0, 21.0, 22.0, 23.0, 60.0, None, float("nan")]
    df = spark.createDataFrame([(n, "a", n, v) for n, v in enumerate(values)] +
                               [(10, "b", 1, 5.0), (11, "b", 1, 5.0), (12, "b", 1, 5.1)], READING)
    assert rows(fleet.outliers(df)) == [(12, "b", 5.1, 5.0, 0.0), (4, "a", 60.0, 22.0, 1.0)]


def test_lookup_takes_the_last_earlier_reading_with_a_temperature(spark):
    df = spark.createDataFrame([(1, "a", 9, 20.0), (2, "a", 1, 21.0), (3, "a", 2, None), (5, "a", 3, 25.0)], READING)
    controls = spark.createDataFrame([(1, "a", 0, 1), (4, "a", 0, None), (5, "a", 0, 1), (6, "A", 0, 1)],
                                     "seq BIGINT, id STRING, ctl_time BIGINT, duration_ms BIGINT")
    assert rows(fleet.last_known(controls, df)) == [
        (1, "a", 0, 1, None, None), (4, "a", 0, None, 2, 21.0), (5, "a", 0, 1, 2, 21.0), (6, "A", 0, 1, None, None)]


def test_hourly_check_notices_a_difference(spark):
    df = spark.createDataFrame([(1, "a", 10, 20.0), (2, "a", 20, 21.0)], READING)
    whole = fleet.windows.hourly_stats(df)
    fleet.check_hourly(whole, whole)
    with pytest.raises(ValueError):
        fleet.check_hourly(fleet.windows.hourly_stats(df.where("seq = 1")), whole)
    with pytest.raises(ValueError):
        fleet.check_hourly(whole.limit(0), whole)


def test_folder_upsert_changes_the_stored_table_and_can_be_repeated(spark, scratch):
    path = f"{scratch}/table"
    columns = "sensor STRING, temp DOUBLE, at INT"
    create_folder(spark.createDataFrame([("a", 1.0, None), ("b", None, None)], columns), path)
    first = spark.createDataFrame([("a", 5.0, 7), ("c", 3.0, 2)], "id STRING, temperature DOUBLE, at INT")
    upsert_folder(first, path, 1, order="at")
    upsert_folder(first, path, 1, order="at")
    assert rows(current_table(spark, path)) == [("a", 5.0, 7), ("b", None, None), ("c", 3.0, 2)]
    later = spark.createDataFrame([("a", 9.0, 6), ("c", 4.0, 3)], first.schema)  # a's update is older than the stored one
    upsert_folder(later, path, 2, order="at")
    assert rows(current_table(spark, path)) == [("a", 5.0, 7), ("b", None, None), ("c", 4.0, 3)]


def test_publishing_appends_to_the_topic(spark, scratch):
    messages = spark.createDataFrame([(1, "x"), (2, None)], "seq BIGINT, value STRING")
    publish_to_folder(messages, f"{scratch}/topic")
    assert rows(publish_to_folder(messages.where("seq = 1"), f"{scratch}/topic")) == [(1, "x"), (1, "x"), (2, None)]


def test_csv_sink_refuses_a_count_per_sensor(spark, scratch):
    df = spark.createDataFrame([(1, "a", 10, 20.0)], READING)
    with pytest.raises(UpdatingResultError):
        write_csv(rolling.count_per_key(df), f"{scratch}/csv")


def test_csv_table_keeps_every_id(spark, scratch):
    # ids made up to be hard to keep in a CSV file
    ids = ["a", "", " a ", "A", 'q"u"', "b\\", "c,d", "e\nf", "g\r\nh", "\r", "é", "é", '"', "\\N", "null"]
    df = spark.createDataFrame([(n, x, None if n % 3 else n, None if n % 2 else 0.1 * n) for n, x in enumerate(ids)], READING)
    write_csv_readings(df, f"{scratch}/csv")
    register_csv_readings(spark, f"{scratch}/csv", "kept_readings")
    assert rows(spark.sql("SELECT * FROM kept_readings")) == rows(df.drop("seq"))
    assert spark.sql("SELECT count(*) FROM kept_readings WHERE id = 'A'").first()[0] == 1


def test_record_numbers_go_on_after_a_stop(spark, scratch):
    source = f"{scratch}/readings.parquet"
    for part in ([5, 6], [1, 9, 3]):
        df = spark.createDataFrame([(n, "a", n, 1.0) for n in part], READING)
        df.withColumn("arrival_ts", F.current_timestamp()).write.mode("append").parquet(source)
        jobs.run_record_log(jobs.stream_table(spark, scratch, "readings"), f"{scratch}/log", f"{scratch}/progress")
    numbered = rolling.running_record_count(read_batches(spark, f"{scratch}/log"))
    assert rows(numbered) == [(1, 1), (3, 2), (5, 3), (6, 4), (9, 5)]


def test_user_aggregate_reduces_before_the_shuffle(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), ("a", None)], "id STRING, t DOUBLE")
    assert rows(user_aggregate(df, ["id"], "t", max_of, T.DoubleType(), "top")) == [("a", 3.0), ("b", None)]


def test_tear_down_runs_when_a_batch_fails(spark, scratch):
    def fail(batch, folder):
        raise ValueError("made to fail")

    def leave_a_mark(folder):
        open(os.path.join(folder, "closed"), "w").close()

    df = spark.range(3)
    with pytest.raises(Exception, match="made to fail"):
        rich_map(df, fail, "id BIGINT", open_fn=lambda: scratch, close_fn=leave_a_mark).collect()
    assert os.path.exists(os.path.join(scratch, "closed"))


class Held:
    """A value and its timers, as the state store keeps them for one sensor."""

    def __init__(self):
        self.value = None

    def getValueState(self, *_):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def registerTimer(self, _):
        pass

    deleteTimer = registerTimer


class Clock:
    def __init__(self, now):
        self.now = now

    def getCurrentProcessingTimeInMs(self):
        return self.now


def test_a_due_wall_clock_timer_fires_before_a_later_reading():
    processor = RisingAlertProcessor()
    processor.init(Held())
    fired = []
    for now, temperature in ((1_000, 20.0), (11_500, 10.0)):
        batch = pd.DataFrame({"seq": [now], "temperature": [temperature]})
        fired += [x for part in processor.handleInputRows(("a",), iter([batch]), Clock(now)) for x in part.values.tolist()]
    assert [(x[0], x[1].value // 10**6, x[2].value // 10**6) for x in fired] == [("a", 1_000, 11_000)]
