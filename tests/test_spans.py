"""Streams that take their rows in any order end with the result of the batch job."""

import random

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import alerts, lateness
from sensorflow.streaming.spans import GatedReadings, LateWindows, RisingAlerts, gate_input

READINGS = "seq long, id string, timestamp long, temperature double"


@pytest.fixture(scope="module")
def readings(spark):
    """Made-up readings: three sensors, late and early rows, steady stretches, nulls."""
    draw, rows, now = random.Random(4), [], 1000
    for seq in range(900):
        now += draw.choice((0, 0, 1, 2, 9))
        late = draw.choice((0, 0, 0, 1, 3, 30, 70, 200))
        rows.append((seq * 3, f"s{draw.choice((1, 1, 1, 2, 3))}", None if seq % 50 == 7 else now - late,
                     None if seq % 40 == 9 else float(draw.choice((20, 20, 21, 22, -5)))))
    return spark.createDataFrame(rows, READINGS)


def deliveries(df, parts, order):
    """The rows in batches of neighbouring seq, some rows held back to a last batch."""
    top = df.agg(F.max("seq")).first()[0] + 1
    part = F.when(F.col("seq") % 11 == 0, parts).otherwise(F.floor(F.col("seq") * parts / top))
    return [df.where(part == number) for number in [*order, parts]]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


ORDERS = [(0, 1, 2), (2, 0, 1)]


@pytest.mark.parametrize("order", ORDERS)
def test_late_windows(spark, scratch, readings, order):
    windows = LateWindows(spark, scratch, seqs_per_span=500)
    for number, batch in enumerate(deliveries(readings, 3, order)):
        windows.handle(batch, number)
        if number == 2:
            windows.handle(batch, number)  # repeated after a failure
    open_before = windows.result().count()
    windows.finish()
    judged = lateness.classify(readings)
    late = F.col("lateness") == "expired"
    expected = judged.groupBy("id", "start_ms", "end_ms").agg(F.count(F.when(~late, 1)).alias("cnt"), F.count(F.when(late, 1)).alias("expired"))
    assert rows(windows.result()) == rows(expected)
    assert rows(windows.expired_readings()) == rows(lateness.expired_rows(judged))
    assert open_before < windows.result().count()
    assert windows.expired_readings().count() > 5
    emissions = windows.emitted.read().groupBy("id", "start_ms").count()
    assert emissions.where("count > 1").count() > 5  # late rows emit their window again
    counted = windows.counts.read().agg(F.sum("cnt")).first()[0]
    assert counted == windows.readings() == readings.where("timestamp is not null").count()  # each reading once


def test_repeated_readings_and_those_without_a_sensor_count(spark, scratch):
    windows = LateWindows(spark, scratch)
    windows.handle(spark.createDataFrame([(5, None, 3, 0.0), (5, None, 3, 0.0), (6, "", 4, 0.0), (7, "", None, 0.0)], READINGS), 0)
    windows.handle(spark.createDataFrame([(1, None, 5, 0.0), (2, "a", 75, 0.0)], READINGS), 1)
    windows.finish()
    assert rows(windows.result()) == [("", 0, 10000, 0, 1), ("a", 70000, 80000, 1, 0), (None, 0, 10000, 1, 2)]


def test_late_windows_by_hand(spark, scratch):
    windows = LateWindows(spark, scratch)
    windows.handle(spark.createDataFrame([(2, "a", 75, 0.0), (3, "a", 3, 0.0)], READINGS), 0)
    windows.handle(spark.createDataFrame([(1, "a", 1, 0.0)], READINGS), 1)
    windows.finish()
    assert rows(windows.result()) == [("a", 0, 10000, 1, 1), ("a", 70000, 80000, 1, 0)]
    windows.handle(spark.createDataFrame([(4, "a", 76, 0.0)], READINGS), 2)  # the input goes on after all
    windows.finish()
    assert rows(windows.result()) == [("a", 0, 10000, 1, 1), ("a", 70000, 80000, 2, 0)]


@pytest.mark.parametrize("order", ORDERS)
def test_rising_alerts(spark, scratch, readings, order):
    rising = RisingAlerts(spark, scratch, seqs_per_span=400)
    for number, batch in enumerate(deliveries(readings, 3, order)):
        rising.handle(batch, number)
    assert rows(rising.result()) == rows(alerts.rising_alerts(readings))
    assert rising.result().count() > 20


def test_readings_meet_one_table_of_starts(spark, scratch, readings):
    rising, plans = RisingAlerts(spark, scratch, seqs_per_span=400), []
    add = rising.states.add
    rising.states.add = lambda rows, batch: (plans.append(rows._jdf.queryExecution().optimizedPlan().toString()), add(rows, batch))
    for number, batch in enumerate(deliveries(readings, 3, (2, 0, 1))):
        rising.handle(batch, number)
    assert [plan.count("Join") for plan in plans] == [1] * 4
    assert rising.result().count() <= rising.at_most()


def test_readings_without_a_sensor_start_nothing(spark, scratch):
    rising = RisingAlerts(spark, scratch)
    rising.handle(spark.createDataFrame([(1, None, 0, 20.0), (2, "a", 0, 20.0), (2, "a", 0, 20.0)], READINGS), 0)
    rising.handle(spark.createDataFrame([(3, None, 20, 20.0), (4, "a", 20, None), (5, "a", None, 1.0)], READINGS), 1)
    assert rows(rising.result()) == [("a", 0, 10)]


def test_a_sensor_is_walked_in_one_task(spark, scratch):
    """Joins that turn into broadcasts while they run leave a sensor's rows where they were read."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    df = spark.range(4000).selectExpr("id AS seq", "'a' AS id", "id * 3 AS timestamp", "CAST(id * 7 % 10 AS double) AS temperature")
    rising = RisingAlerts(spark, scratch)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10k")
    try:
        for number, part in enumerate(("seq < 2000", "seq >= 2000")):
            rising.handle(df.where(part).repartition(8), number)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert rows(rising.result()) == rows(alerts.rising_alerts(df))


def test_wide_gaps_in_seq_make_no_more_spans(spark, scratch):
    df = spark.range(600).selectExpr("id << 20 AS seq", "'a' AS id", "id * 3 AS timestamp", "CAST(id * 7 % 10 AS double) AS temperature")
    rising, windows = RisingAlerts(spark, f"{scratch}/r"), LateWindows(spark, f"{scratch}/w")
    for number, part in enumerate((df.where("false"), df.where("seq < 300 << 20"), df.where("seq >= 300 << 20"))):
        rising.handle(part, number)
        windows.handle(part, number)
    assert rising.rows.read().select("span").distinct().count() == windows.rows.read().select("span").distinct().count() == 1
    assert rows(rising.result()) == rows(alerts.rising_alerts(df))


def test_pending_timers_fire_at_the_end(spark, scratch):
    rising = RisingAlerts(spark, scratch)
    rising.handle(spark.createDataFrame([(1, "a", 0, 20.0), (3, "b", 0, 10.0), (4, "b", 5, 9.0)], READINGS), 0)
    rising.handle(spark.createDataFrame([(2, "a", 10, 1.0)], READINGS), 1)
    assert rows(rising.result()) == [("a", 0, 10), ("a", 10, 20)]


@pytest.mark.parametrize("controls_last", [False, True])
def test_control_gate(spark, scratch, readings, controls_last):
    draw = random.Random(6)
    controls = spark.createDataFrame([(seq * 30 + 1, f"s{seq % 4}", 1000 + seq * 20, draw.choice((None, 0, 5000, 90000, 400000)))
                                      for seq in range(80)], "seq long, id string, ctl_time long, duration_ms long")
    batches = [gate_input(batch, controls.where("false") if controls_last else controls.where(f"seq % 4 = {number}"))
               for number, batch in enumerate(deliveries(readings, 3, (1, 2, 0)))]
    if controls_last:
        batches.append(gate_input(readings.where("false"), controls))
    gate = GatedReadings(spark, scratch)
    for number, batch in enumerate(batches):
        gate.handle(batch, number)
    expected = alerts.control_gate(readings, controls)
    assert rows(gate.result()) == rows(expected)
    assert expected.count() > 50


def test_empty_streams(spark, scratch):
    nothing = spark.createDataFrame([], READINGS)
    windows, rising = LateWindows(spark, f"{scratch}/w"), RisingAlerts(spark, f"{scratch}/r")
    windows.finish()
    assert windows.result().count() == rising.result().count() == GatedReadings(spark, f"{scratch}/g").result().count() == 0
    rising.handle(nothing, 0)
    windows.handle(nothing, 0)
    windows.finish()
    assert windows.result().count() == rising.result().count() == 0
