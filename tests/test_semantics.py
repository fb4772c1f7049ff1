"""Small exact cases: the ten-line sensor sample and edge cases of ordering, ties,
thresholds, timers, gates, late data and JVM string rules."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.strings import java_string_hash, split_drop_trailing, utf16_length
from sensorflow.operators import alerts, lateness, rolling, routing, text, windows
from sensorflow.sinks.kafka import reading_messages
from sensorflow.sinks.upsert import latest_per_key, merge_latest
from sensorflow.sources.feed import parse_value

READING = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"

SAMPLE = [
    (1, "sensor_1", 1547718199, 35.8), (2, "sensor_6", 1547718201, 15.4),
    (3, "sensor_7", 1547718202, 6.7), (4, "sensor_10", 1547718205, 38.1),
    (5, "sensor_1", 1547718199, 35.8), (6, "sensor_1", 1547718199, 36.0),
    (7, "sensor_1", 1547718199, 37.0), (8, "sensor_6", 1547718201, 15.3),
    (9, "sensor_6", 1547718201, 15.9), (10, "sensor_6", 1547718201, 15.3),
]


@pytest.fixture()
def sample(spark):
    return spark.createDataFrame(SAMPLE, READING)


def one_key(spark, pairs, key="k"):
    return spark.createDataFrame([(i + 1, key, t, v) for i, (t, v) in enumerate(pairs)], READING)


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


def test_rolling_aggregates_keep_first_fields(spark):
    df = one_key(spark, [(100, 20.0), (105, 10.0), (103, 10.0), (110, 15.0)])
    assert by_seq(rolling.rolling_sum(df), "timestamp", "temperature_sum") == [
        (100, 20.0), (100, 30.0), (100, 40.0), (100, 55.0)]
    assert by_seq(rolling.rolling_min(df), "timestamp", "temperature_min") == [
        (100, 20.0), (100, 10.0), (100, 10.0), (100, 10.0)]
    assert by_seq(rolling.rolling_min_by(df), "timestamp", "temperature") == [
        (100, 20.0), (105, 10.0), (105, 10.0), (105, 10.0)]
    assert by_seq(rolling.rolling_reduce(df), "max_timestamp", "min_temperature") == [
        (100, 20.0), (105, 10.0), (105, 10.0), (110, 10.0)]


def test_sample_rolling_sum(sample):
    got = by_seq(rolling.rolling_sum(sample), "temperature_sum")
    assert [round(v, 4) for (v,) in got] == [35.8, 15.4, 6.7, 38.1, 71.6, 107.6, 144.6, 30.7, 46.6, 61.9]


@pytest.mark.parametrize("pairs,alerts_at", [
    ([(0, 10.0), (4, 11.0), (8, 11.0)], [10]),
    ([(0, 10.0), (5, 9.0)], []),
    ([(0, 10.0), (5, 9.0), (7, 9.5)], [17]),
    ([(0, 5.0)], [10]),
    ([(0, -5.0)], []),
    ([(0, 20.0), (10, 1.0)], [10, 20]),
])
def test_rising_alert_timer(spark, pairs, alerts_at):
    got = alerts.rising_alerts(one_key(spark, pairs), 10)
    assert sorted(r["fired_at"] for r in got.collect()) == alerts_at


def rising_by_hand(rows, interval=10):
    """The rising alert, reading by reading."""
    found = []
    for key in {row[1] for row in rows}:
        last, armed = 0.0, None
        for _, _, t, v in sorted(row for row in rows if row[1] == key):
            if armed is not None and armed + interval <= t:
                found.append((key, armed, armed + interval))
                last, armed = 0.0, None
            if not v >= last:
                armed = None
            elif armed is None:
                armed = t
            last = v
        if armed is not None:
            found.append((key, armed, armed + interval))
    return sorted(found)


@pytest.mark.parametrize("step", [2, 6, 14])
def test_rising_alert_splits_a_hot_sensor(spark, step):
    draw = random.Random(step)
    rows, clock = [], 0
    for seq in range(4000):
        clock += draw.randrange(step)
        value = draw.choice([float("nan"), -3.0, 0.0, 5.0, 5.0, draw.uniform(-5, 40), draw.uniform(-5, 40)])
        rows.append((seq, draw.choice(["hot", "hot", "hot", "mild", f"rare{seq % 40}"]), clock - draw.choice([0, 0, 0, 30]), value))
    df = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
    got = alerts.rising_alerts(df, 10, rows_per_bucket=150)
    assert sorted(map(tuple, got.collect())) == rising_by_hand(rows)
    blocks = alerts._with_blocks(alerts.add_buckets(df, "seq", rows_per_bucket=150), 10)
    sizes = [row["count"] for row in blocks.where("id = 'hot'").groupBy("_block").count().collect()]
    assert max(sizes) < 400


def test_rising_alert_splits_a_sensor_that_repeats_its_values(spark):
    """Made-up readings that never fall twice in a row, or for a long time not at all."""
    for name, value in (("repeats", lambda seq: 20.0 + seq // 3 % 2), ("stuck", lambda seq: 20.0 if seq < 3900 else 19.0)):
        rows = [(seq, name, seq // 8, value(seq)) for seq in range(4000)]
        df = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
        assert sorted(map(tuple, alerts.rising_alerts(df, 10, rows_per_bucket=400).collect())) == rising_by_hand(rows)
        blocks = alerts._with_blocks(alerts.add_buckets(df, "seq", rows_per_bucket=400), 10)
        assert max(row["count"] for row in blocks.groupBy("_block").count().collect()) < 600


def test_jump_alert_forms(spark):
    df = one_key(spark, [(i, v) for i, v in enumerate([20.0, 30.0, 41.0, 25.0])])
    cols = ("previous", "current")
    assert by_seq(alerts.jump_alerts(df, 10, "alerts"), *cols) == [(0, 20), (30, 41), (41, 25)]
    assert by_seq(alerts.jump_alerts(df, 10, "padded"), *cols) == [(0, 20), (0, 0), (30, 41), (41, 25)]
    assert by_seq(alerts.jump_alerts(df, 10, "skip_first"), *cols) == [(30, 41), (41, 25)]


def test_jump_alert_threshold_is_strict(spark):
    df = one_key(spark, [(0, 10.0), (1, 20.0), (2, 31.0)])
    assert by_seq(alerts.jump_alerts(df, 10, "alerts"), "current") == [(31.0,)]


def test_sample_jump_alerts(sample):
    assert [s for (s,) in by_seq(alerts.jump_alerts(sample, 10, "alerts"), "seq")] == [1, 2, 4]
    assert alerts.jump_alerts(sample, 10, "skip_first").count() == 0


def test_control_gate_deadlines(spark):
    # arrival order: reading 5, control 10 (10 s), reading 11, control 12 (2 s), readings
    # 15 and 20, control 30 (5 s), readings 31 and 35; key b has one reading at 11
    readings = spark.createDataFrame([
        (1, "a", 5, 1.0), (3, "a", 11, 1.0), (5, "a", 15, 1.0), (6, "a", 20, 1.0),
        (8, "a", 31, 1.0), (9, "a", 35, 1.0), (10, "b", 11, 1.0)], READING)
    controls = spark.createDataFrame(
        [(2, "a", 10, 10000), (4, "a", 12, 2000), (7, "a", 30, 5000), (11, "b", 0, None)],
        "seq BIGINT, id STRING, ctl_time BIGINT, duration_ms BIGINT")
    got = alerts.control_gate(readings, controls)
    assert sorted((r["id"], r["timestamp"]) for r in got.collect()) == [("a", 11), ("a", 15), ("a", 31)]


def test_late_data_classes_and_firings(spark):
    df = spark.createDataFrame(
        [(i + 1, "k", t, 1.0) for i, t in enumerate([1, 11, 9, 12, 5, 72, 3])], READING)
    classified = lateness.classify(df, 10, 2, 60)
    cls = {r["timestamp"]: r["lateness"] for r in classified.collect()}
    assert (cls[9], cls[5], cls[3]) == ("on_time", "late", "expired")
    firings = lateness.window_firings(classified).where("start_ms = 0").orderBy("firing_no")
    assert [(r["firing_no"], r["cnt"]) for r in firings.collect()] == [(1, 2), (2, 3)]
    assert [r["timestamp"] for r in lateness.expired_rows(classified).collect()] == [3]


def test_sample_late_rows(sample):
    classified = lateness.classify(sample, 10, 2, 60)
    late = sorted(r["seq"] for r in classified.where("lateness = 'late'").collect())
    assert late == [5, 6, 7]
    assert classified.where("lateness = 'expired'").count() == 0


def test_marker_watermark(spark):
    df = spark.createDataFrame([(1, "sensor_2", 50, 1.0), (2, "sensor_1", 20, 1.0),
                                (3, "sensor_1", 10, 1.0), (4, "sensor_2", 5, 1.0)], READING)
    got = by_seq(lateness.marker_watermark_audit(df), "wm_ms")
    assert got == [(None,), (None,), (19000,), (19000,)]


def test_session_gap_is_inclusive(spark):
    df = one_key(spark, [(0, 1.0), (60, 2.0), (121, 3.0)])
    got = sorted((r["session_start"], r["session_end"], r["cnt"])
                 for r in windows.sessions(df, 60, value=None).collect())
    assert [(int(a.replace(tzinfo=datetime.timezone.utc).timestamp()),
             int(b.replace(tzinfo=datetime.timezone.utc).timestamp()), n) for a, b, n in got] == [
        (0, 120, 2), (121, 181, 1)]


def test_sample_window_counts(sample):
    got = {(r["id"], r["end_ms"]): r["cnt"] for r in windows.tumbling_counts_ms(sample).collect()}
    assert got == {("sensor_1", 1547718200000): 4, ("sensor_6", 1547718210000): 4,
                   ("sensor_7", 1547718210000): 1, ("sensor_10", 1547718210000): 1}


def test_offset_daily_window_starts_at_utc_plus_8_midnight(sample):
    got = windows.bounded_counts(sample, "1 day", "1 day", "-8 hours").collect()
    assert {r["window_start"] for r in got} == {datetime.datetime(2019, 1, 16, 16, 0)}


def test_sample_counts_changelog_and_upsert(sample, spark):
    counts = {r["id"]: r["cnt"] for r in rolling.count_per_key(sample).collect()}
    assert counts == {"sensor_1": 4, "sensor_6": 4, "sensor_7": 1, "sensor_10": 1}
    changes = rolling.count_changelog(sample)
    assert changes.count() == 16 and changes.where("is_add").count() == 10
    stored = spark.createDataFrame([], "sensor STRING, temp DOUBLE")
    merged = merge_latest(stored, latest_per_key(sample, "id", "temperature", ["seq"]))
    assert {r["sensor"]: r["temp"] for r in merged.collect()} == {
        "sensor_1": 37.0, "sensor_6": 15.3, "sensor_7": 6.7, "sensor_10": 38.1}


def test_upsert_keeps_unmatched_rows(spark):
    stored = spark.createDataFrame([("a", 1.0), ("b", None)], "sensor STRING, temp DOUBLE")
    updates = spark.createDataFrame([("a", 5.0), ("c", 7.0)], "id STRING, temperature DOUBLE")
    merged = {r["sensor"]: r["temp"] for r in merge_latest(stored, updates).collect()}
    assert merged == {"a": 5.0, "b": None, "c": 7.0}


def test_routing_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, "a", 1, 30.0), (2, "a", 1, 30.5), (3, "a", 1, None)], READING)
    tags = {r["seq"]: r["tag"] for r in routing.split_select(df).collect()}
    assert tags == {1: "low", 2: "high"}
    assert routing.high_low_all(df).count() == 5


def test_sample_split_select_and_union(sample):
    high = routing.split_select(sample, ["high"])
    assert sorted(r["seq"] for r in high.collect()) == [1, 4, 5, 6, 7]
    assert routing.high_low_all(sample).count() == 20


def test_reading_text(sample):
    got = dict(by_seq(reading_messages(sample), "seq", "value"))
    assert got[6] == "SensorReading(sensor_1,1547718199,36.0)"


@pytest.mark.parametrize("s,sep,pieces", [
    ("a__b__", "_", ["a", "", "b"]), ("_a", "_", ["", "a"]), ("__", "_", []), ("", "_", [""]),
    (" a", " ", ["", "a"]), ("a  b", " ", ["a", "", "b"]), ("   ", " ", []),
    ("a\tb c", " ", ["a\tb", "c"]), ("a.b", ".", ["a", "b"]),
])
def test_split_drops_trailing_empty_pieces(spark, s, sep, pieces):
    row = spark.range(1).select(split_drop_trailing(F.lit(s), sep).alias("p")).first()
    assert row["p"] == pieces


def test_utf16_length_and_hash(spark):
    row = spark.range(1).select(
        utf16_length(F.lit("a\U0001F600")).alias("n"),
        java_string_hash(F.lit("a\U0001F600"), 10).alias("h1"),
        java_string_hash(F.lit(""), 10).alias("h2"),
        java_string_hash(F.lit("sensor_1"), 10).alias("h3"),
        java_string_hash(F.lit("sensor_10"), 10).alias("h4")).first()
    assert (row["n"], row["h1"], row["h2"], row["h3"], row["h4"]) == (3, 18661160, 0, -263751368, 413642664)


def test_sample_split_lateral(sample):
    pieces = text.split_lateral(sample, "id", "_", keep=["seq", "id"])
    assert pieces.count() == 20
    got = sorted((r["word"], r["length"]) for r in pieces.where("seq = 4").collect())
    assert got == [("10", 2), ("sensor", 6)]


@pytest.mark.parametrize("value,expected", [
    ("a,1,2,extra", (True, "a", 1, 2.0)),
    ("a,x,2", (False, None, None, None)),
    ("a,1", (False, None, None, None)),
    ("a,1,", (False, None, None, None)),
    (" s ,7, 23\r", (True, " s ", 7, 23.0)),
    (",5,.5,,", (True, "", 5, 0.5)),
    ("a,99999999999999999999,1", (False, None, None, None)),
    ("a,+3,-1.", (True, "a", 3, -1.0)),
    ("a,3\n,1", (False, None, None, None)),
    ("a,1,36.5.1", (False, None, None, None)),
    (None, (False, None, None, None)),
])
def test_message_validation(spark, value, expected):
    df = spark.createDataFrame([(value,)], "value STRING")
    r = df.select(parse_value("value").alias("p")).first()["p"]
    assert (r["valid"], r["id"], r["timestamp"], r["temperature"]) == expected


def test_word_count_counts_empty_tokens(spark):
    # "hello xenia" and "hello loky" stand for a two-line word file
    lines = spark.createDataFrame([("hello xenia",), ("hello loky",), ("",), (" a",)], "line STRING")
    got = {r["word"]: r["cnt"] for r in text.word_count(lines).collect()}
    assert got == {"hello": 2, "xenia": 1, "loky": 1, "": 2, "a": 1}
    non_empty = {r["word"] for r in text.word_count(lines, drop_empty=True).collect()}
    assert "" not in non_empty


def test_hash_function_forms_agree(spark):
    from sensorflow.functions.udfs import hash_code, register_hash_code, register_hash_code_sql
    words = ["sensor_1", "", "a\U0001F600", " SENSOR_5", None, "sensor_10"]
    df = spark.createDataFrame([(w,) for w in words], "s STRING")
    register_hash_code(spark)
    register_hash_code_sql(spark)
    df.createOrReplaceTempView("words")
    rows = spark.sql("SELECT s, hash_code(s, 10) AS a, hash_code_sql(s, 10) AS b FROM words").collect()
    assert all(r["a"] == r["b"] for r in rows)
    col = df.select(hash_code("s", 10).alias("h"), java_string_hash("s", 10).alias("j")).collect()
    assert all(r["h"] == r["j"] for r in col)


def test_wall_clock_sliding_windows_hold_every_row_three_times(sample):
    counts = windows.live_sliding_counts(sample, "15 minutes", "5 minutes")
    assert counts.agg(F.sum("cnt")).first()[0] == 3 * sample.count()


def test_console_label_is_first_column(sample):
    from sensorflow.sinks.console import labelled
    assert labelled(sample, "high").columns[0] == "label"
    assert labelled(sample, None).columns == sample.columns


@pytest.mark.parametrize("value,text", [
    (36.0, "36.0"), (35.8, "35.8"), (1e7, "10000000.0"), (12345678901.0, "12345678901.0"),
    (0.0001, "0.0001"), (-0.0005, "-0.0005"), (123456789.5, "123456789.5"), (1e-7, "0.0000001"),
])
def test_plain_double_text(spark, value, text):
    from sensorflow.functions.strings import plain_double_string
    df = spark.createDataFrame([(value,)], "v DOUBLE")
    assert df.select(plain_double_string("v")).first()[0] == text


def test_only_the_separator_splits(spark):
    """A line end after the last separator is part of a token."""
    from sensorflow.functions.strings import split_drop_trailing
    from sensorflow.functions.udfs import split_pieces_sql

    rows = spark.createDataFrame([("a \r",), ("a \n",), ("a  ",), ("a\nb",)], "s string")
    expected = [["a", "\r"], ["a", "\n"], ["a"], ["a\nb"]]
    assert [row[0] for row in rows.select(split_drop_trailing("s", " ")).collect()] == expected
    assert [row[0] for row in rows.selectExpr(split_pieces_sql("s", " ")).collect()] == expected
