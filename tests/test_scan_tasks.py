"""Larger scans get more tasks, not larger ones."""

from pyspark.sql import functions as F

from sensorflow.operators import rolling, scan, windows
from sensorflow.plans import replays
from sensorflow.streaming import spans


def test_larger_scans_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    df = spark.range(4000).selectExpr("id AS seq", "concat('s', id % 50) AS id", "1 AS v")
    rows = scan.add_buckets(df, "seq", rows_per_bucket=500)
    summed = scan.running(rows, keys=["id"], order=["seq"], aggs={"n": ("sum", F.col("v"))})
    previous = scan.previous_rows(rows, keys=["id"], order=["seq"], values=["v"], k=1)
    assert summed.rdd.getNumPartitions() >= 40 and previous.rdd.getNumPartitions() >= 40
    assert summed.where("n <> floor(seq / 50) + 1").count() == 0
    assert previous.where("NOT (_prev1.seq <=> IF(seq < 50, NULL, seq - 50))").count() == 0


def _dealt_first(df):
    """True when rows are dealt over tasks by number, and not sorted or grouped before."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("Final Plan")[-1].splitlines()
    for leaf in (i for i, line in enumerate(plan) if " Range " in line):
        above = next(i for i in range(leaf, -1, -1) if "Exchange " in plan[i])
        if "REPARTITION_BY_NUM" not in plan[above] or any("Sort" in line or "Aggregate" in line for line in plan[above + 1:leaf]):
            return False
    return True


def _readings(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_BUCKET", 500)
    return spark.range(4000).selectExpr("id AS seq", "concat('s', id % 50) AS id", "10 * id AS timestamp", "1.0D AS temperature")


def test_rows_are_not_sorted_before_they_are_dealt(spark, monkeypatch):
    summed = rolling.rolling_sum(_readings(spark, monkeypatch))
    assert _dealt_first(summed)
    assert summed.where("timestamp <> 10 * (seq % 50) OR temperature_sum <> floor(seq / 50) + 1").count() == 0


def test_sessions_group_times_in_tasks_that_grow_in_number(spark, monkeypatch):
    readings = _readings(spark, monkeypatch)
    assert _dealt_first(windows.silent_gaps(readings, 400))
    assert windows.silent_gaps(readings, 400).where("gap_s = 500").count() == 3950
    found = windows.sessions(readings.union(readings), 500)
    assert sorted(row["cnt"] for row in found.collect()) == [160] * 50


def test_more_sessions_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    found = windows.sessions(_readings(spark, monkeypatch), 400)  # each reading is a session of its own
    assert found.rdd.getNumPartitions() >= 40
    assert found.where("cnt = 1 AND min_temp = 1").count() == 4000


def test_more_rows_are_compared_in_more_tasks(spark, monkeypatch):
    readings = _readings(spark, monkeypatch)
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    found = replays.differences(readings, readings.where("seq <> 7"), 8000)
    assert found.rdd.getNumPartitions() >= 80
    assert [(row["seq"], row["_n"]) for row in found.collect()] == [(7, 1)]


def test_more_late_windows_get_more_tasks(spark, monkeypatch, scratch):
    readings = _readings(spark, monkeypatch)
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(spans, "ROWS_PER_SPAN", 500)
    late = spans.LateWindows(spark, scratch, seqs_per_span=500)
    late.handle(readings, 0)
    late.finish()
    assert late.result().rdd.getNumPartitions() >= 40
    assert late.result().where("cnt = 1 AND expired = 0").count() == 4000
