"""Approximate jobs stay inside their error bounds against brute-force answers; file
and JDBC sinks round-trip exactly and refuse what they cannot hold."""

import math
import os

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import rolling
from sensorflow.plans import feed, windows, words
from sensorflow.sinks.files import UpdatingResultError, write_csv
from sensorflow.sinks.upsert import execute_jdbc, latest_per_key, merge_latest, upsert_jdbc

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_error(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {(r["id"], r["hour_start"]): (r["p50"], r["p95"])
           for r in windows.approx_hourly_quantiles(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/readings.parquet").where("timestamp IS NOT NULL AND temperature IS NOT NULL")
    groups = (rows.groupBy("id", F.window(F.timestamp_seconds("timestamp"), "1 hour").start.alias("h"))
              .agg(F.sort_array(F.collect_list("temperature")).alias("v")).collect())
    assert len(groups) == len(got)
    for g in groups:
        values, n = g["v"], len(g["v"])
        for q, est in zip((0.5, 0.95), got[(g["id"], g["h"])]):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - rank) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_active_sensors_within_five_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r["hour_start"]: r["active"] for r in windows.approx_active_sensors(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/readings.parquet").where("timestamp IS NOT NULL")
    exact = {r["h"]: r["n"] for r in rows.groupBy(
        F.window(F.timestamp_seconds("timestamp"), "1 hour").start.alias("h")).agg(
        F.count_distinct("id").alias("n")).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert got[h] == n if n < 100 else abs(got[h] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_words_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r["word"]: r["est_count"] for r in words.approx_frequent_words(spark, folder).collect()}
    lines = spark.read.parquet(f"{folder}/text_lines.parquet").collect()
    counts = {}
    for r in lines:
        pieces = r["line"].split(" ")
        while pieces and pieces[-1] == "" and r["line"] != "":
            pieces.pop()
        for w in pieces:
            if w:
                counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0009 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.0001 * n


def test_csv_export_round_trip(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    back = feed.csv_table_export(spark, folder)
    want = (spark.read.parquet(f"{folder}/readings.parquet").where("id = 'sensor_1'")
            .select("id", F.col("temperature").alias("temp")))
    assert sorted(back.collect(), key=str) == sorted(want.collect(), key=str)


def test_csv_sink_refuses_changelog(spark, scratch):
    changes = spark.createDataFrame([(1, True, "a", 1)], "seq BIGINT, is_add BOOLEAN, id STRING, cnt BIGINT")
    with pytest.raises(UpdatingResultError):
        write_csv(changes, os.path.join(scratch, "csv"))


def test_csv_sink_keeps_spaces_and_nulls(spark, scratch):
    rows = spark.createDataFrame([(" a ", None), ("b", 1.5)], "id STRING, temp DOUBLE")
    path = os.path.join(scratch, "csv")
    write_csv(rows, path)
    back = spark.read.schema("id STRING, temp DOUBLE").csv(path)
    assert sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)


def test_jdbc_upsert_on_embedded_derby(spark, data_dir, scratch):
    url = f"jdbc:derby:{scratch}/db;create=true"
    execute_jdbc(spark, url, "CREATE TABLE temperatures (sensor VARCHAR(64) PRIMARY KEY, temp DOUBLE)")
    folder = os.path.join(data_dir, "odd")
    stored = spark.read.parquet(f"{folder}/temperatures.parquet")
    stored.write.mode("append").jdbc(url, "temperatures")
    # Derby compares VARCHAR keys with trailing spaces padded, so 'a' and 'a ' would be
    # one key there; such ids are left out of this round trip
    readings = (spark.read.parquet(f"{folder}/readings.parquet")
                .where("temperature IS NOT NULL AND id = rtrim(id)"))
    winners = latest_per_key(readings, "id", "temperature", ["seq"]).select(
        F.col("id").alias("sensor"), F.col("temperature").alias("temp"))
    upsert_jdbc(winners, url, "temperatures")
    upsert_jdbc(winners, url, "temperatures")  # a repeated load changes nothing
    back = spark.read.jdbc(url, "temperatures")
    want = merge_latest(stored, latest_per_key(readings, "id", "temperature", ["seq"]))
    assert sorted(back.collect(), key=str) == sorted(want.collect(), key=str)


def test_upsert_job_twice_is_stable(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    once = feed.latest_temperature_upsert(spark, folder)
    readings = spark.read.parquet(f"{folder}/readings.parquet").where("temperature IS NOT NULL")
    twice = merge_latest(once, latest_per_key(readings, "id", "temperature", ["seq"]))
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def test_running_count_has_no_gaps(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "odd", "readings.parquet"))
    n = [r["n"] for r in rolling.running_record_count(df).orderBy("seq").collect()]
    assert n == list(range(1, df.count() + 1))
