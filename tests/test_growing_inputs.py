"""Topics and folders that grow between runs, and aggregates with an accumulator of their own."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.udfs import MEAN, Aggregate, partials, register_aggregate
from sensorflow.plans import replays
from sensorflow.plans.readings import mean_temperature_agg
from sensorflow.sinks.console import print_stream, print_table
from sensorflow.sinks.files import UpdatingResultError, stream_csv
from sensorflow.streaming.jobs import stream_table

FEED = "topic_partition int, msg_offset long, ingest_time timestamp, msg_key string, value string"


def publish(spark, topic, messages):
    rows = spark.createDataFrame([(part, offset, None, "k", text) for part, offset, text in messages], FEED)
    rows.withColumn("ingest_time", F.current_timestamp()).write.mode("append").parquet(topic)


def test_topic_starts_at_its_end_and_resumes(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    publish(spark, topic, [(0, 0, "old"), (0, 1, "old"), (1, 0, "old")])
    assert replays.receive_messages(spark, topic, out).count() == 0
    new = [(0, 2, " kept as sent\r"), (0, 3, None), (0, 4, ""), (1, 1, "b"), (2, 0, "new partition")]
    publish(spark, topic, [*new, new[0], new[3]])
    assert replays.receive_messages(spark, topic, out, messages_per_run=1).count() <= len(new)
    publish(spark, topic, [new[1], (1, 2, "last")])
    found = replays.receive_messages(spark, topic, out)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([*new, (1, 2, "last")], key=repr)
    assert replays.receive_messages(spark, topic, out).count() == len(new) + 1


def test_a_capped_run_stops_partway(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    publish(spark, topic, [(0, 0, "old")])
    from sensorflow.sources.topic import TopicReader
    reader = TopicReader(topic, 2)
    assert reader.initialOffset() == {"0": 1}
    publish(spark, topic, [(0, number, "new") for number in range(1, 6)])
    assert reader.latestOffset() == {"0": 3}
    assert [x.value for x in reader.partitions({"0": 1}, {"0": 3})] == [(0, 1, 3)]
    assert reader.latestOffset() == {"0": 5}


def test_appended_files_hold_each_row_once(spark, data_dir, scratch):
    readings = spark.read.parquet(f"{data_dir}/odd/readings.parquet")
    for half in (0, 1):
        readings.where(F.col("seq") % 2 == half).write.mode("append").parquet(f"{scratch}/readings.parquet")
        for _ in range(2):  # the second run has nothing new
            found = replays.append_temperatures(stream_table(spark, scratch, "readings", 1), f"{scratch}/out")
    expected = readings.where("id = 'sensor_1'").select("id", "temperature")
    replays.require_same(found, expected, "rows")
    with pytest.raises(ValueError):
        replays.require_same(found.limit(3), expected, "rows")


def test_updating_results_are_refused(spark, data_dir, scratch):
    stream = stream_table(spark, f"{data_dir}/sf0.001", "readings")
    with pytest.raises(Exception, match="(?i)append"):
        stream_csv(stream.groupBy("id").count(), f"{scratch}/out", f"{scratch}/checkpoint")
    with pytest.raises(UpdatingResultError):
        stream_csv(stream.withColumn("is_add", F.lit(True)), f"{scratch}/out", f"{scratch}/checkpoint")


def test_mean_from_accumulators(spark):
    rows = [("hot", float(number)) for number in range(1000)] + [("a", 20.0), ("a", 20.0), ("a", 50.0), ("b", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "id string, temperature double").repartition(7)
    small = partials(df, ["id"], "temperature", MEAN)
    assert small.where("id = 'hot'").count() <= 7
    name = register_aggregate(spark, "mean_of", MEAN, T.DoubleType())
    expected = {"hot": 499.5, "a": 30.0, "b": None, None: 1.0}
    for table in (df, small):  # plain values and accumulators give the same
        table.createOrReplaceTempView("values_")
        assert dict(map(tuple, spark.sql(f"SELECT id, {name}(temperature) FROM values_ GROUP BY id").collect())) == expected


def test_an_aggregate_of_ones_own(spark):
    span = Aggregate(create=lambda: None, add=lambda acc, x: (x.min(), x.max()) if len(x) else acc,
                     merge=lambda a, b: b if a is None else a if b is None else (min(a[0], b[0]), max(a[1], b[1])),
                     result=lambda acc: None if acc is None else float(acc[1] - acc[0]))
    df = spark.createDataFrame([("a", 3.0), ("a", 9.0), ("a", 5.0), ("b", None)], "id string, t double").repartition(3)
    name = register_aggregate(spark, "temperature_span", span, T.DoubleType())
    partials(df, ["id"], "t", span).createOrReplaceTempView("spans_")
    assert dict(map(tuple, spark.sql(f"SELECT id, {name}(t) FROM spans_ GROUP BY id").collect())) == {"a": 6.0, "b": None}


def test_a_task_folds_the_rows_of_many_batches_at_once(spark):
    folds = Aggregate(create=lambda: 0, add=lambda acc, x: acc + 1, merge=lambda a, b: a + b, result=float)
    df = spark.range(0, 45_000, 1, 1).selectExpr("nullif(id % 3, 2) AS id", "CAST(id AS double) AS t")
    name = register_aggregate(spark, "folds", folds, T.DoubleType())
    partials(df, ["id"], "t", folds).createOrReplaceTempView("folds_")
    assert dict(map(tuple, spark.sql(f"SELECT id, {name}(t) FROM folds_ GROUP BY id").collect())) == {0: 1.0, 1: 1.0, None: 1.0}


def test_large_integers_keep_their_digits_beside_batches_with_nulls(spark):
    top = Aggregate(create=lambda: 0, add=lambda acc, x: max([acc, *map(int, x)]), merge=max, result=lambda acc: acc)
    big = (1 << 60) + 1
    df = spark.range(0, 25_000, 1, 1).selectExpr("'a' AS id", f"CASE WHEN id < 9000 THEN {big} WHEN id < 15000 THEN 1 END AS n")
    name = register_aggregate(spark, "top_", top, T.LongType())
    partials(df, ["id"], "n", top).createOrReplaceTempView("tops_")
    assert spark.sql(f"SELECT {name}(n) FROM tops_ GROUP BY id").first()[0] == big


def test_means_are_worked_out_once(spark, data_dir):
    plan = mean_temperature_agg(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan  # the means that were checked are read again


def test_console_output(spark, data_dir, scratch, capfd):
    print_table(spark.createDataFrame([("sensor_1", 20.5)], "id string, temperature double"), "readings")
    query = print_stream(stream_table(spark, f"{data_dir}/sf0.001", "readings").select("id").where("id = 'sensor_1'"), "live")
    query.processAllAvailable()
    progress = query.lastProgress  # Spark's own process prints the batches
    query.stop()
    assert progress["numInputRows"] > 0 and "Console" in progress["sink"]["description"]
    assert "|readings|sensor_1|20.5" in capfd.readouterr().out
