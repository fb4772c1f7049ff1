"""Streaming jobs replay table files in several micro-batches, stop, resume from their
checkpoint when more files arrive, and end with the batch result."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from sensorflow.operators import rolling, text
from sensorflow.sources.feed import with_parsed
from sensorflow.streaming import jobs
from sensorflow.streaming.sinks import latest_per_key, read_batches, run_to_end


def split_table(data_dir, scale, name, target, parts):
    """Copy table ``name`` into ``parts`` files ``<name>-<i>.parquet`` under ``target``,
    cut by row position, and return their paths (not yet in the stream folder)."""
    src = os.path.join(data_dir, scale, f"{name}.parquet")
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{src}')").fetchone()[0]
    os.makedirs(target, exist_ok=True)
    paths = []
    step = -(-n // parts)
    for i in range(parts):
        path = os.path.join(target, f"{name}-{i:04d}.parquet")
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') LIMIT {step} OFFSET {i * step}) "
                    f"TO '{path}' (FORMAT parquet)")
        paths.append(path)
    return paths


def arrive(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.rename(p, os.path.join(folder, os.path.basename(p)))


@pytest.fixture()
def staged(data_dir, scratch):
    def make(name, parts=4, scale="sf0.001"):
        return split_table(data_dir, scale, name, os.path.join(scratch, "staging"), parts)
    return make


def test_resumable_count_survives_restart(spark, data_dir, scratch, staged):
    paths = staged("readings")
    source, out, ckpt = (os.path.join(scratch, d) for d in ("source", "out", "ckpt"))
    arrive(paths[:2], source)
    jobs.run_sensor_stats(jobs.stream_table(spark, source, "readings", 1), out, ckpt)
    arrive(paths[2:], source)
    jobs.run_sensor_stats(jobs.stream_table(spark, source, "readings", 1), out, ckpt)
    got = latest_per_key(read_batches(spark, out), ["id"])
    assert read_batches(spark, out).select("_batch").distinct().count() == 4
    batch = spark.read.parquet(os.path.join(data_dir, "sf0.001", "readings.parquet"))
    want = batch.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"), F.max("arrival_ts").alias("last_arrival"))
    assert sorted(got.select("id", "cnt", "last_arrival").collect()) == sorted(want.collect())


def test_ingest_loads_each_message_once_across_restarts(spark, data_dir, scratch, staged):
    paths = staged("sensor_feed", parts=3)
    source, typed, quarantine, ckpt = (os.path.join(scratch, d) for d in
                                       ("source", "typed", "quarantine", "ckpt"))
    arrive(paths[:1], source)
    jobs.run_ingest(jobs.stream_table(spark, source, "sensor_feed", 1), typed, quarantine, ckpt)
    arrive(paths[1:], source)
    jobs.run_ingest(jobs.stream_table(spark, source, "sensor_feed", 1), typed, quarantine, ckpt)
    got = jobs.typed_table(spark, typed)
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "sensor_feed.parquet"))
    distinct = with_parsed(feed).dropDuplicates(["topic_partition", "msg_offset"])
    want = distinct.where("valid").select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    quarantined = read_batches(spark, quarantine).dropDuplicates(["topic_partition", "msg_offset"])
    assert got.count() + quarantined.count() == distinct.count()


def test_stream_word_count_equals_batch(spark, data_dir, scratch, staged):
    paths = staged("text_lines", parts=3)
    source, out, ckpt = (os.path.join(scratch, d) for d in ("source", "out", "ckpt"))
    arrive(paths, source)
    lines = jobs.stream_table(spark, source, "text_lines")
    from sensorflow.streaming.sinks import batch_writer, run_to_end, start
    run_to_end(start(jobs.word_counts_stream(lines), batch_writer(out), ckpt, output_mode="update"))
    got = latest_per_key(read_batches(spark, out), ["word"])
    batch = spark.read.parquet(os.path.join(data_dir, "sf0.001", "text_lines.parquet"))
    want = text.word_count(batch, drop_empty=True)
    assert sorted(got.select("word", "cnt").collect()) == sorted(want.collect())


def test_replayed_batch_replaces_its_output(spark, scratch):
    from sensorflow.streaming.sinks import write_batch
    out = os.path.join(scratch, "out")
    first = spark.createDataFrame([("a", 1)], "id STRING, cnt BIGINT")
    write_batch(first, 0, out)
    write_batch(first, 0, out)
    assert read_batches(spark, out).count() == 1


def test_changelog_applied_in_order_gives_counts(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "odd", "readings.parquet"))
    changes = rolling.count_changelog(df)
    signed = changes.select("id", F.when(F.col("is_add"), F.col("cnt")).otherwise(-F.col("cnt")).alias("d"))
    net = {r["id"]: r["n"] for r in signed.groupBy("id").agg(F.sum("d").alias("n")).collect()}
    counts = {r["id"]: r["cnt"] for r in rolling.count_per_key(df).collect()}
    assert net == counts
    assert changes.count() == 2 * df.count() - len(counts)


def test_wallclock_gate_passes_only_gated_sensors(spark, data_dir):
    from sensorflow.plans import alerts
    folder = os.path.join(data_dir, "sf0.001")
    passed = alerts.wallclock_control_gate(spark, folder)
    controls = spark.read.parquet(f"{folder}/gate_controls.parquet").where("duration_ms > 0")
    gated = {r["id"] for r in controls.select("id").distinct().collect()}
    ids = {r["id"] for r in passed.select("id").distinct().collect()}
    assert ids and ids <= gated
    assert passed.count() == passed.dropDuplicates(["seq"]).count()


def test_wallclock_rising_alert_fires_after_interval(spark, data_dir):
    from sensorflow.plans import alerts
    got = alerts.wallclock_rising_alert(spark, os.path.join(data_dir, "sf0.001"), interval_ms=2000)
    rows = got.collect()
    assert rows
    assert all((r["fired_at"] - r["armed_at"]).total_seconds() == 2 for r in rows)


def test_wallclock_jobs_end_on_empty_tables(spark, data_dir, scratch):
    from sensorflow.plans import alerts
    from sensorflow.sources.tables import load_table
    for name in ("readings", "gate_controls"):
        load_table(spark, os.path.join(data_dir, "sf0.001"), name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert alerts.wallclock_rising_alert(spark, scratch, interval_ms=100).count() == 0
    assert alerts.wallclock_control_gate(spark, scratch).count() == 0


def test_changelog_stream_matches_batch(spark, data_dir, scratch, staged):
    from sensorflow.streaming.sinks import batch_writer, run_to_end, start
    from sensorflow.streaming.timers import count_changelog_stream
    paths = staged("readings", parts=3)
    source, out, ckpt = (os.path.join(scratch, d) for d in ("source", "out", "ckpt"))
    for i, p in enumerate(paths):
        os.utime(p, (1_000_000 + i, 1_000_000 + i))
    arrive(paths, source)
    run_to_end(start(count_changelog_stream(jobs.stream_table(spark, source, "readings")),
                     batch_writer(out), ckpt))
    got = sorted(tuple(r) for r in read_batches(spark, out).select("seq", "is_add", "id", "cnt").collect())
    batch = spark.read.parquet(os.path.join(data_dir, "sf0.001", "readings.parquet"))
    want = sorted(tuple(r) for r in rolling.count_changelog(batch).collect())
    assert got == want


def test_streams_read_tables_that_are_folders_in_any_order(spark, data_dir, scratch):
    """Part files that hold one topic partition each lose no first delivery."""
    from sensorflow.sources.tables import load_table

    feed = load_table(spark, f"{data_dir}/sf0.01", "sensor_feed")
    feed.repartition("topic_partition").write.parquet(f"{scratch}/sensor_feed.parquet")
    jobs.run_ingest(jobs.stream_table(spark, scratch, "sensor_feed", 1), f"{scratch}/typed", f"{scratch}/bad", f"{scratch}/a")
    jobs.run_topic_counts(jobs.stream_table(spark, scratch, "sensor_feed", 1), f"{scratch}/counts", f"{scratch}/b")
    expected = with_parsed(feed).where("valid").select("topic_partition", "msg_offset").distinct().count()
    assert jobs.typed_table(spark, f"{scratch}/typed").count() == expected
    assert sum(row.cnt for row in jobs.final_rows(spark, f"{scratch}/counts", ["id"]).collect()) == expected


def test_a_wait_that_ends_early_raises(spark):
    endless = spark.readStream.format("rate").load()
    query = endless.writeStream.foreachBatch(lambda batch, number: None).start()
    with pytest.raises(TimeoutError):
        run_to_end(query, 2)
