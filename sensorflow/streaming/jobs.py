"""Streaming jobs over replayable sources.

A stored table folder read with ``readStream`` stands in for a live source (each new
file is new input); a Kafka topic plugs in through :func:`sensorflow.sources.feed.read_topic`
with the same columns.  Progress and state live in a checkpoint folder under the
shared ``spark.checkpoint.dir``, so a stopped job resumes where it stopped, and every
sink writes per batch id so that replays do not duplicate output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators.text import tokens
from sensorflow.operators.windows import hourly_partials, with_event_time
from sensorflow.sinks.upsert import create_folder, upsert_folder
from sensorflow.sources.feed import with_parsed
from sensorflow.sources.tables import SCHEMAS
from sensorflow.streaming.sinks import (
    BATCH, batch_writer, latest_per_key, read_batches, run_to_end, start, write_batch,
)

BYTES_PER_BATCH = 16 << 30


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of stored table ``name`` found in ``folder``.

    The table is a file ``<name>.parquet``, a folder of that name with part files, or
    several files ``<name>-*.parquet``; new files are new input.  A micro-batch takes up to
    ``BYTES_PER_BATCH``, or as many files as ``max_files_per_trigger`` says.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return (spark.readStream.schema(SCHEMAS[name]).option(*limit)
            .parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet"))


def distinct_messages(feed: DataFrame) -> DataFrame:
    """Drop re-delivered copies of a ``(topic_partition, msg_offset)``, however late they or
    the first deliveries are.  The state store keeps the position of every message."""
    return feed.dropDuplicates(["topic_partition", "msg_offset"])


# --- word count -------------------------------------------------------------------

def word_counts_stream(lines: DataFrame, line: str = "line") -> DataFrame:
    """Running count per non-empty word; emit in update mode."""
    t = tokens(lines.select(line), line, " ", keep=[]).where(F.col("word") != "")
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def run_word_count(lines: DataFrame, out: str, checkpoint: str) -> None:
    run_to_end(start(word_counts_stream(lines), batch_writer(out), checkpoint, output_mode="update"))


# --- topic ingestion --------------------------------------------------------------

def ingest_handler(typed: str, quarantine: str):
    """Per micro-batch: typed rows of valid messages and the raw invalid ones."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed(batch)
        write_batch(parsed.where("valid").select(
            "topic_partition", "msg_offset", "ingest_time", "id", "timestamp", "temperature"),
            batch_id, typed)
        write_batch(parsed.where("NOT valid").select("topic_partition", "msg_offset", "ingest_time", "value"),
                    batch_id, quarantine)
    return handle


def run_ingest(feed: DataFrame, typed: str, quarantine: str, checkpoint: str) -> None:
    run_to_end(start(feed, ingest_handler(typed, quarantine), checkpoint))


def typed_table(spark: SparkSession, typed: str) -> DataFrame:
    """The loaded readings: one row per message.  Every delivery is written; copies of a
    message are equal, so one row per ``(topic_partition, msg_offset)`` is read."""
    return (read_batches(spark, typed).drop(BATCH)
            .dropDuplicates(["topic_partition", "msg_offset"]))


# --- per-sensor count over the topic ------------------------------------------------

def topic_counts_stream(feed: DataFrame) -> DataFrame:
    """Count of distinct valid messages per sensor id; emit in update mode."""
    parsed = with_parsed(distinct_messages(feed)).where("valid")
    return parsed.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"))


def run_topic_counts(feed: DataFrame, out: str, checkpoint: str) -> None:
    run_to_end(start(topic_counts_stream(feed), batch_writer(out), checkpoint, output_mode="update"))


# --- latest temperature per sensor --------------------------------------------------

MESSAGE_ORDER = "struct<ingest_time: timestamp, topic_partition: int, msg_offset: bigint>"


def create_latest(stored: DataFrame, path: str) -> None:
    """Keep the temperatures table in ``path``, with the message each row came from."""
    create_folder(stored.withColumn("message", F.lit(None).cast(MESSAGE_ORDER)), path)


def latest_handler(path: str):
    """Per micro-batch: merge the winning message per sensor (latest record time, then
    larger partition, then larger offset) into the stored table, unless a later message
    is already there."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        order = F.struct("ingest_time", "topic_partition", "msg_offset").cast(MESSAGE_ORDER).alias("message")
        valid = with_parsed(batch).where("valid").select("id", F.struct(order, "temperature").alias("_w"))
        winners = valid.groupBy("id").agg(F.max("_w").alias("_w")).select("id", "_w.*")
        upsert_folder(winners, path, batch_id + 1, order="message")
    return handle


def run_latest(feed: DataFrame, path: str, checkpoint: str) -> None:
    run_to_end(start(feed, latest_handler(path), checkpoint))


# --- record numbers -----------------------------------------------------------------

def run_record_log(readings: DataFrame, out: str, checkpoint: str) -> None:
    """Note the ``seq`` of every reading; a restarted stream goes on after the last batch."""
    run_to_end(start(readings.select("seq"), batch_writer(out), checkpoint))


# --- hourly summary -------------------------------------------------------------------

def run_hourly_partials(readings: DataFrame, out: str, checkpoint: str) -> None:
    """Per micro-batch, a partial summary for each sensor and hour that it touches.

    The partials of an hour add up whenever they come, so the watermark, which tells how
    far the stream has got, makes no reading too late.
    """
    timed = with_event_time(readings, "2 seconds")
    run_to_end(start(timed, lambda batch, number: write_batch(hourly_partials(batch), number, out), checkpoint))


# --- resumable per-sensor count -----------------------------------------------------

def sensor_stats_stream(readings: DataFrame) -> DataFrame:
    """Readings and latest arrival per sensor; emit in update mode."""
    return readings.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"),
                                      F.max("arrival_ts").alias("last_arrival"))


def run_sensor_stats(readings: DataFrame, out: str, checkpoint: str) -> None:
    run_to_end(start(sensor_stats_stream(readings), batch_writer(out), checkpoint, output_mode="update"))


def final_rows(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Latest row per key of an update-mode changelog folder, without the batch id."""
    return latest_per_key(read_batches(spark, out), keys)
