"""Data quality over readings and the readings topic: re-delivered copies, arrival
delays, and a per-partition validation report of the topic.

All of these are grouped aggregates whose partial results combine before the shuffle,
so a group holding a large share of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.sources.feed import with_parsed

COPY_KEY = ["id", "timestamp", "temperature"]


def dedup_first_arrival(df: DataFrame, key: list[str] = COPY_KEY, seq: str = "seq") -> DataFrame:
    """Keep the first arrival (smallest ``seq``) of each group of copies; nulls in the
    key compare equal to nulls."""
    others = [c for c in df.columns if c not in key and c != seq]
    first = F.min(F.struct(F.col(seq), *[F.col(c) for c in others])).alias("_first")
    return (df.groupBy(*key).agg(first)
            .select(F.col(f"_first.{seq}").alias(seq), *key, *[F.col(f"_first.{c}").alias(c) for c in others])
            .select(*df.columns))


def duplicate_report(df: DataFrame, key: str = "id", fields: list[str] = COPY_KEY[1:]) -> DataFrame:
    """Per sensor: rows, distinct readings and re-delivered copies."""
    per_reading = df.groupBy(key, *fields).agg(F.count(F.lit(1)).alias("_n"))
    return (per_reading.groupBy(key)
            .agg(F.sum("_n").alias("cnt"), F.count(F.lit(1)).alias("distinct_cnt"))
            .withColumn("copies", F.col("cnt") - F.col("distinct_cnt")))


def arrival_delays(df: DataFrame) -> DataFrame:
    """Per sensor: delay between event time and arrival, in seconds with microseconds
    (negative when stamped ahead of arrival): count, min, max, mean, and rows ahead."""
    delay_us = F.unix_micros(F.col("arrival_ts")) - F.col("timestamp") * 1_000_000
    rows = df.where(F.col("timestamp").isNotNull()).select("id", delay_us.alias("_d"))
    return rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("cnt"),
        (F.min("_d") / 1e6).alias("min_delay_s"),
        (F.max("_d") / 1e6).alias("max_delay_s"),
        (F.avg("_d") / 1e6).alias("avg_delay_s"),
        F.count(F.when(F.col("_d") < 0, 1)).alias("ahead"))


def feed_report(feed: DataFrame) -> DataFrame:
    """Per topic partition: delivered rows, distinct messages, re-delivered copies,
    tombstones, invalid and valid messages (messages = tombstones + invalid + valid).

    Copies of a message are equal rows, so one pass of per-message aggregation decides
    the message's class and its delivery count together.
    """
    parsed = with_parsed(feed.select("topic_partition", "msg_offset", "value"))
    per_msg = parsed.groupBy("topic_partition", "msg_offset").agg(
        F.count(F.lit(1)).alias("_delivered"),
        F.max(F.col("value").isNull().cast("int")).alias("_tomb"),
        F.max(F.col("valid").cast("int")).alias("_valid"))
    return per_msg.groupBy("topic_partition").agg(
        F.sum("_delivered").alias("delivered"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("_delivered") - F.count(F.lit(1))).alias("copies"),
        F.count(F.when(F.col("_tomb") == 1, 1)).alias("tombstones"),
        F.count(F.when((F.col("_tomb") == 0) & (F.col("_valid") == 0), 1)).alias("invalid"),
        F.count(F.when(F.col("_valid") == 1, 1)).alias("valid"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with ``valid, id, timestamp, temperature`` parsed from its value."""
    return with_parsed(feed)


def valid_readings(feed: DataFrame) -> DataFrame:
    """Typed readings of the valid rows, copies included:
    ``(topic_partition, msg_offset, id, timestamp, temperature)``."""
    return (parse_feed(feed).where("valid")
            .select("topic_partition", "msg_offset", "id", "timestamp", "temperature"))


def ingest_outcome(feed: DataFrame) -> DataFrame:
    """One table from one read: valid rows typed, invalid rows kept raw for quarantine.
    ``status`` is ``valid`` or ``quarantine``."""
    parsed = parse_feed(feed)
    return parsed.select(
        F.when(F.col("valid"), "valid").otherwise("quarantine").alias("status"),
        "topic_partition", "msg_offset", "ingest_time", "id", "timestamp", "temperature",
        F.when(~F.col("valid"), F.col("value")).alias("raw_value"))


def write_ingest(feed: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the typed readings to ``path/status=valid`` and the quarantine to
    ``path/status=quarantine`` in one pass over the feed."""
    ingest_outcome(feed).write.mode(mode).partitionBy("status").parquet(path)
