"""The readings topic: message validation and parsing, and the Kafka transport.

A message value is ``id,timestamp,temperature`` text.  It is valid when its comma split
(trailing empty fields dropped) has at least three fields, field 2 is a signed decimal
integer within the 64-bit range, and field 3, with leading and trailing control
characters and spaces (up to U+0020) removed, is a plain decimal number.  Field 1 is
kept exactly as sent, even if empty; later fields are ignored.  Null values
(tombstones) are invalid.  Everything here is a native column expression, so parsing
runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INT_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def parse_value(value: Column | str) -> Column:
    """Struct ``(valid, id, timestamp, temperature)`` parsed from a message value."""
    v = F.col(value) if isinstance(value, str) else value
    parts = F.split(v, ",", -1)
    f1, f2 = F.get(parts, 0), F.get(parts, 1)
    f3 = F.regexp_replace(F.get(parts, 2), EDGE_BLANKS, "")
    ts = F.when(f2.rlike(INT_PATTERN), f2.try_cast("bigint"))
    temp_ok = f3.rlike(DECIMAL_PATTERN)
    valid = v.isNotNull() & (F.size(parts) >= 3) & ts.isNotNull() & F.coalesce(temp_ok, F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, f1).alias("id"),
        F.when(valid, ts).alias("timestamp"),
        F.when(valid, f3.try_cast("double")).alias("temperature"),
    )


def with_parsed(feed: DataFrame, value: str = "value") -> DataFrame:
    """Add ``valid, id, timestamp, temperature`` parsed from ``value``."""
    return (feed.withColumn("_parsed", parse_value(value))
            .select("*", "_parsed.*").drop("_parsed"))


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per ``(topic_partition, msg_offset)``: re-delivered copies are equal rows,
    so any one of them stands for the message."""
    return feed.dropDuplicates(["topic_partition", "msg_offset"])


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Stream a Kafka topic shaped like the stored feed table.

    The committed offsets in the query's checkpoint take precedence; ``starting_offsets``
    only applies when a query starts with no stored offsets.  Needs the Spark Kafka
    connector on the class path.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, val in options.items():
        reader = reader.option(key, val)
    raw = reader.load()
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("ingest_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )
