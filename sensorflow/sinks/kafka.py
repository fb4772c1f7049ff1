"""Message bodies for the readings topics, and their transport.

A topic is a Kafka topic, which needs the Spark Kafka connector, or a shared folder of
messages, for jobs that run without a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.strings import jvm_double_string


def reading_text(id_col: str = "id", ts: str = "timestamp", temp: str = "temperature") -> Column:
    """``SensorReading(id,timestamp,temperature)`` with JVM number formatting."""
    return F.concat(F.lit("SensorReading("), F.col(id_col), F.lit(","), F.col(ts).cast("string"),
                    F.lit(","), jvm_double_string(temp), F.lit(")"))


def reading_messages(df: DataFrame, seq: str = "seq") -> DataFrame:
    """``(seq, value)`` for every reading with event time and temperature."""
    return (df.where(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
            .select(seq, reading_text().alias("value")))


def publish_to_folder(messages: DataFrame, folder: str) -> DataFrame:
    """Append messages, with all their columns, to the topic kept in ``folder`` and return
    what the topic holds."""
    messages.write.mode("append").parquet(folder)
    return messages.sparkSession.read.schema(messages.schema).parquet(folder)


def publish(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None):
    """Write the ``value`` column (and ``key`` if present) to a Kafka topic; a streaming
    frame starts a query, a batch frame is written once."""
    out = df.select(*[c for c in ("key", "value") if c in df.columns])
    if df.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
    return None
