"""Idempotent micro-batch sinks.

Every micro-batch is written under its own ``_batch=<id>`` folder with overwrite, so a
batch replayed after a failure replaces its earlier attempt instead of adding to it.
An updating result (update output mode) is stored as a changelog of per-batch rows and
read back as the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "_batch"


def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to ``path/_batch=<id>``, replacing an earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, path)
    return write


def start(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its progress kept in ``checkpoint``."""
    writer = (df.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an available-now query has consumed all its input.

    A failed query raises its error.  With ``timeout_s``, a query that needs longer is
    stopped and raises ``TimeoutError``, so part of the input never passes for all of it.
    """
    try:
        ended = True if query.awaitTermination(timeout_s) is None else not query.isActive
    finally:
        if query.isActive:
            query.stop()
    if not ended:
        raise TimeoutError(f"the streaming query had input left after {timeout_s} s")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All micro-batch outputs under ``path`` with their ``_batch`` id."""
    return spark.read.parquet(path)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last written row per key of an update-mode changelog."""
    cols = [c for c in changes.columns if c not in keys and c != BATCH]
    last = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in cols])).alias("_last")
    return changes.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])
