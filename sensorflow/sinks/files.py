"""File sinks for insert-only results.

A CSV file table only takes appended rows: a streaming aggregate that updates earlier
rows, or a retract changelog, is refused rather than written as if it were final.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


# Spark's CSV writer trims values by default; ids such as " sensor_5" must survive.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class UpdatingResultError(ValueError):
    """Raised when an updating result is sent to an append-only sink."""


def _refuse_updating(df: DataFrame) -> None:
    """Refuse a changelog, and a batch result that groups rows: more input would change
    its earlier rows.  For streams, Spark's append mode decides."""
    grouped = not df.isStreaming and re.search(
        r"^[\s:+-]*Aggregate ", df._jdf.queryExecution().analyzed().toString(), re.MULTILINE)
    if grouped or "is_add" in df.columns:
        raise UpdatingResultError("new input updates earlier rows of this result; "
                                  "an append-only CSV sink cannot take it")


def write_csv(df: DataFrame, path: str, names: Sequence[str] | None = None, mode: str = "append") -> None:
    """Append a batch result as headerless CSV; ``names`` renames columns by position
    (the sink's schema binds by position, not by name)."""
    _refuse_updating(df)
    out = df.toDF(*names) if names else df
    (out.write.mode(mode).option("header", "false").options(**KEEP_SPACES).csv(path))


def stream_csv(df: DataFrame, path: str, checkpoint: str, names: Sequence[str] | None = None,
               trigger_available_now: bool = True) -> StreamingQuery:
    """Append a streaming result as CSV files.  Spark's append mode itself refuses
    aggregates without a watermark, i.e. results that would update earlier rows."""
    _refuse_updating(df)
    out = df.toDF(*names) if names else df
    writer = (out.writeStream.format("csv").option("header", "false").options(**KEEP_SPACES)
              .option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
