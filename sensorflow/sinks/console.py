"""Console output for inspecting a result: a batch table printed with an optional label
column, or a stream printed per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def labelled(df: DataFrame, label: str | None) -> DataFrame:
    """Prefix every row with ``label`` (as the first column) when one is given."""
    return df.select(F.lit(label).alias("label"), "*") if label else df


def print_table(df: DataFrame, label: str | None = None, rows: int = 20) -> None:
    """Print up to ``rows`` rows of a batch result, and its schema."""
    out = labelled(df, label)
    out.printSchema()
    out.show(rows, truncate=False)


def print_stream(df: DataFrame, label: str | None = None, output_mode: str = "append",
                 checkpoint: str | None = None) -> StreamingQuery:
    """Print every micro-batch of a streaming result to the console."""
    writer = labelled(df, label).writeStream.format("console").option("truncate", "false") \
        .outputMode(output_mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
