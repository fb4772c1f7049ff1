"""Reading the text tables, and storing intermediate tables where every executor sees them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorflow.session import scratch_path
from sensorflow.sources.tables import table_path


ROWS_PER_BATCH = 500
SHORT_ROWS_PER_BATCH = 50_000
BYTES_PER_BATCH = 8 << 20


def read(spark: SparkSession, folder: str, name: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Table ``name`` of ``folder``.

    Its texts can be long, so the session is set to hand few rows, and few bytes, at a time to
    Python.  Jobs that also hand over many short rows ask for more of them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: what follows never recomputes ``df``, also after an executor
    is lost.  The files stay for as long as the checkpoint folder does, because the
    returned DataFrame reads them lazily.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Bytes of a tokenizer file from ``folder``, by default the one in TOKENIZER_DIR.

    The bytes travel to the executors with the job, so only the driver needs the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
