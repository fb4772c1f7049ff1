"""Text and CSV sources: lines of files in a folder, and headerless CSV files of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_READING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])


LINE_SEP = "\n"


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``: ``file_name, line``.
    Lines end at a line feed only, so a carriage return inside a line is kept."""
    return (spark.read.option("lineSep", LINE_SEP).text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def write_text_folder(lines: DataFrame, path: str, line: str = "line") -> None:
    """Write the ``line`` column as plain text files, one line each, into ``path``."""
    lines.select(line).write.mode("overwrite").option("lineSep", LINE_SEP).text(path)


# Every field is quoted, so ids keep spaces, commas, quotes and line breaks.
CSV_FORMAT = {"header": "false", "quote": '"', "escape": '"', "lineSep": "\n",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
READINGS_PER_FILE = 5_000_000  # one task reads a file whole, as its fields may hold line breaks


def write_csv_readings(df: DataFrame, path: str) -> None:
    """Write readings as headerless CSV files of id, timestamp and temperature."""
    (df.select(*CSV_READING_SCHEMA.names).write.options(**CSV_FORMAT)
     .option("quoteAll", "true").option("maxRecordsPerFile", READINGS_PER_FILE).csv(path))


def register_csv_readings(spark: SparkSession, path: str, name: str,
                          schema: T.StructType = CSV_READING_SCHEMA) -> DataFrame:
    """Register headerless CSV files of readings as table ``name`` with declared types.

    Empty numbers are null; an empty id is an empty string, since every reading has one.
    """
    rows = (spark.read.schema(schema).options(**CSV_FORMAT).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path).withColumn("id", F.coalesce("id", F.lit(""))))
    rows.createOrReplaceTempView(name)
    return rows
