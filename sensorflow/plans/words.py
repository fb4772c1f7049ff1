"""Word-count jobs over text lines: batch counts read from text files, counts per
file, the running count as an update trace, the streaming count, the table function
registered for SQL, and frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.udfs import register_split_words
from sensorflow.operators import text
from sensorflow.plans.common import table
from sensorflow.session import scratch_path
from sensorflow.sources.text import read_text_folder, write_text_folder
from sensorflow.streaming.jobs import stream_table, word_counts_stream
from sensorflow.streaming.sinks import batch_writer, latest_per_key, read_batches, run_to_end, start

# Tokens of a line split on single spaces with trailing empty tokens dropped, as used
# by every statement below.
_TOKENS = """
WITH p AS (
  SELECT line_id, file_name,
    CASE WHEN line = '' THEN ['']
         WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS pieces
  FROM text_lines),
t AS (SELECT line_id, file_name, unnest(pieces) AS word, generate_subscripts(pieces, 1) - 1 AS pos FROM p)
"""


def file_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count every token, the empty one included, over lines read from text files.

    The stored lines are first exported as plain text files into a fresh folder, which
    is then read back line by line, as a job over a folder of log files would.
    """
    lines = table(spark, folder, "text_lines")
    path = scratch_path(spark, "file_word_count")
    write_text_folder(lines, path)
    return text.word_count(read_text_folder(spark, path), drop_empty=False)


FILE_WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS cnt FROM t GROUP BY word"


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty token counts per file."""
    return text.word_count_by(table(spark, folder, "text_lines"), "file_name")


WORD_COUNT_BY_FILE_SQL = _TOKENS + """
SELECT file_name, word, count(*) AS cnt FROM t WHERE word <> '' GROUP BY file_name, word
"""


def word_count_trace(spark: SparkSession, folder: str) -> DataFrame:
    """For every non-empty token, the word's count so far in (line_id, pos) order."""
    return text.word_count_trace(table(spark, folder, "text_lines"), "line_id")


WORD_COUNT_TRACE_SQL = _TOKENS + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt
FROM t WHERE word <> ''
"""


def split_words_function(spark: SparkSession, folder: str) -> DataFrame:
    """Lines expanded to ``(line_id, pos, word, length)`` through the table function
    ``split_words`` registered for SQL."""
    name = register_split_words(spark, "split_words", " ")
    table(spark, folder, "text_lines").createOrReplaceTempView("text_lines")
    return spark.sql(f"SELECT t.line_id, s.pos, s.word, s.length FROM text_lines t, LATERAL {name}(t.line) s")


SPLIT_WORDS_FUNCTION_SQL = _TOKENS + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       CAST(length(word) + len(regexp_extract_all(word, '[\\x{10000}-\\x{10FFFF}]')) AS INTEGER) AS length
FROM t
"""


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words holding at least 0.1% of all non-empty tokens, with their counts."""
    return text.frequent_words(table(spark, folder, "text_lines"), 0.001)


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per non-empty word over a stream of lines.

    The lines table is replayed as a file stream; each micro-batch's updated counts
    are written under their batch id, and the final table is the latest count per word.
    """
    lines = stream_table(spark, folder, "text_lines")
    run = scratch_path(spark, "stream_word_count")
    run_to_end(start(word_counts_stream(lines), batch_writer(f"{run}/out"), f"{run}/checkpoint",
                     output_mode="update"))
    return latest_per_key(read_batches(spark, f"{run}/out"), ["word"]).select(
        "word", F.col("cnt").cast("bigint").alias("cnt"))


STREAM_WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS cnt FROM t WHERE word <> '' GROUP BY word"
