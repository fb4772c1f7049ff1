"""Word counting over text lines: tokens split on a literal separator with trailing
empty tokens dropped, counted exactly as written (case, punctuation and Unicode form
all matter).  Counts combine per partition before the shuffle, so heavy-tailed word
frequencies do not concentrate work; the running trace splits hot words over buckets
of line ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.strings import split_drop_trailing, utf16_length
from sensorflow.operators.scan import add_buckets, running


def tokens(df: DataFrame, line: str = "line", separator: str = " ", keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    keep = keep if keep is not None else [c for c in df.columns if c != line]
    return df.select(*keep, F.posexplode(split_drop_trailing(F.col(line), separator)).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_count(df: DataFrame, line: str = "line", separator: str = " ", drop_empty: bool = False) -> DataFrame:
    """``(word, cnt)`` over all lines; the empty token counts unless ``drop_empty``."""
    t = tokens(df.select(line), line, separator, keep=[])
    if drop_empty:
        t = t.where(F.col("word") != "")
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_by(df: DataFrame, by: str = "file_name", line: str = "line", separator: str = " ") -> DataFrame:
    """``(by, word, cnt)`` of non-empty tokens."""
    t = tokens(df.select(by, line), line, separator, keep=[by]).where(F.col("word") != "")
    return t.groupBy(by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_trace(df: DataFrame, order: str = "line_id", line: str = "line", separator: str = " ") -> DataFrame:
    """For every non-empty token, the word's count so far in (line, position) order:
    ``(line_id, pos, word, cnt)``."""
    t = tokens(df.select(order, line), line, separator, keep=[order]).where(F.col("word") != "")
    rows = add_buckets(t, order)
    out = running(rows, keys=["word"], order=[order, "pos"], aggs={"cnt": ("count", F.lit(1))})
    return out.select(order, "pos", "word", "cnt")


def split_lateral(df: DataFrame, column: str, separator: str, keep: list[str]) -> DataFrame:
    """Inner lateral join of each row to the pieces of ``column``: ``keep`` columns plus
    ``pos, word, length`` (UTF-16 units).  Rows with no pieces give nothing."""
    return (df.select(*keep, F.posexplode(split_drop_trailing(F.col(column), separator)).alias("pos", "word"))
            .select(*keep, F.col("pos").cast("int").alias("pos"), "word", utf16_length("word").alias("length")))


def non_empty_tokens(df: DataFrame, line: str = "line", separator: str = " ") -> int:
    """Number of non-empty tokens over all lines: one scalar from a map-side sum."""
    pieces = split_drop_trailing(F.col(line), separator)
    total = df.select(F.sum(F.size(F.filter(pieces, lambda w: w != ""))).alias("n")).first()["n"]
    return int(total or 0)


def frequent_words(df: DataFrame, share: float = 0.001, line: str = "line", separator: str = " ") -> DataFrame:
    """Words holding at least ``share`` of all non-empty tokens, with their counts.

    The per-word counts are exact (combined per partition before the shuffle), which
    is within any error bound; only the token total, one number, reaches the driver.
    """
    n = non_empty_tokens(df, line, separator)
    counts = word_count(df, line, separator, drop_empty=True)
    return counts.where(F.col("cnt") >= F.lit(share * n)).select("word", F.col("cnt").alias("est_count"))
