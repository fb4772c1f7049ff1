"""User-defined functions, registered under names that SQL can call.

* ``hash_code(s, factor)``: scalar; an Arrow-batched function that hashes each
  distinct value of a batch once (ids repeat heavily).
* ``split_words(s, sep)``: table function giving ``(pos, word, length)`` rows; a SQL
  table function over ``posexplode``, usable with ``LATERAL``.
* ``max_temperature(t)``: aggregate; a grouped pandas function for SQL.  Its DataFrame
  form :func:`user_aggregate` reduces every partition before the shuffle, so a hot
  sensor never sends all its values to one Python worker.
* :class:`Aggregate`: an aggregate by create, add, merge and result steps, such as ``MEAN``;
  tasks send on its accumulators instead of the values.
* :func:`rich_map`: a per-task map with set-up and tear-down around the batches.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.strings import HASH_CODE_SQL, JVM_HASH_SQL, quote_regex


ROWS_PER_PARTIAL = 500_000
ROWS_PER_FOLD = 200_000


def jvm_hash(s: str, factor: int = 1) -> int:
    """The JVM string hash of ``s`` (31-fold over UTF-16 units, 32-bit) times ``factor``,
    as a signed 32-bit int."""
    h = 0
    for unit in np.frombuffer(s.encode("utf-16-be"), dtype=">u2").tolist():
        h = (31 * h + unit) & 0xFFFFFFFF
    h = (h * factor) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def _hash_codes(s: pd.Series, factor: pd.Series) -> pd.Series:
    # keys repeat heavily (sensor ids), so each distinct string of the Arrow batch is
    # hashed once and taken by its index; null strings have index -1, the last entry
    at, distinct = pd.factorize(s)
    hashes = np.array([*map(jvm_hash, distinct), 0], np.int64)
    product = hashes[at] * factor.fillna(0).to_numpy(np.int64)
    return pd.Series(product.astype(np.int32), dtype="Int32").mask((at < 0) | factor.isna().to_numpy())


hash_code_udf = F.pandas_udf(_hash_codes, T.IntegerType())
hash_code_udf.__doc__ = "hash_code(s, factor): the JVM string hash of s times factor, as an int."


def hash_code(c: Column | str, factor: int) -> Column:
    """Column form of ``hash_code``: Arrow-batched, hashing each distinct value once."""
    col = F.col(c) if isinstance(c, str) else c
    return hash_code_udf(col, F.lit(factor))


def register_hash_code(spark: SparkSession, name: str = "hash_code") -> str:
    """Register ``name(s STRING, factor INT) -> INT``: the JVM string hash times factor.

    The Arrow-batched function is registered; :func:`register_hash_code_sql` offers the
    same function as a pure SQL body, which stays in the JVM but folds each string
    with interpreted higher-order functions (several times slower on sensor ids).
    """
    spark.udf.register(name, hash_code_udf)
    return name


def register_hash_code_sql(spark: SparkSession, name: str = "hash_code_sql") -> str:
    """Register the SQL-bodied form of the hash as ``name(s STRING, factor INT)``."""
    helper = f"{name}_jvm_hash"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {helper}(s STRING) RETURNS BIGINT "
              f"RETURN {JVM_HASH_SQL}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT) RETURNS INT "
              f"RETURN {HASH_CODE_SQL.format(hash=helper)}")
    return name


def split_pieces_sql(s: str, sep: str) -> str:
    """SQL array expression: ``s`` split on literal ``sep``, trailing empties dropped."""
    pattern = quote_regex(sep).replace("\\", "\\\\").replace("'", "\\'")
    return (f"CASE WHEN {s} = '' THEN array('') "
            f"WHEN regexp_replace({s}, '(?:{pattern})+\\\\z', '') = '' THEN CAST(array() AS ARRAY<STRING>) "
            f"ELSE split(regexp_replace({s}, '(?:{pattern})+\\\\z', ''), '{pattern}', -1) END")


def register_split_words(spark: SparkSession, name: str = "split_words",
                         separator: str = " ") -> str:
    """Register table function ``name(s STRING) -> (pos INT, word STRING, length INT)``.

    The separator is fixed at registration (SQL table functions take it as part of
    their body); register one name per separator.
    """
    arr = split_pieces_sql("s", separator)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
        "RETURNS TABLE(pos INT, word STRING, length INT) RETURN "
        "SELECT pos, col AS word, "
        "CAST(octet_length(encode(col, 'UTF-16BE')) / 2 AS INT) AS length "
        f"FROM (SELECT posexplode({arr}))")
    return name


def max_of(values: pd.Series) -> float | None:
    """Largest non-null value; None when there is none."""
    v = values.max(skipna=True)
    return None if pd.isna(v) else float(v)


def register_max_temperature(spark: SparkSession, name: str = "max_temperature") -> str:
    """Register the user aggregate ``name(t DOUBLE) -> DOUBLE`` for grouped SQL."""
    spark.udf.register(name, F.pandas_udf(max_of, T.DoubleType()))
    return name


def user_aggregate(df: DataFrame, keys: Sequence[str], value: str, fn: Callable[[pd.Series], Any],
                   return_type: T.DataType, out: str) -> DataFrame:
    """Apply a user aggregate ``fn`` per group of ``keys``.

    ``fn`` must be mergeable with itself (applying it to partial results gives the
    result over all values, as max, min and sum do).  Each task first reduces every
    ``ROWS_PER_PARTIAL`` of its rows to one row per group, and only those are shuffled.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(value).alias("_partial"))

    def reduced(held: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(held).groupby(keys, dropna=False, sort=False)["_partial"].agg(fn).reset_index()

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= ROWS_PER_PARTIAL:
                yield reduced(held)
                held, size = [], 0
        if size:
            yield reduced(held)

    schema = T.StructType([*(rows.schema[key] for key in keys), T.StructField("_partial", return_type)])
    agg = F.pandas_udf(fn, return_type)
    return rows.mapInPandas(partials, schema).groupBy(*keys).agg(agg(F.col("_partial")).alias(out))


class Aggregate(NamedTuple):
    """A user-defined aggregate with an accumulator of its own.

    ``create`` gives an empty accumulator, ``add`` takes a series of non-null values into one,
    ``merge`` joins two, and ``result`` turns the last one into the answer.  NaN counts as null.
    """
    create: Callable[[], Any]
    add: Callable[[Any, pd.Series], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]

    def take(self, values: pd.Series) -> Any:
        """Fold a series of plain values, or of accumulators sent as bytes."""
        found = values.dropna() if values.hasnans else values
        if len(found) and isinstance(found.iloc[0], (bytes, bytearray)):
            return functools.reduce(self.merge, map(pickle.loads, found), self.create())
        return self.add(self.create(), found)


MEAN = Aggregate(create=lambda: (0.0, 0), add=lambda acc, values: (acc[0] + float(values.sum()), acc[1] + len(values)),
                 merge=lambda a, b: (a[0] + b[0], a[1] + b[1]), result=lambda acc: acc[0] / acc[1] if acc[1] else None)


def partials(df: DataFrame, keys: Sequence[str], value: str, aggregate: Aggregate) -> DataFrame:
    """``keys`` and ``value``, in which each task has folded its rows of a group to accumulators.

    Only these travel, so a group with most of the rows sends no more than any other.  A call of
    the aggregate costs far more than a row, so a task waits for ``ROWS_PER_FOLD`` rows, or fewer
    where it holds many accumulators, and folds those of a group in one call.
    """
    keys = list(keys)

    def fold(waiting: list[pd.DataFrame], held: dict[Any, Any]) -> None:
        rows = pd.concat(waiting)
        waiting.clear()
        for key, values in rows.groupby(keys, dropna=False, sort=False)[value]:
            acc = aggregate.take(values)
            held[key] = aggregate.merge(held[key], acc) if key in held else acc

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[Any, Any] = {}
        waiting, size = [], 0
        for batch in batches:
            full = size >= min(ROWS_PER_FOLD, ROWS_PER_PARTIAL - len(held))
            # nulls turn a batch's integers into floats; other batches keep all their digits
            if waiting and (full or not batch.dtypes.equals(waiting[0].dtypes)):
                fold(waiting, held)
                size = 0
            if len(held) >= ROWS_PER_PARTIAL:
                yield sent(held)
                held = {}
            waiting.append(batch)
            size += len(batch)
        if waiting:
            fold(waiting, held)
        if held:
            yield sent(held)

    def sent(held: dict[Any, Any]) -> pd.DataFrame:
        return pd.DataFrame([(*(None if pd.isna(part) else part for part in key), pickle.dumps(acc)) for key, acc in held.items()],
                            columns=[*keys, value])

    rows = df.select(*keys, value)
    return rows.mapInPandas(run, T.StructType([*(rows.schema[key] for key in keys), T.StructField(value, T.BinaryType())]))


def register_aggregate(spark: SparkSession, name: str, aggregate: Aggregate, return_type: T.DataType) -> str:
    """Register the aggregate for grouped SQL, over plain values or over ``partials``."""
    def finished(values: pd.Series) -> float:
        return aggregate.result(aggregate.take(values))
    spark.udf.register(name, F.pandas_udf(finished, return_type))
    return name


def rich_map(df: DataFrame, fn: Callable[[pa.RecordBatch, Any], pa.RecordBatch],
             schema: T.StructType | str, open_fn: Callable[[], Any] | None = None,
             close_fn: Callable[[Any], None] | None = None) -> DataFrame:
    """Map Arrow batches with per-task set-up and tear-down.

    ``open_fn`` runs once per task before the first batch and its result is handed to
    every ``fn`` call; ``close_fn`` runs after the last batch, also when a batch fails.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = open_fn() if open_fn else None
        try:
            for batch in batches:
                yield fn(batch, ctx)
        finally:
            if close_fn:
                close_fn(ctx)
    return df.mapInArrow(run, schema)


def call(name: str, *cols: Column) -> Column:
    """Call a registered function by name from the DataFrame API."""
    return F.call_function(name, *cols)
