"""Prefix scans in arrival order that stay parallel at any data size.

Many jobs need "everything earlier than this row": a running sum per sensor, the
largest event time seen so far by the whole stream, the previous reading of a sensor.
A window without ``partitionBy`` runs in one task, and a window partitioned by sensor
puts a hot sensor (or a hot word) into one task.  Both stop scaling long before the
data does.  This module computes the same results in two levels:

1. ``add_buckets`` cuts the order column at approximate quantiles into buckets of
   bounded size.  The cut points are computed once, so the bucket of a row is a pure
   function of its order value and survives task retries unchanged.
2. Every ``(key, bucket)`` is reduced to one partial row; a per-key prefix over those
   partials (at most ``max_buckets`` rows per key) gives each bucket its carry-in.
3. A window inside each ``(key, bucket)`` finishes the scan, and the carry-in is folded
   in.  No task ever holds more than one bucket's share of a key.

Only associative aggregates (sum, count, max, min, and max/min over structs for
"latest"/"earliest" row) can be split this way, which covers every scan the jobs use.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"

# Target rows per bucket and the most buckets one scan will use.  The bucket table
# that is prefix-scanned and joined back has at most max_buckets rows per key.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 65_536

_COMBINE = {"sum": "sum", "count": "sum", "max": "max", "min": "min"}


def _agg(kind: str, value: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind](value)


# Rows that one task of a scan sorts, about; larger inputs get more tasks, not larger ones.
ROWS_PER_TASK = 250_000

ROWS_PER_BUCKET_CONF = "sensorflow.scan.rowsPerBucket"


def add_buckets(df: DataFrame, order_key: Column | str, *, rows_per_bucket: int | None = None,
                max_buckets: int = MAX_BUCKETS, bucket: str = BUCKET) -> DataFrame:
    """Add ``bucket``: an integer that never decreases as ``order_key`` grows, with about
    ``rows_per_bucket`` rows per value (default: the session setting
    ``sensorflow.scan.rowsPerBucket``, else 2 million).

    Runs two small jobs (a count and an approximate-quantile pass over the one order
    column); the cut points return to the driver and are bounded by ``max_buckets``.
    """
    if rows_per_bucket is None:
        rows_per_bucket = int(df.sparkSession.conf.get(ROWS_PER_BUCKET_CONF, str(ROWS_PER_BUCKET)))
    key = F.col(order_key) if isinstance(order_key, str) else order_key
    keyed = df.withColumn("_order_key", key.cast("double"))
    n = keyed.count()
    nb = max(1, min(max_buckets, math.ceil(n / max(1, rows_per_bucket))))
    if nb <= 1:
        return _single_bucket(keyed.drop("_order_key"), bucket)
    probs = [i / nb for i in range(1, nb)]
    cuts = sorted(set(c for c in keyed.approxQuantile("_order_key", probs, 1.0 / (4 * nb))
                      if c is not None and math.isfinite(c)))
    if not cuts:
        return _single_bucket(keyed.drop("_order_key"), bucket)
    splits = [float("-inf")] + cuts + [float("inf")]
    out = Bucketizer(splits=splits, inputCol="_order_key", outputCol=bucket,
                     handleInvalid="keep").transform(keyed)
    return out.withColumn(bucket, F.col(bucket).cast("int").alias(
        bucket, metadata={BUCKETS_META: len(splits) - 1, ROWS_META: n})).drop("_order_key")


BUCKETS_META = "scan_buckets"
ROWS_META = "scan_rows"
DEALT_META = "scan_dealt_by"


def _single_bucket(df: DataFrame, bucket: str) -> DataFrame:
    return df.withColumn(bucket, F.lit(0).alias(bucket, metadata={BUCKETS_META: 1}))


def is_single_bucket(df: DataFrame, bucket: str = BUCKET) -> bool:
    """True when every row is in bucket 0 (the input was small enough for one scan)."""
    return df.schema[bucket].metadata.get(BUCKETS_META) == 1


def tasks_for(df: DataFrame, rows: int | None = None) -> int:
    """How many tasks should sort or group ``rows`` rows (default: those :func:`add_buckets` counted)."""
    rows = df.schema[BUCKET].metadata.get(ROWS_META, 0) if rows is None else rows
    return max(math.ceil(rows / ROWS_PER_TASK), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame, *keys: str, bucket: str = BUCKET) -> DataFrame:
    """Deal rows with a ``bucket`` over tasks by ``keys``.  The number of tasks grows with the
    rows, so that what a task sorts does not.  Rows already dealt by ``keys`` stay where they are."""
    known = df.schema[bucket].metadata
    if is_single_bucket(df, bucket) or known.get(DEALT_META) == list(keys):
        return df
    dealt = df.repartition(tasks_for(df, known.get(ROWS_META, 0)), *keys)
    return dealt.withMetadata(bucket, {**known, DEALT_META: list(keys)})


def lexicographic_key(major: str, minor: str, minor_max: int) -> Column:
    """A double that never decreases in ``(major, minor)`` order, for bucketing rows
    sorted by two columns: ``major + minor / (minor_max + 1)``."""
    return F.col(major).cast("double") + F.col(minor).cast("double") / float(minor_max + 1)


def running(df: DataFrame, *, keys: Sequence[str], order: Sequence[str | Column],
            aggs: Mapping[str, tuple[str, Column]], exclusive: bool = False,
            bucket: str = BUCKET, carry_broadcast: bool | None = None,
            sum_cast: str | None = None) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` (the frame is every earlier row of
    the key, plus the row itself unless ``exclusive``).

    ``aggs`` maps an output column to ``(kind, value)`` with kind in sum, count, max,
    min.  ``df`` must carry ``bucket`` from :func:`add_buckets`, computed on the leading
    order column so that buckets follow the order.  ``sum_cast`` widens both halves of
    a sum before they are added (decimal sums keep their scale that way).
    """
    keys = list(keys)
    part = keys + [bucket]
    if is_single_bucket(df, bucket):
        # no earlier buckets: the scan is one window per key
        local = Window.partitionBy(*part).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, -1 if exclusive else 0)
        out = df
        for name, (kind, value) in aggs.items():
            loc = _agg(kind, value).over(local)
            if kind == "count":
                loc = F.coalesce(loc, F.lit(0))
            elif kind == "sum" and sum_cast:
                loc = loc.cast(sum_cast)
            out = out.withColumn(name, loc)
        return out
    dealt = spread(df, *part, bucket=bucket)
    # Spark sorts rows to find the least or largest struct, so that is left to the smaller tasks
    structs = any(isinstance(field.dataType, StructType) for field in df.select(*[value for _, value in aggs.values()]).schema)
    partials = (dealt if structs else df).groupBy(*part).agg(
        *[_agg(kind, value).alias(f"_p_{name}") for name, (kind, value) in aggs.items()])
    prior = Window.orderBy(bucket) if not keys else Window.partitionBy(*keys).orderBy(bucket)
    prior = prior.rowsBetween(Window.unboundedPreceding, -1)
    carry = partials.select(
        *part,
        *[_agg(_COMBINE[kind], F.col(f"_p_{name}")).over(prior).alias(f"_c_{name}")
          for name, (kind, _) in aggs.items()])
    if carry_broadcast is None:
        carry_broadcast = not keys  # one row per bucket: bounded by max_buckets
    local = Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else 0)
    # the window comes before the join, which can use its order: rows are sorted once
    scanned = dealt.select("*", *[_agg(kind, value).over(local).alias(f"_l_{name}") for name, (kind, value) in aggs.items()])
    out = scanned.join(F.broadcast(carry) if carry_broadcast else carry, on=part, how="left")
    for name, (kind, _) in aggs.items():
        loc, car = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "count":
            combined = F.coalesce(car, F.lit(0)) + loc
        elif kind == "sum":
            if sum_cast:
                car, loc = car.cast(sum_cast), loc.cast(sum_cast)
            combined = F.when(car.isNull(), loc).when(loc.isNull(), car).otherwise(car + loc)
        elif kind == "max":
            combined = F.greatest(car, loc)
        else:
            combined = F.least(car, loc)
        out = out.withColumn(name, combined)
    return out.drop(*[f"_{half}_{name}" for name in aggs for half in "lc"])


def previous_rows(df: DataFrame, *, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str], k: int, prefix: str = "_prev",
                  bucket: str = BUCKET) -> DataFrame:
    """Add ``{prefix}1`` .. ``{prefix}k``: structs of ``order + values`` of the 1st..k-th
    row before each row of its key (null where there is none).

    Inside a bucket this is ``lag``; across buckets the last ``k`` rows of earlier
    buckets come from a small table holding at most ``k`` rows per (key, bucket).
    """
    keys = list(keys)
    part = keys + [bucket]
    row = F.struct(*[F.col(c) for c in list(order) + list(values)])
    asc = Window.partitionBy(*part).orderBy(*order)
    if is_single_bucket(df, bucket):
        out = df
        for i in range(1, k + 1):
            out = out.withColumn(f"{prefix}{i}", F.lag(row, i).over(asc))
        return out
    df = spread(df, *part, bucket=bucket)
    desc = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    tail = (df.select(*part, row.alias("_row"), F.row_number().over(desc).alias("_rk"))
            .where(F.col("_rk") <= k))
    per_key = (Window.orderBy(bucket, "_row") if not keys
               else Window.partitionBy(*keys).orderBy(bucket, "_row"))
    carry = (tail.select(*part, "_rk", *[F.lag("_row", i).over(per_key).alias(f"_c{i}")
                                         for i in range(1, k + 1)],
                         F.max("_rk").over(Window.partitionBy(*part)).alias("_first_rk"))
             .where(F.col("_rk") == F.col("_first_rk"))
             .drop("_rk", "_first_rk"))
    joined = df.join(F.broadcast(carry) if not keys else carry, on=part, how="left")
    rn = F.row_number().over(asc)
    out = joined.withColumn("_rn", rn)
    for i in range(1, k + 1):
        # the i-th previous row is in this bucket when the row has at least i before it,
        # otherwise it is the (i - rn + 1)-th carried row
        expr = F.when(F.col("_rn") > i, F.lag(row, i).over(asc))
        for r in range(1, i + 1):
            expr = expr.when(F.col("_rn") == r, F.col(f"_c{i - r + 1}"))
        out = out.withColumn(f"{prefix}{i}", expr)
    return out.drop("_rn", *[f"_c{i}" for i in range(1, k + 1)])
