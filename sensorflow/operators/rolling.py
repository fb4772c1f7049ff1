"""Running aggregates per sensor in arrival order, counts, and changelogs.

Every operator here reads the arrival order from ``seq`` and runs as a two-level scan
(:mod:`sensorflow.operators.scan`), so a sensor sending a large share of all readings
is still split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.scan import add_buckets, running


def _with_temperature(df: DataFrame, value: str) -> DataFrame:
    return df.where(F.col(value).isNotNull())


def rolling_sum(df: DataFrame, key: str = "id", seq: str = "seq", ts: str = "timestamp",
                value: str = "temperature") -> DataFrame:
    """Running sum of ``value`` per key; ``ts`` stays that of the key's first row."""
    rows = add_buckets(_with_temperature(df, value), seq)
    out = running(rows, keys=[key], order=[seq], aggs={
        "_first": ("min", F.struct(F.col(seq), F.col(ts).alias("v"))),
        "_sum": ("sum", F.col(value).cast("double")),
    })
    return out.select(seq, key, F.col("_first.v").alias(ts),
                      F.col("_sum").alias(f"{value}_sum"))


def rolling_min(df: DataFrame, key: str = "id", seq: str = "seq", ts: str = "timestamp",
                value: str = "temperature") -> DataFrame:
    """Running minimum per key; ``ts`` stays that of the key's first row."""
    rows = add_buckets(_with_temperature(df, value), seq)
    out = running(rows, keys=[key], order=[seq], aggs={
        "_first": ("min", F.struct(F.col(seq), F.col(ts).alias("v"))),
        "_min": ("min", F.col(value)),
    })
    return out.select(seq, key, F.col("_first.v").alias(ts), F.col("_min").alias(f"{value}_min"))


def rolling_min_by(df: DataFrame, key: str = "id", seq: str = "seq", ts: str = "timestamp",
                   value: str = "temperature") -> DataFrame:
    """The whole row holding the running minimum per key; the earliest row wins ties."""
    rows = add_buckets(_with_temperature(df, value), seq)
    out = running(rows, keys=[key], order=[seq], aggs={
        "_best": ("min", F.struct(F.col(value).alias("v"), F.col(seq).alias("s"), F.col(ts).alias("t"))),
    })
    return out.select(seq, key, F.col("_best.s").alias("min_seq"), F.col("_best.t").alias(ts),
                      F.col("_best.v").alias(value))


def rolling_reduce(df: DataFrame, key: str = "id", seq: str = "seq", ts: str = "timestamp",
                   value: str = "temperature") -> DataFrame:
    """Running ``(latest event time, lowest value)`` per key."""
    rows = add_buckets(_with_temperature(df, value), seq)
    out = running(rows, keys=[key], order=[seq], aggs={
        "max_timestamp": ("max", F.col(ts)),
        "min_temperature": ("min", F.col(value)),
    })
    return out.select(seq, key, "max_timestamp", "min_temperature")


def count_per_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Number of rows per key; partial counts are combined before the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))


def count_changelog(df: DataFrame, key: str = "id", seq: str = "seq") -> DataFrame:
    """The per-key count as a retract changelog: a key's n-th row removes count n-1
    (when n > 1) and adds count n.  N rows over k keys give 2N - k changes."""
    rows = add_buckets(df.select(seq, key), seq)
    n = running(rows, keys=[key], order=[seq], aggs={"_n": ("count", F.lit(1))})
    changes = F.when(F.col("_n") == 1, F.array(F.struct(F.lit(True).alias("is_add"), F.col("_n").alias("cnt")))) \
        .otherwise(F.array(F.struct(F.lit(False).alias("is_add"), (F.col("_n") - 1).alias("cnt")),
                           F.struct(F.lit(True).alias("is_add"), F.col("_n").alias("cnt"))))
    return (n.select(seq, key, F.explode(changes).alias("_c"))
            .select(seq, "_c.is_add", key, "_c.cnt"))


def running_record_count(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Number every row across all keys in arrival order: 1, 2, 3, ...

    The count of earlier buckets is carried from a table with one row per bucket, so no
    task ever numbers more than one bucket.
    """
    rows = add_buckets(df.select(seq), seq)
    out = running(rows, keys=[], order=[seq], aggs={"n": ("count", F.lit(1))})
    return out.select(seq, "n")


def last_values(df: DataFrame, *, key: str, seq: str, value: str, k: int,
                salts: int = 64) -> DataFrame:
    """Per key, the ``k`` latest non-null values by ``seq`` as an array, oldest first.

    Two stages keep every group bounded: the top ``k`` of each ``(key, salt)``
    sub-group, then the top ``k`` of at most ``k * salts`` candidates per key.
    """
    rows = (df.where(F.col(value).isNotNull())
            .withColumn("_salt", F.pmod(F.xxhash64(F.col(seq)), F.lit(salts))))
    stage1 = (rows.withColumn("_rk", F.row_number().over(
        Window.partitionBy(key, "_salt").orderBy(F.col(seq).desc())))
        .where(F.col("_rk") <= k))
    stage2 = (stage1.withColumn("_rk", F.row_number().over(
        Window.partitionBy(key).orderBy(F.col(seq).desc())))
        .where(F.col("_rk") <= k))
    return stage2.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(seq).alias("s"), F.col(value).alias("v")))),
                    lambda x: x["v"]).alias("recent"))


def state_profile(df: DataFrame, key: str = "id", seq: str = "seq", ts: str = "timestamp",
                  value: str = "temperature", history: int = 5) -> DataFrame:
    """Per-key profile kept as keyed state: row count, last value, the last ``history``
    values (oldest first), latest event time and lowest value.

    The scalar parts are mergeable aggregates (partial aggregation bounds the work per
    task whatever the skew); the history is a two-stage top-k.
    """
    v = F.col(value)
    stats = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.max(F.when(v.isNotNull(), F.struct(F.col(seq).alias("s"), v.alias("v")))).alias("_last"),
        F.max(ts).alias("max_timestamp"),
        F.min(v).alias("min_temp"),
    )
    recent = last_values(df, key=key, seq=seq, value=value, k=history)
    return (stats.join(recent, on=key, how="left")
            .select(key, "cnt", F.col("_last.v").alias("last_temp"),
                    F.coalesce("recent", F.array().cast("array<double>")).alias("recent"),
                    "max_timestamp", "min_temp"))
