"""Approximate aggregates with bounded memory per group: quantiles from mergeable
sketches and distinct counts from HyperLogLog, exact where counts are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000     # rank error about 1 / accuracy of the group size
DISTINCT_RSD = 0.01            # relative standard deviation of the sketch
EXACT_BELOW = 200              # estimates below this are replaced by exact counts


def hourly_quantiles(df: DataFrame, probs: tuple[float, ...] = (0.5, 0.95),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per sensor and UTC hour, approximate quantiles of temperature (values of the
    group; rank error well inside 1%)."""
    t = F.timestamp_seconds(F.col("timestamp"))
    q = F.percentile_approx("temperature", list(probs), accuracy)
    rows = df.where(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
    out = rows.groupBy("id", F.window(t, "1 hour").alias("w")).agg(q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select("id", F.col("w.start").alias("hour_start"),
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def hourly_active(df: DataFrame, rsd: float = DISTINCT_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per UTC hour, the approximate number of distinct sensors.

    A HyperLogLog sketch per hour is merged across tasks; hours whose estimate is small
    are recounted exactly over only their rows (a semi-join with the small hours, which
    adaptive execution broadcasts when it is small), so small counts are exact and
    large ones stay within a few percent.
    """
    rows = df.where(F.col("timestamp").isNotNull()).select(
        F.window(F.timestamp_seconds("timestamp"), "1 hour").start.alias("hour_start"), "id")
    est = rows.groupBy("hour_start").agg(F.approx_count_distinct("id", rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select("hour_start")
    exact = (rows.join(small, on="hour_start", how="left_semi")
             .groupBy("hour_start").agg(F.count_distinct("id").alias("_exact")))
    return (est.join(exact, on="hour_start", how="left")
            .select("hour_start", F.coalesce("_exact", "_est").cast("bigint").alias("active")))
