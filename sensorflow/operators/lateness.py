"""Watermarks and late data over readings taken in arrival (``seq``) order.

One watermark serves all sensors: at each row it is the largest event time of any
earlier row minus a delay, null before the first row.  A row's lateness is judged
against its window: with ``last`` the window end minus 1 ms, a row is ``on_time`` when
the watermark is null or below ``last``, ``late`` while it is below ``last`` plus the
allowed lateness (the window is emitted again), and ``expired`` after that (side
output only).

The watermark is a global prefix maximum.  It is computed by the two-level scan: each
seq bucket is reduced to its largest event time, the prefix over those (one row per
bucket) is broadcast, and a window inside each bucket finishes the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import BUCKET, add_buckets, running

WINDOW_S = 10
DELAY_S = 2
LATENESS_S = 60


def prefix_max_before(df: DataFrame, value: Column, seq: str = "seq", out: str = "_max_before") -> DataFrame:
    """Add ``out``: the largest ``value`` over rows with smaller ``seq`` (all keys)."""
    rows = add_buckets(df, seq)
    return running(rows, keys=[], order=[seq], exclusive=True, aggs={out: ("max", value)})


def watermark_audit(df: DataFrame, delay_ms: int = 1000, seq: str = "seq") -> DataFrame:
    """Each reading with the periodic watermark it met: largest earlier event time (ms)
    minus ``delay_ms``; the row's own time does not count."""
    rows = df.where(F.col("timestamp").isNotNull())
    out = prefix_max_before(rows, F.col("timestamp"), seq)
    return out.select(seq, "id", "timestamp",
                      (F.col("_max_before") * 1000 - delay_ms).alias("wm_ms"))


def marker_watermark_audit(df: DataFrame, marker: str = "sensor_1", delay_ms: int = 1000,
                           seq: str = "seq") -> DataFrame:
    """Each reading with the punctuated watermark it met: only rows of ``marker``
    advance it, to their time minus ``delay_ms``."""
    rows = df.where(F.col("timestamp").isNotNull())
    out = prefix_max_before(rows, F.when(F.col("id") == marker, F.col("timestamp")), seq)
    return out.select(seq, "id", "timestamp",
                      (F.col("_max_before") * 1000 - delay_ms).alias("wm_ms"))


def window_bounds(ts_s: Column, window_s: int) -> tuple[Column, Column]:
    """Start and end (epoch ms) of the tumbling window holding ``ts_s`` (epoch s)."""
    start = (ts_s - F.pmod(ts_s, F.lit(window_s))) * 1000
    return start, start + window_s * 1000


def classify(df: DataFrame, window_s: int = WINDOW_S, delay_s: int = DELAY_S,
             lateness_s: int = LATENESS_S, seq: str = "seq") -> DataFrame:
    """Readings with ``wm_ms``, ``start_ms``, ``end_ms`` and ``lateness`` (``on_time``,
    ``late`` or ``expired``); rows without event time are left out."""
    rows = df.where(F.col("timestamp").isNotNull())
    out = prefix_max_before(rows, F.col("timestamp"), seq)
    wm = F.col("_max_before") * 1000 - delay_s * 1000
    start, end = window_bounds(F.col("timestamp"), window_s)
    last = F.col("end_ms") - 1
    return (out.withColumn("wm_ms", wm).withColumn("start_ms", start).withColumn("end_ms", end)
            .withColumn("lateness",
                        F.when(F.col("wm_ms").isNull() | (F.col("wm_ms") < last), F.lit("on_time"))
                        .when(F.col("wm_ms") < last + lateness_s * 1000, F.lit("late"))
                        .otherwise(F.lit("expired")))
            .drop("_max_before"))


def late_window_counts(classified: DataFrame) -> DataFrame:
    """Final count per (id, window) of its on-time and late rows; expired rows count
    nowhere."""
    return (classified.where(F.col("lateness") != "expired")
            .groupBy("id", "start_ms", "end_ms").agg(F.count(F.lit(1)).alias("cnt")))


def expired_rows(classified: DataFrame, seq: str = "seq") -> DataFrame:
    """The side output: rows that arrived after their window's allowed lateness."""
    return (classified.where(F.col("lateness") == "expired")
            .select(seq, "id", "timestamp", "temperature"))


def lateness_by_key(classified: DataFrame) -> DataFrame:
    """Per sensor, the number of on-time, late and expired rows."""
    cls = F.col("lateness")
    return classified.groupBy("id").agg(
        F.count(F.when(cls == "on_time", 1)).alias("on_time"),
        F.count(F.when(cls == "late", 1)).alias("late"),
        F.count(F.when(cls == "expired", 1)).alias("expired"))


def window_firings(classified: DataFrame, seq: str = "seq") -> DataFrame:
    """Every emission of the late-data window count.

    A window with on-time rows fires once with their count when the watermark passes;
    then each late row, in arrival order, re-emits it with the on-time rows plus the
    late rows so far.  The running count of late rows per window reuses the seq buckets
    of the watermark scan.
    """
    win = ["id", "start_ms", "end_ms"]
    on_time = (classified.where(F.col("lateness") == "on_time")
               .groupBy(*win).agg(F.count(F.lit(1)).alias("_on_time")))
    late = classified.where(F.col("lateness") == "late").select(*win, seq, BUCKET)
    late_n = running(late, keys=win, order=[seq], aggs={"_j": ("count", F.lit(1))})
    re_emits = (late_n.join(on_time, on=win, how="left")
                .select(*win,
                        (F.col("_j") + F.when(F.col("_on_time").isNotNull(), 1).otherwise(0))
                        .cast("int").alias("firing_no"),
                        (F.coalesce(F.col("_on_time"), F.lit(0)) + F.col("_j")).alias("cnt")))
    first = on_time.select(*win, F.lit(1).alias("firing_no"), F.col("_on_time").alias("cnt"))
    return first.unionByName(re_emits)


def ascending_window_counts(df: DataFrame, window_s: int = WINDOW_S, seq: str = "seq") -> DataFrame:
    """Tumbling counts when the input is declared to be in time order: a row whose
    window has already ended by an earlier row's time (watermark without delay) is
    dropped."""
    rows = df.where(F.col("timestamp").isNotNull())
    out = prefix_max_before(rows, F.col("timestamp"), seq)
    start, end = window_bounds(F.col("timestamp"), window_s)
    kept = out.where(F.col("_max_before").isNull() | (F.col("_max_before") * 1000 < end))
    return (kept.groupBy("id", start.alias("start_ms"), end.alias("end_ms"))
            .agg(F.count(F.lit(1)).alias("cnt")))
