"""Event-time and arrival-time windows: tumbling, offset, sliding and session windows,
plus the row-count window over a sensor's preceding readings.

Tumbling and sliding windows group by ``F.window`` on an event-time column, the same
expression that a streaming query uses with a watermark.  Sessions and row frames
depend on each sensor's order of rows and run as two-level scans, so a hot sensor's
rows are split over tasks instead of sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.scan import BUCKET, add_buckets, lexicographic_key, previous_rows, running, spread


def event_time(df: DataFrame, seconds: str = "timestamp", out: str = "ts") -> DataFrame:
    """Add ``out``: the instant ``seconds`` after the epoch (null stays null)."""
    return df.withColumn(out, F.timestamp_seconds(F.col(seconds)))


def with_event_time(df: DataFrame, delay: str = "2 seconds", seconds: str = "timestamp",
                    out: str = "ts") -> DataFrame:
    """Event-time column declared as the table's event time, with a bounded-disorder
    watermark ``delay`` behind the largest time seen (used by downstream streaming
    windows; a no-op on batch frames)."""
    return event_time(df, seconds, out).withWatermark(out, delay)


def live_sliding_counts(df: DataFrame, size: str = "15 minutes", slide: str = "5 minutes",
                        key: str = "id") -> DataFrame:
    """Sliding windows on the wall clock of a stream: each row is stamped with the
    micro-batch's processing time and counted per key and window."""
    return bounded_counts(processing_time(df, "_pt"), size, slide, time_col=F.col("_pt"))


def processing_time(df: DataFrame, out: str = "pt") -> DataFrame:
    """Add the wall-clock time at which the query (or micro-batch) runs."""
    return df.withColumn(out, F.current_timestamp())


def _timed(df: DataFrame, seconds: str = "timestamp") -> DataFrame:
    return df.where(F.col(seconds).isNotNull()).withColumn("_ts", F.timestamp_seconds(F.col(seconds)))


def window_counts(df: DataFrame, duration: str, slide: str | None = None, start: str | None = None,
                  time_col: Column | None = None, key: str = "id") -> DataFrame:
    """Rows per key and window; ``window`` struct plus ``cnt``."""
    t = time_col if time_col is not None else F.timestamp_seconds(F.col("timestamp"))
    rows = df.where(t.isNotNull())
    w = F.window(t, duration, slide or duration, start) if start else F.window(t, duration, slide or duration)
    return rows.groupBy(key, w.alias("window")).agg(F.count(F.lit(1)).alias("cnt"))


def tumbling_counts_ms(df: DataFrame, size: str = "10 seconds") -> DataFrame:
    """``(id, start_ms, end_ms, cnt)`` per tumbling event-time window."""
    return window_counts(df, size).select(
        "id", F.unix_millis("window.start").alias("start_ms"),
        F.unix_millis("window.end").alias("end_ms"), "cnt")


def window_end_counts(df: DataFrame, size: str = "10 seconds") -> DataFrame:
    """``(id, cnt, window_end)`` per tumbling event-time window."""
    return window_counts(df, size).select("id", "cnt", F.col("window.end").alias("window_end"))


def tumbling_reduce(df: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Per key and tumbling window: latest event time and lowest temperature."""
    t = F.timestamp_seconds(F.col("timestamp"))
    return (df.where(F.col("timestamp").isNotNull())
            .groupBy("id", F.window(t, size).alias("window"))
            .agg(F.max("timestamp").alias("max_timestamp"), F.min("temperature").alias("min_temperature"))
            .select("id", F.unix_millis("window.start").alias("start_ms"),
                    F.unix_millis("window.end").alias("end_ms"), "max_timestamp", "min_temperature"))


def bounded_counts(df: DataFrame, duration: str, slide: str | None = None, start: str | None = None,
                   time_col: Column | None = None) -> DataFrame:
    """``(id, window_start, window_end, cnt)`` for tumbling, offset or sliding windows."""
    return window_counts(df, duration, slide, start, time_col).select(
        "id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "cnt")


def hourly_stats(df: DataFrame) -> DataFrame:
    """Per sensor and UTC hour: rows, readings with temperature, min, max and mean."""
    return _with_mean(hourly_partials(df))


def hourly_partials(df: DataFrame) -> DataFrame:
    """The hourly summary of some of the readings, with a sum in place of the mean, so that
    :func:`merge_hourly` can put several together."""
    t = F.timestamp_seconds(F.col("timestamp"))
    temp = F.col("temperature")
    return (df.where(F.col("timestamp").isNotNull())
            .groupBy("id", F.window(t, "1 hour").alias("window"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.count(temp).alias("n_temp"),
                 F.min(temp).alias("min_temp"), F.max(temp).alias("max_temp"),
                 F.sum(temp.cast("double")).alias("sum_temp"))
            .select("id", F.col("window.start").alias("hour_start"), "cnt", "n_temp", "min_temp",
                    "max_temp", "sum_temp"))


def merge_hourly(partials: DataFrame) -> DataFrame:
    """The hourly summary of all readings from the partial ones of their parts."""
    return _with_mean(partials.groupBy("id", "hour_start").agg(
        F.sum("cnt").alias("cnt"), F.sum("n_temp").alias("n_temp"), F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"), F.sum("sum_temp").alias("sum_temp")))


def _with_mean(sums: DataFrame) -> DataFrame:
    return sums.select("id", "hour_start", "cnt", "n_temp", "min_temp", "max_temp",
                       F.when(F.col("n_temp") > 0, F.col("sum_temp") / F.col("n_temp")).alias("avg_temp"))


def _distinct_times(df: DataFrame, key: str, ts: str, value: str | None) -> DataFrame:
    """One row per (key, event time), with ``_prev``: the key's time before it.  Many readings of
    a sensor share a time."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value:
        aggs += [F.min(value).alias("_min"), F.max(value).alias("_max")]
    rows = add_buckets(df.where(F.col(ts).isNotNull()), ts)
    points = spread(rows, key, BUCKET).groupBy(key, ts, BUCKET).agg(*aggs)
    return running(points, keys=[key], order=[ts], exclusive=True, aggs={"_prev": ("max", F.col(ts))})


def sessions(df: DataFrame, gap_s: int = 60, key: str = "id", ts: str = "timestamp",
             value: str | None = "temperature") -> DataFrame:
    """Event-time sessions per key: rows at most ``gap_s`` after the previous row of the
    key continue a session.  ``(id, session_start, session_end, cnt[, min_temp, max_temp])``
    with ``session_end`` = last time + gap.

    Readings are first reduced to one row per (key, time); a session starts where the
    step from the previous time exceeds the gap, and each row's session is the latest
    start at or before it (a running maximum).
    """
    points = _distinct_times(df, key, ts, value)
    starts = points.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col(ts) - F.col("_prev") > gap_s), F.col(ts)))
    labelled = running(starts.drop("_prev"), keys=[key], order=[ts],
                       aggs={"_session": ("max", F.col("_start"))})
    merged = {"_last": (F.max, ts), "cnt": (F.sum, "_n")}
    if value:
        merged |= {"min_temp": (F.min, "_min"), "max_temp": (F.max, "_max")}
    # most sessions are short, so there can be nearly as many as readings: they are dealt like readings
    parts = labelled.groupBy(key, BUCKET, "_session").agg(*[merge(column).alias(name) for name, (merge, column) in merged.items()])
    out = spread(parts, key, "_session").groupBy(key, "_session").agg(*[merge(name).alias(name) for name, (merge, _) in merged.items()])
    cols = [key, F.timestamp_seconds("_session").alias("session_start"),
            F.timestamp_seconds(F.col("_last") + gap_s).alias("session_end"), "cnt"]
    if value:
        cols += ["min_temp", "max_temp"]
    return out.select(*cols)


def silent_gaps(df: DataFrame, gap_s: int = 1800, key: str = "id", ts: str = "timestamp") -> DataFrame:
    """Stretches of more than ``gap_s`` seconds between neighbouring distinct event times
    of a sensor: ``(id, gap_start, gap_end, gap_s)``."""
    points = _distinct_times(df, key, ts, None)
    return (points.where(F.col(ts) - F.col("_prev") > gap_s)
            .select(key, F.col("_prev").alias("gap_start"), F.col(ts).alias("gap_end"),
                    (F.col(ts) - F.col("_prev")).alias("gap_s")))


def over_rows(df: DataFrame, preceding: int = 2, key: str = "id", ts: str = "timestamp",
              seq: str = "seq", value: str = "temperature") -> DataFrame:
    """For each row, count and mean ``value`` over the row and up to ``preceding`` rows
    before it in the key's (event time, seq) order.  ``(seq, id, ts, cnt, avg_temp)``."""
    rows = df.where(F.col(ts).isNotNull())
    bounds = rows.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi")).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    keyed = rows.withColumn("_rel", F.col(seq) - F.lit(lo))
    bucketed = add_buckets(keyed, lexicographic_key(ts, "_rel", hi - lo)).drop("_rel")
    prev = previous_rows(bucketed, keys=[key], order=[ts, seq], values=[value], k=preceding)
    frame = [F.col(value)] + [F.col(f"_prev{i}")[value] for i in range(1, preceding + 1)]
    present = [F.lit(1)] + [F.when(F.col(f"_prev{i}").isNotNull(), 1).otherwise(0)
                            for i in range(1, preceding + 1)]
    cnt = sum(present[1:], present[0])
    n_val = sum([F.when(v.isNotNull(), 1).otherwise(0) for v in frame[1:]],
                F.when(frame[0].isNotNull(), 1).otherwise(0))
    total = None
    for v in frame:
        d = F.coalesce(v.cast("double"), F.lit(0.0))
        total = d if total is None else total + d
    return prev.select(seq, key, F.timestamp_seconds(F.col(ts)).alias("ts"), cnt.cast("bigint").alias("cnt"),
                       F.when(n_val > 0, total / n_val).alias("avg_temp"))


def longest_gap(df: DataFrame, key: str = "id", ts: str = "timestamp") -> DataFrame:
    """Longest step in seconds between neighbouring event times of a sensor: 0 when all its
    readings share one time, null when only one reading has a time."""
    points = _distinct_times(df, key, ts, None)
    longest = F.max(F.col(ts) - F.col("_prev"))
    return points.groupBy(key).agg(F.coalesce(longest, F.when(F.sum("_n") > 1, F.lit(0))).alias("longest_gap_s"))
