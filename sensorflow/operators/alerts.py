"""Stateful alerts per sensor: temperature jumps, rising temperature with a timer, and a
control gate that lets a sensor's readings through while it is open.

Jump alerts and the gate are prefix scans in arrival order (previous reading, largest
deadline so far), computed by the two-level scan so that hot sensors split over tasks.
The rising alert is a state machine with a timer; it walks a sensor's rows in order,
without materialising them in memory.  In large inputs each bucket is walked by itself, from
where the timer's state does not depend on what came before, so that a hot sensor splits over
tasks too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.operators.scan import BUCKET, add_buckets, is_single_bucket, running, spread, tasks_for

JUMP_THRESHOLD = 10.0
RISE_INTERVAL_S = 10


def with_previous(df: DataFrame, key: str = "id", seq: str = "seq",
                  value: str = "temperature") -> DataFrame:
    """Rows with a value, each with ``_prev``: the key's preceding such value (or null)."""
    rows = add_buckets(df.where(F.col(value).isNotNull()), seq)
    out = running(rows, keys=[key], order=[seq], exclusive=True,
                  aggs={"_last": ("max", F.struct(F.col(seq).alias("s"), F.col(value).alias("v")))})
    return out.withColumn("_prev", F.col("_last.v")).drop("_last")


def jump_alerts(df: DataFrame, threshold: float = JUMP_THRESHOLD, mode: str = "alerts",
                key: str = "id", seq: str = "seq", value: str = "temperature",
                keep: list[str] | None = None) -> DataFrame:
    """``(seq, id, previous, current)`` when a reading differs from the key's previous
    reading by more than ``threshold`` (strictly).

    ``mode``: ``alerts`` compares a key's first reading with 0.0; ``padded`` emits every
    reading, with ``(0.0, 0.0)`` where there is no alert; ``skip_first`` lets the first
    reading only seed the state.  ``keep`` names further input columns to carry.
    """
    keep = list(keep or [])
    rows = with_previous(df, key, seq, value)
    cur = F.col(value)
    if mode == "skip_first":
        prev = F.col("_prev")
    else:
        prev = F.coalesce(F.col("_prev"), F.lit(0.0))
    alert = F.abs(cur - prev) > threshold
    if mode == "padded":
        return rows.select(seq, key, F.when(alert, prev).otherwise(F.lit(0.0)).alias("previous"),
                           F.when(alert, cur).otherwise(F.lit(0.0)).alias("current"), *keep)
    return rows.where(alert).select(seq, key, prev.alias("previous"), cur.alias("current"), *keep)


def control_gate(readings: DataFrame, controls: DataFrame, key: str = "id", seq: str = "seq") -> DataFrame:
    """Readings that arrive while their sensor's gate is open.

    A control ``(id, ctl_time, duration_ms)`` proposes the deadline
    ``1000 * ctl_time + duration_ms`` (ms); the gate of a key is open for a reading when
    its event time in ms is strictly before the largest deadline of the key's earlier
    controls.  Both inputs share one arrival order; readings are never held back for a
    later control.
    """
    r = readings.where(F.col("timestamp").isNotNull()).select(
        seq, key, "timestamp", "temperature", F.lit(None).cast("bigint").alias("_deadline"))
    c = controls.where(F.col("duration_ms").isNotNull()).select(
        seq, key, F.lit(None).cast("bigint").alias("timestamp"),
        F.lit(None).cast("double").alias("temperature"),
        (F.col("ctl_time") * 1000 + F.col("duration_ms")).alias("_deadline"))
    both = add_buckets(r.unionByName(c), seq)
    gated = running(both, keys=[key], order=[seq], exclusive=True,
                    aggs={"_open_until": ("max", F.col("_deadline"))})
    return (gated.where(F.col("_deadline").isNull()
                        & (F.col("timestamp") * 1000 < F.col("_open_until")))
            .select(seq, key, "timestamp", "temperature"))


RISING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("armed_at", T.LongType()),
    T.StructField("fired_at", T.LongType()),
])


class RisingState:
    """Per-key state of the rising alert: last value and at most one timer."""

    __slots__ = ("last", "due", "armed_at")

    def __init__(self) -> None:
        self.last = 0.0
        self.due: int | None = None
        self.armed_at: int | None = None

    def step(self, t: int, v: float, interval: int, out: list) -> None:
        """Handle one reading at time ``t``: fire a due timer first, then arm or cancel."""
        if self.due is not None and self.due <= t:
            out.append((self.armed_at, self.due))
            self.due = self.armed_at = None
            self.last = 0.0
        if v >= self.last:
            if self.due is None:
                self.due, self.armed_at = t + interval, t
        else:
            self.due = self.armed_at = None
        self.last = v


class UnknownTimer:
    """What is known of a sensor's timer while its state before some reading is not: it may be
    unset, or armed at some time from ``low`` to ``high``."""

    __slots__ = ("unset", "low", "high")

    def __init__(self) -> None:
        self.unset, self.low, self.high = True, -math.inf, math.inf

    def step(self, t: int, v: float, last: float | None, interval: int) -> bool:
        """Take the reading at time ``t`` that follows ``last`` (None: not known).  False if the
        reading changes no timer, whichever is set."""
        oldest = t - interval + 1  # timers armed before are due
        rises, falls = last is None or v >= last, last is None or not v >= last
        if not self.unset and self.low >= oldest and not falls:
            return False
        due, waits = self.low <= self.high and self.low < oldest, self.low <= self.high and self.high >= oldest
        armed = due and v >= 0.0 or self.unset and rises
        unset = due and not v >= 0.0 or (waits or self.unset) and falls
        low, high = (max(self.low, oldest), self.high) if waits and rises else (math.inf, -math.inf)
        self.unset, self.low, self.high = unset, min(low, t) if armed else low, max(high, t) if armed else high
        return True

    def known(self) -> bool:
        return self.low > self.high if self.unset else self.low == self.high


_WALKED = ("id STRING, bucket INT, place BIGINT, timestamp BIGINT, temperature DOUBLE, last DOUBLE, "
           "known BOOLEAN, armed_at BIGINT, fired_at BIGINT")
_ARROW_WALKED = pa.schema([
    ("id", pa.string()), ("bucket", pa.int32()), ("place", pa.int64()), ("timestamp", pa.int64()), ("temperature", pa.float64()),
    ("last", pa.float64()), ("known", pa.bool_()), ("armed_at", pa.int64()), ("fired_at", pa.int64())])
_ARROW_RISING = pa.schema([("id", pa.string()), ("armed_at", pa.int64()), ("fired_at", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _walk_buckets(interval: int):
    """Walk rows sorted by sensor, bucket and arrival.  Gives the alerts from where a bucket's
    state is known, the readings before that which may change a timer, and the state at its end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, timer, last, place, fired = None, None, UnknownTimer(), None, 0, []

        def end() -> tuple:
            return (*now, place, None, None, last, state is not None, state and state.armed_at, None)

        for batch in batches:
            out = []
            for key, bucket, t, v in zip(*(column.to_pylist() for column in batch.columns)):
                if now != (key, bucket):
                    if now:
                        out.append(end())
                    now, last, place = (key, bucket), None, 0
                    state, timer = None if bucket else RisingState(), UnknownTimer()  # all sensors start in bucket 0
                if state:
                    state.step(t, v, interval, fired)
                    if fired:
                        out.append((key, bucket, None, None, None, None, None, *fired.pop()))
                else:
                    if timer.step(t, v, last, interval):
                        out.append((key, bucket, place, t, v, last, None, None, None))
                        place += 1
                    if timer.known():
                        state = RisingState()
                        if not timer.unset:
                            state.armed_at, state.due = timer.low, timer.low + interval
                        state.last = v
                last = v
            if out:
                yield _batch(out, _ARROW_WALKED)
        if now:
            yield _batch([end()], _ARROW_WALKED)
    return run


def _join_buckets(interval: int):
    """Carry each sensor's state from bucket to bucket, through the readings whose state was not
    known; timers pending at a sensor's end fire."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, RisingState()
        for batch in batches:
            found = batch.column("fired_at").is_valid()
            yield batch.filter(found).select(_ARROW_RISING.names).cast(_ARROW_RISING)
            out, fired = [], []
            rest = batch.filter(pc.invert(found)).select(["id", "timestamp", "temperature", "last", "known", "armed_at"])
            for key, t, v, last, known, armed_at in zip(*(column.to_pylist() for column in rest.columns)):
                if now != (key,):
                    if now and state.due is not None:
                        out.append((*now, state.armed_at, state.due))
                    now, state = (key,), RisingState()
                if last is not None:
                    state.last = last
                if t is not None:
                    state.step(t, v, interval, fired)
                    if fired:
                        out.append((key, *fired.pop()))
                elif known:
                    state.armed_at, state.due = armed_at, None if armed_at is None else armed_at + interval
            if out:
                yield _batch(out, _ARROW_RISING)
        if now and state.due is not None:
            yield _batch([(*now, state.armed_at, state.due)], _ARROW_RISING)
    return run


def _with_blocks(rows: DataFrame, interval: int) -> DataFrame:
    """Walk each bucket by itself.  What later buckets may need is in a sensor's ``_block`` -1;
    alerts that are certain already are in blocks of their own and need not meet there."""
    dealt = rows.repartition("id") if is_single_bucket(rows) else spread(rows, "id", BUCKET)
    walked = (dealt.sortWithinPartitions("id", BUCKET, "seq", "timestamp")
              .select("id", BUCKET, "timestamp", "temperature").mapInArrow(_walk_buckets(interval), _WALKED))
    return walked.withColumn("_block", F.when(F.col("fired_at").isNotNull(), F.col("bucket")).otherwise(-1))


def rising_alerts(df: DataFrame, interval: int = RISE_INTERVAL_S, key: str = "id",
                  seq: str = "seq", rows_per_bucket: int | None = None) -> DataFrame:
    """Alerts ``(id, armed_at, fired_at)`` when a sensor's temperature has not fallen for
    ``interval`` seconds of its own event-time clock.

    Per key: ``last`` starts at 0.0 and there is at most one timer.  At a reading at
    time ``t`` a timer due at or before ``t`` fires first (and resets ``last``); then a
    reading not below ``last`` arms a timer due ``t + interval`` if none is set, and a
    lower one cancels it; then ``last`` becomes the reading.  Timers pending at the end
    fire.  Each task walks a key's rows of some buckets in order, holding one state at a time.
    The few rows of a bucket whose state depends on earlier buckets are walked afterwards.
    """
    rows = add_buckets(df.where(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
                       .select(F.col(key).alias("id"), F.col(seq).alias("seq"), "timestamp", "temperature"),
                       "seq", rows_per_bucket=rows_per_bucket)
    blocks = _with_blocks(rows, interval)
    dealt = blocks.repartition("id", "_block") if is_single_bucket(rows) else blocks.repartition(tasks_for(rows), "id", "_block")
    return (dealt.sortWithinPartitions("id", "_block", "bucket", "place").drop("_block")
            .mapInArrow(_join_buckets(interval), RISING_SCHEMA))
