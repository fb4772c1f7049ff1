"""Live per-sensor state machines whose timers run on the wall clock.

Both jobs keep per-sensor state in the streaming state store
(``transformWithStateInPandas`` with processing-time timers): state lives in the
checkpoint, so a restarted query resumes with its gates and pending alerts.  Within a
micro-batch a sensor's rows are handled in arrival (``seq``) order; the clock of a
micro-batch is its processing time.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

RISING_OUTPUT = "id STRING, armed_at TIMESTAMP, fired_at TIMESTAMP"
GATE_OUTPUT = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE, passed_at TIMESTAMP"


def _ts(ms: int) -> pd.Timestamp:
    return pd.Timestamp(ms, unit="ms")


class RisingAlertProcessor(StatefulProcessor):
    """Alert when a sensor's temperature has not fallen for ``interval_ms`` of wall-clock
    time: a reading not below the last one arms a timer if none is set, a lower one
    cancels it; the timer's firing emits the alert and resets the last value."""

    def __init__(self, interval_ms: int = 10_000) -> None:
        self.interval_ms = interval_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rising", "last DOUBLE, due BIGINT, armed BIGINT")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues):
        now = timerValues.getCurrentProcessingTimeInMs()
        last, due, armed = self.state.get() if self.state.exists() else (0.0, None, None)
        before, fired = due, []
        if due is not None and due <= now:  # a due timer fires before later readings count
            fired.append((_ts(armed), _ts(due)))
            last, due, armed = 0.0, None, None
        batch = pd.concat(list(rows)).sort_values("seq")
        for v in batch["temperature"].tolist():
            if v >= last:
                if due is None:
                    due, armed = now + self.interval_ms, now
            else:
                due = armed = None
            last = v
        # one timer change per sensor and micro-batch, not one per reading
        if before is not None and before != due:
            self.handle.deleteTimer(before)
        if due is not None and due != before:
            self.handle.registerTimer(due)
        self.state.update((float(last), due, armed))
        yield pd.DataFrame({"id": [key[0]] * len(fired), "armed_at": [a for a, _ in fired],
                            "fired_at": [f for _, f in fired]}).astype(
            {"id": "object", "armed_at": "datetime64[ns]", "fired_at": "datetime64[ns]"})

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo):
        fired = expiredTimerInfo.getExpiryTimeInMs()
        _last, _due, armed = self.state.get()
        self.state.update((0.0, None, None))
        yield pd.DataFrame({"id": [key[0]], "armed_at": [_ts(armed)], "fired_at": [_ts(fired)]})

    def close(self) -> None:
        pass


class ControlGateProcessor(StatefulProcessor):
    """A control opens its sensor's gate until wall-clock ``now + duration``; the
    deadline only moves later, and the state is cleared when it passes.  Readings pass
    while the gate is open and are dropped otherwise, never held back."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.deadline = handle.getValueState("deadline", "until BIGINT")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues):
        now = timerValues.getCurrentProcessingTimeInMs()
        before = until = self.deadline.get()[0] if self.deadline.exists() else None
        # all rows share one clock, so the first control with a positive duration opens the gate for those after it
        opened = -math.inf if until is not None and now < until else math.inf
        waiting = []
        for part in rows:
            is_control = part["is_control"].astype(bool)
            controls = part[is_control & part["duration_ms"].notna()]
            if len(controls):
                proposed = now + int(controls["duration_ms"].max())
                until = proposed if until is None else max(until, proposed)
                opened = min(opened, controls.loc[controls["duration_ms"] > 0, "seq"].min(), key=lambda seq: math.inf if pd.isna(seq) else seq)
            readings = part.loc[~is_control, ["seq", "timestamp", "temperature"]].astype(
                {"seq": "int64", "timestamp": "Int64", "temperature": "float64"})
            passes = readings["seq"] > opened
            yield self._passed(key[0], readings[passes], now)
            if not passes.all():
                waiting.append(readings[~passes])  # a control before them may still come
        for readings in waiting:
            yield self._passed(key[0], readings[readings["seq"] > opened], now)
        if until != before:
            if before is not None:
                self.handle.deleteTimer(before)
            self.handle.registerTimer(until)
            self.deadline.update((until,))

    @staticmethod
    def _passed(sensor: str, readings: pd.DataFrame, now: int) -> pd.DataFrame:
        out = readings.reset_index(drop=True)
        out.insert(1, "id", pd.Series([sensor] * len(out), dtype="object"))
        return out.assign(passed_at=pd.Series([_ts(now)] * len(out), dtype="datetime64[ns]"))

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo):
        self.deadline.clear()
        yield pd.DataFrame({"seq": pd.Series([], dtype="int64"), "id": pd.Series([], dtype="object"),
                            "timestamp": pd.Series([], dtype="Int64"),
                            "temperature": pd.Series([], dtype="float64"),
                            "passed_at": pd.Series([], dtype="datetime64[ns]")})

    def close(self) -> None:
        pass


def rising_alerts_live(readings: DataFrame, interval_ms: int = 10_000) -> DataFrame:
    rows = readings.where(F.col("temperature").isNotNull()).select("id", "seq", "temperature")
    return rows.groupBy("id").transformWithStateInPandas(
        RisingAlertProcessor(interval_ms), RISING_OUTPUT, "append", "ProcessingTime")


def control_gate_live(readings: DataFrame, controls: DataFrame) -> DataFrame:
    r = readings.select("seq", "id", "timestamp", "temperature",
                        F.lit(None).cast("bigint").alias("duration_ms"), F.lit(False).alias("is_control"))
    c = controls.select("seq", "id", F.lit(None).cast("bigint").alias("timestamp"),
                        F.lit(None).cast("double").alias("temperature"), "duration_ms",
                        F.lit(True).alias("is_control"))
    return r.unionByName(c).groupBy("id").transformWithStateInPandas(
        ControlGateProcessor(), GATE_OUTPUT, "append", "ProcessingTime")


def _last_batch(query: StreamingQuery) -> int:
    progress = query.lastProgress
    return progress["batchId"] if progress else -1


def run_live(query: StreamingQuery, settle_s: float) -> None:
    """Let a processing-time query consume its input, keep it running ``settle_s`` longer so
    that pending wall-clock timers fire, then stop it.

    A table without rows counts as consumed after the first look at it.  The query stops only
    when a batch that began after the wait has ended, or when none is running.
    """
    try:
        while query.isActive:
            status = query.status
            looked = query.lastProgress is not None or status["message"].startswith("Waiting")
            if looked and not status["isDataAvailable"]:
                break
            time.sleep(0.5)
        time.sleep(settle_s)
        last = _last_batch(query)
        while query.isActive and query.status["isTriggerActive"] and _last_batch(query) < last + 2:
            time.sleep(0.05)
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
