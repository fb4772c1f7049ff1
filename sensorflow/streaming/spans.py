"""Streams whose results follow the order of ``seq``, whatever order their rows arrive in.

The rows seen so far lie in a log, cut into spans of ``seq``.  What later rows need to know of
a span is kept beside it: its largest event time, or the alert state of each sensor at its end.
A micro-batch adds its rows to their spans and works out again only these spans, and later ones
for which something before them has changed.  When files come in order, that is the last span.

Each log keeps what a micro-batch wrote under the batch's number, and a batch reads nothing
that later ones wrote.  So a batch that is repeated after a failure gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.operators.alerts import RISE_INTERVAL_S, RisingState, control_gate
from sensorflow.operators.lateness import DELAY_S, LATENESS_S, WINDOW_S, window_bounds
from sensorflow.operators.scan import tasks_for
from sensorflow.streaming.sinks import BATCH, latest_per_key, write_batch

ROWS_PER_SPAN = 1 << 20
READING = "seq BIGINT, id STRING, timestamp BIGINT, temperature DOUBLE"


class Log:
    """Rows that micro-batches have written to a folder."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path, self.schema = spark, path, schema
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/{BATCH}=-1")

    def add(self, rows: DataFrame, batch: int) -> None:
        write_batch(rows, batch, self.path)

    def read(self, upto: int | None = None) -> DataFrame:
        """The rows of all batches, or of those up to ``upto``, with the number of their batch."""
        rows = self.spark.read.schema(f"{self.schema}, {BATCH} INT").parquet(self.path)
        return rows if upto is None else rows.where(F.col(BATCH) <= upto)

    def of(self, batch: int) -> DataFrame:
        return self.read().where(F.col(BATCH) == batch)


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """What the last batch to write each key wrote for it."""
    last = rows.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    return rows.join(F.broadcast(last) if keys == ["span"] else last, [*keys, BATCH], "left_semi")  # spans are few


class Spans:
    """Cuts ``seq`` into spans of equal width.

    ``seq`` may have gaps of any size, so the first batch with rows fixes the width: a span holds
    about ``ROWS_PER_SPAN`` rows where later ones lie as close together.
    """

    def __init__(self, spark: SparkSession, path: str, seqs_per_span: int | None) -> None:
        self.seqs_per_span, self.widths = seqs_per_span, Log(spark, path, "width BIGINT")

    def of(self, rows: DataFrame, batch: int) -> Column:
        """The span of each row of a micro-batch."""
        width = self.seqs_per_span or self.widths.read(batch - 1).agg(F.min("width")).first()[0] or self._measure(rows, batch)
        return F.floor(F.col("seq") / width).alias("span")

    def _measure(self, rows: DataFrame, batch: int) -> int:
        low, high, count = rows.agg(F.min("seq"), F.max("seq"), F.count("seq")).first()
        width = ROWS_PER_SPAN * max(1, (high - low) // (count - 1)) if count > 1 else ROWS_PER_SPAN
        if count:
            self.widths.add(rows.sparkSession.createDataFrame([(width,)], "width BIGINT"), batch)
        return width


def by_window(rows: DataFrame, readings: int) -> DataFrame:
    """Deal rows by sensor and window, over tasks that grow in number with the readings."""
    return rows.repartition(tasks_for(rows, readings), "id", "start_ms")


class LateWindows:
    """Counts per sensor and window that late readings update, with expired readings apart.

    One watermark serves all sensors: the largest event time before a row, less a delay.  A
    window is emitted once the watermark has passed its end, and again whenever a batch changes
    its counts.  ``finish`` emits the windows that are still open when the input ends.

    A reading is counted once, with the batch that brings it.  Only which readings have expired
    can change later, so only that is worked out again.
    """

    def __init__(self, spark: SparkSession, folder: str, window_s: int = WINDOW_S, delay_s: int = DELAY_S,
                 lateness_s: int = LATENESS_S, seqs_per_span: int | None = None) -> None:
        self.window_s, self.delay_s, self.lateness_s = window_s, delay_s, lateness_s
        self.spans = Spans(spark, f"{folder}/spans", seqs_per_span)
        window = "id STRING, start_ms BIGINT, end_ms BIGINT, cnt BIGINT"
        self.rows = Log(spark, f"{folder}/rows", f"span BIGINT, {READING}")
        self.peaks = Log(spark, f"{folder}/peaks", "span BIGINT, peak BIGINT, readings BIGINT")
        self.counts = Log(spark, f"{folder}/counts", window)
        self.expired = Log(spark, f"{folder}/expired", f"span BIGINT, {READING}")
        self.emitted = Log(spark, f"{folder}/emitted", f"{window}, expired BIGINT")

    def handle(self, batch: DataFrame, number: int) -> None:
        """Take in one micro-batch of readings.  Even numbers are batches, odd ones ends of input."""
        number *= 2
        timed = batch.where(F.col("timestamp").isNotNull())
        self.rows.add(timed.select(self.spans.of(timed, number), "seq", "id", "timestamp", "temperature"), number)
        self.peaks.add(self.rows.of(number).groupBy("span").agg(
            F.max("timestamp").alias("peak"), F.count("timestamp").alias("readings")), number)
        self._count(number)
        self._judge(number)
        self._emit(number)

    def finish(self) -> None:
        """The input has ended: no window waits for the watermark any more."""
        last = self.peaks.read().agg(F.max(BATCH)).first()[0]
        if last is not None:
            self._emit(last + 1 - last % 2)

    def readings(self) -> int:
        """How many readings have come in."""
        return self.peaks.read().agg(F.sum("readings")).first()[0] or 0

    def _count(self, number: int) -> None:
        """Count the new readings of each window, expired or not."""
        new = self.peaks.of(number).agg(F.sum("readings")).first()[0] or 0
        start, end = window_bounds(F.col("timestamp"), self.window_s)
        windows = self.rows.of(number).select("id", start.alias("start_ms"), end.alias("end_ms"))
        self.counts.add(by_window(windows, new).groupBy("id", "start_ms", "end_ms").agg(F.count(F.lit(1)).alias("cnt")), number)

    def _counted(self, upto: int) -> DataFrame:
        """Rows that add up to the counts of each window, with the batch that each comes from."""
        start, end = window_bounds(F.col("timestamp"), self.window_s)
        expired = newest(self.expired.read(upto), ["span"]).select(
            "id", start.alias("start_ms"), end.alias("end_ms"), F.lit(-1).alias("cnt"), F.lit(1).alias("expired"), BATCH)
        return self.counts.read(upto).select("id", "start_ms", "end_ms", "cnt", F.lit(0).alias("expired"), BATCH).union(expired)

    def _judge(self, number: int) -> None:
        """Judge the readings of all spans that have new rows or a new watermark before them."""
        earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)  # a row per span
        spans = self.peaks.read(number).groupBy("span").agg(
            F.max("peak").alias("peak"), F.max(F.when(F.col(BATCH) < number, F.col("peak"))).alias("old_peak"), F.max(BATCH).alias("last"))
        carried = spans.select("span", "last", F.max("peak").over(earlier).alias("before"), F.max("old_peak").over(earlier).alias("old"))
        changed = carried.where((F.col("last") == number) | ~F.col("before").eqNullSafe(F.col("old"))).select("span", "before")
        low, high, many = changed.agg(F.min("span"), F.max("span"), F.count("span")).first()
        tasks = tasks_for(changed, many * ROWS_PER_SPAN)
        _, end = window_bounds(F.col("timestamp"), self.window_s)
        rows = self.rows.read(number).where(F.col("span").between(low, high)).join(F.broadcast(changed), "span")
        within = Window.partitionBy("span").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        watermark = (F.greatest("before", F.max("timestamp").over(within)) - self.delay_s) * 1000
        judged = rows.repartition(tasks, "span").withColumn("gone", watermark >= end - 1 + self.lateness_s * 1000)
        self.expired.add(judged.where("gone").select("span", "seq", "id", "timestamp", "temperature"), number)

    def _emit(self, number: int) -> None:
        """Emit the windows that the watermark has passed, if their counts are new."""
        peak, old_peak, readings = self.peaks.read(number).agg(
            F.max("peak"), F.max(F.when(F.col(BATCH) < number, F.col("peak"))), F.sum("readings")).first()
        if peak is None:
            return
        waited = -(1 << 62) if old_peak is None else (old_peak - self.delay_s) * 1000
        first = self._counted(number).where(F.col(BATCH) == number).agg(F.min("start_ms")).first()[0]
        low = min(waited - self.window_s * 1000, waited if first is None else first)
        counts = self._counted(number).where(F.col("start_ms") >= low)
        due = F.lit(number % 2 == 1) | (F.col("end_ms") - 1 <= (peak - self.delay_s) * 1000)
        asked = (F.col("end_ms") - 1 > waited) | (F.col(BATCH) == number)
        totals = by_window(counts.where(due), readings).groupBy("id", "start_ms", "end_ms").agg(
            F.sum("cnt").alias("cnt"), F.sum("expired").alias("expired"), F.max(asked).alias("asked")).where("asked").drop("asked")
        known = latest_per_key(by_window(self.emitted.read(number - 1).where(F.col("start_ms") >= low), readings), ["id", "start_ms"])
        same = known.select("id", "start_ms", F.struct("cnt", "expired").alias("known"))
        self.emitted.add(totals.join(same, ["id", "start_ms"], "left").where(
            ~F.struct("cnt", "expired").eqNullSafe(F.col("known"))).drop("known"), number)

    def result(self) -> DataFrame:
        """The last emission of every window: id, start_ms, end_ms, cnt and expired."""
        return latest_per_key(by_window(self.emitted.read(), self.readings()), ["id", "start_ms"]).select("id", "start_ms", "end_ms", "cnt", "expired")

    def expired_readings(self) -> DataFrame:
        """The readings that came after their window's allowed lateness."""
        return newest(self.expired.read(), ["span"]).select("seq", "id", "timestamp", "temperature")


STATE = "id STRING, span BIGINT, last DOUBLE, armed_at BIGINT, alerts ARRAY<STRUCT<armed_at: BIGINT, fired_at: BIGINT>>"
_ALERTS = pa.list_(pa.struct([("armed_at", pa.int64()), ("fired_at", pa.int64())]))
_STATE = pa.schema([("id", pa.string()), ("span", pa.int64()), ("last", pa.float64()), ("armed_at", pa.int64()), ("alerts", _ALERTS)])


def _walk(interval: int):
    """Walk rows sorted by sensor and arrival; a sensor's rows bring the state before the first.
    Gives the alerts of each span and the state at its end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, fired = None, RisingState(), []

        def span_end() -> dict:
            return {"id": now[0], "span": now[1], "last": state.last, "armed_at": state.armed_at,
                    "alerts": [{"armed_at": armed, "fired_at": due} for armed, due in fired]}

        for batch in batches:
            ended = []
            for key, span, t, v, last, armed_at in zip(*(column.to_pylist() for column in batch.columns)):
                if now != (key, span):
                    if now:
                        ended.append(span_end())
                    if not now or now[0] != key:
                        state = RisingState()
                        if last is not None:
                            state.last = last
                        if armed_at is not None:
                            state.armed_at, state.due = armed_at, armed_at + interval
                    now, fired = (key, span), []
                state.step(t, v, interval, fired)
            if ended:
                yield pa.RecordBatch.from_pylist(ended, _STATE)
        if now:
            yield pa.RecordBatch.from_pylist([span_end()], _STATE)
    return run


class RisingAlerts:
    """The rising-temperature alert, with each sensor's timer kept between batches.

    A sensor that gets readings before others it has sent already goes back to its state at the
    end of the span before them, and its alerts from there on are replaced.  Where each sensor of a
    micro-batch starts is worked out once and kept, so that one small table joins the readings.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: int = RISE_INTERVAL_S, seqs_per_span: int | None = None) -> None:
        self.interval, self.spans = interval, Spans(spark, f"{folder}/spans", seqs_per_span)
        self.rows = Log(spark, f"{folder}/rows", f"span BIGINT, {READING}")
        self.starts = Log(spark, f"{folder}/starts", "id STRING, since BIGINT, last DOUBLE, armed_at BIGINT")
        self.states = Log(spark, f"{folder}/states", STATE)

    def handle(self, batch: DataFrame, number: int) -> None:
        valid = batch.where(F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
        self.rows.add(valid.select(self.spans.of(valid, number), "seq", "id", "timestamp", "temperature"), number)
        since = self.rows.of(number).groupBy("id").agg(F.min("span").alias("since"))
        known = newest(self.states.read(number - 1).select("id", "span", "last", "armed_at", BATCH), ["id", "span"])
        before = F.max_by(F.struct("last", "armed_at"), F.when(F.col("span") < F.col("since"), F.col("span")))
        self.starts.add(since.join(known, "id", "left").groupBy("id", "since").agg(before.alias("state")).select("id", "since", "state.*"), number)
        starts = self.starts.of(number).drop(BATCH)
        first = starts.agg(F.min("since")).first()[0]
        if first is None:
            return
        rows = self.rows.read(number).where(F.col("span") >= first).join(starts, "id").where("span >= since")
        # the join is by id, and Spark leaves out a shuffle that repeats its own, even where it then reads a sensor in several tasks
        self.states.add(rows.repartition("id", "since").sortWithinPartitions("id", "seq").select(
            "id", "span", "timestamp", "temperature", "last", "armed_at").mapInArrow(_walk(self.interval), STATE), number)

    def at_most(self) -> int:
        """No fewer than the alerts of ``result``, counted without putting them together."""
        return self.states.read().agg(F.sum(F.size("alerts") + 1)).first()[0] or 0

    def result(self) -> DataFrame:
        """All alerts (id, armed_at, fired_at), those of timers still set at the end included."""
        states = newest(self.states.read(), ["id", "span"])
        ends = states.groupBy("id").agg(F.max_by("armed_at", "span").alias("armed_at")).where("armed_at is not null")
        return states.select("id", F.inline("alerts")).union(
            ends.select("id", "armed_at", (F.col("armed_at") + self.interval).alias("fired_at")))


CONTROL = "seq BIGINT, id STRING, ctl_time BIGINT, duration_ms BIGINT"


def gate_input(readings: DataFrame, controls: DataFrame) -> DataFrame:
    """Both streams as one, told apart by ``is_control``."""
    return readings.select("seq", "id", "timestamp", "temperature", F.lit(False).alias("is_control")).unionByName(
        controls.select("seq", "id", "ctl_time", "duration_ms", F.lit(True).alias("is_control")), allowMissingColumns=True)


class GatedReadings:
    """Readings that their sensor's gate lets through, with controls and readings kept between
    batches.

    A control opens a gate and never shuts it, so a control that comes late can only let more of
    the readings through that arrived after it in ``seq``; only those are looked at again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.readings = Log(spark, f"{folder}/readings", READING)
        self.controls = Log(spark, f"{folder}/controls", CONTROL)
        self.passed = Log(spark, f"{folder}/passed", READING)

    def handle(self, batch: DataFrame, number: int) -> None:
        """Take in one micro-batch of ``gate_input``."""
        self.readings.add(batch.where("not is_control and timestamp is not null").select("seq", "id", "timestamp", "temperature"), number)
        self.controls.add(batch.where("is_control and duration_ms is not null").select("seq", "id", "ctl_time", "duration_ms"), number)
        until = F.col("ctl_time") * 1000 + F.col("duration_ms")
        new = self.readings.of(number)
        earliest = new.agg(F.min("timestamp")).first()[0]
        passing = control_gate(new, self.controls.read(number).where(until > (earliest or 0) * 1000))
        late = self.controls.of(number)
        since, latest = late.agg(F.min("seq"), F.max(until)).first()
        if since is not None and number:
            known = self.readings.read(number - 1).where((F.col("seq") > since) & (F.col("timestamp") * 1000 < latest))
            again = control_gate(known.join(late.select("id").distinct(), "id", "left_semi"), late)
            passed = self.passed.read(number - 1).where(F.col("seq") > since)
            tasks = tasks_for(passed, passed.count())
            passing = passing.unionByName(again.repartition(tasks, "seq").join(passed.repartition(tasks, "seq"), "seq", "left_anti"))
        self.passed.add(passing, number)

    def result(self) -> DataFrame:
        return self.passed.read().drop(BATCH)
