"""Jobs that look at a whole fleet of sensors: outliers against each sensor's own usual
temperature, the temperature known when a control arrived, a health report over every
sensor named anywhere, jump alerts straight from the topic, and the live hourly summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.operators import windows
from sensorflow.operators.quality import duplicate_report
from sensorflow.operators.scan import add_buckets, previous_rows, running
from sensorflow.plans.alerts import JUMP_THRESHOLD
from sensorflow.plans.common import readings, table
from sensorflow.plans.feed import _PARSED
from sensorflow.plans.windows import HOURLY_SENSOR_STATS_SQL
from sensorflow.session import prepare, scratch_path
from sensorflow.sinks.kafka import publish_to_folder
from sensorflow.streaming import jobs
from sensorflow.streaming.sinks import read_batches

OUTLIER_SPREADS = 5


def _median(counted: DataFrame, value: str, name: str) -> DataFrame:
    """The exact lower median of ``value`` per sensor, from rows that each stand for ``n``
    equal values: a sensor's window holds its distinct values, not its readings."""
    by_value = Window.partitionBy("id").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.select("id", value, F.sum("n").over(by_value).alias("upto"),
                            F.sum("n").over(Window.partitionBy("id")).alias("total"))
    return ranked.where(F.col("upto") * 2 >= F.col("total")).groupBy("id").agg(F.min(value).alias(name))


def outliers(df: DataFrame, spreads: float = OUTLIER_SPREADS) -> DataFrame:
    """Readings further from their sensor's median than ``spreads`` times its median
    absolute deviation: ``(seq, id, temperature, median, mad)``."""
    t = F.col("temperature")
    finite = df.where(t.isNotNull() & ~F.isnan(t) & (F.abs(t) < float("inf"))).select("seq", "id", "temperature")
    counted = finite.groupBy("id", "temperature").agg(F.count(F.lit(1)).alias("n"))
    medians = _median(counted, "temperature", "median")
    away = F.abs(t - F.col("median"))
    spread = counted.join(medians, "id").groupBy("id", "median", away.alias("away")).agg(F.sum("n").alias("n"))
    usual = medians.join(_median(spread, "away", "mad"), "id")
    return (finite.join(usual, "id").where(away > spreads * F.col("mad"))
            .select("seq", "id", "temperature", "median", "mad"))


def temperature_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far from their sensor's usual temperature, such as spikes and stuck codes."""
    return outliers(readings(spark, folder))


TEMPERATURE_OUTLIERS_SQL = """
WITH r AS (SELECT seq, id, temperature FROM readings WHERE isfinite(temperature)),
m AS (SELECT id, temperature AS median FROM r
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY temperature) = (count(*) OVER (PARTITION BY id) + 1) // 2),
d AS (SELECT *, abs(temperature - median) AS away FROM r JOIN m USING (id)),
s AS (SELECT id, away AS mad FROM d
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY away) = (count(*) OVER (PARTITION BY id) + 1) // 2)
SELECT seq, id, temperature, median, mad FROM d JOIN s USING (id) WHERE away > 5 * mad
"""


def last_known(controls: DataFrame, df: DataFrame) -> DataFrame:
    """Every control with the latest earlier reading of its sensor that has a temperature.

    Controls and readings share one arrival order, so this is a running maximum over both;
    a control sorts before a reading of the same ``seq``.
    """
    known = df.where(F.col("temperature").isNotNull()).select(
        "seq", "id", F.struct(F.col("seq").alias("reading_seq"), "temperature").alias("reading"))
    asked = controls.select("seq", "id", F.struct("ctl_time", "duration_ms").alias("control"))
    both = add_buckets(asked.unionByName(known, allowMissingColumns=True), "seq")
    latest = running(both, keys=["id"], order=["seq", F.col("control").isNull()],
                     aggs={"last": ("max", F.col("reading"))})
    return latest.where(F.col("control").isNotNull()).select("seq", "id", "control.*", "last.*")


def control_temperature_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each gate control with its sensor's last known temperature when it arrived."""
    return last_known(table(spark, folder, "gate_controls"), readings(spark, folder))


CONTROL_TEMPERATURE_LOOKUP_SQL = """
SELECT c.seq, c.id, c.ctl_time, c.duration_ms, r.seq AS reading_seq, r.temperature
FROM gate_controls c ASOF LEFT JOIN (SELECT * FROM readings WHERE temperature IS NOT NULL) r
  ON c.id = r.id AND c.seq > r.seq
"""


def _count(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)


def health_report(df: DataFrame, stored: DataFrame, controls: DataFrame) -> DataFrame:
    """One row per sensor found in the readings, the stored temperatures or the controls."""
    t = F.col("temperature")
    seen = df.groupBy("id").agg(F.max(F.when(t.isNotNull(), F.struct("seq", "temperature"))).alias("latest"),
                                F.timestamp_seconds(F.max("timestamp")).alias("last_seen"))
    gaps = windows.longest_gap(df)
    sent = controls.groupBy("id", "ctl_time", "duration_ms").agg(F.lit(1)).groupBy("id").agg(
        F.count(F.lit(1)).alias("controls"))
    kept = stored.select(F.col("sensor").alias("id"), F.lit(True).alias("stored"), F.col("temp").alias("stored_temp"))
    every = (seen.join(duplicate_report(df), "id", "left").join(gaps, "id", "left")
             .join(kept, "id", "full_outer").join(sent, "id", "full_outer"))
    return every.select(F.col("id").alias("sensor"), F.coalesce("stored", F.lit(False)).alias("stored"), "stored_temp",
                        _count("cnt"), _count("copies"), F.col("latest.temperature").alias("latest_temp"),
                        "last_seen", "longest_gap_s", _count("controls"))


def sensor_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """State of every sensor known anywhere: stored and latest temperature, readings and
    copies, last sign of life, longest silence, and controls."""
    return health_report(readings(spark, folder), table(spark, folder, "temperatures"),
                         table(spark, folder, "gate_controls"))


SENSOR_HEALTH_REPORT_SQL = """
WITH k AS (SELECT sensor FROM temperatures UNION SELECT id FROM readings UNION SELECT id FROM gate_controls),
g AS (SELECT id, timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS gap
      FROM readings WHERE timestamp IS NOT NULL),
l AS (SELECT id, max(gap) AS longest FROM g GROUP BY id),
d AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT id, timestamp, temperature FROM readings) GROUP BY id),
r AS (SELECT id, count(*) AS cnt, max(timestamp) AS seen,
             arg_max(temperature, seq) FILTER (WHERE temperature IS NOT NULL) AS latest FROM readings GROUP BY id),
c AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT id, ctl_time, duration_ms FROM gate_controls) GROUP BY id)
SELECT k.sensor, t.sensor IS NOT NULL AS stored, t.temp AS stored_temp, coalesce(r.cnt, 0) AS cnt,
       coalesce(r.cnt - d.n, 0) AS copies, r.latest AS latest_temp, to_timestamp(r.seen) AS last_seen,
       l.longest AS longest_gap_s, coalesce(c.n, 0) AS controls
FROM k LEFT JOIN temperatures t ON k.sensor = t.sensor LEFT JOIN r ON k.sensor = r.id
LEFT JOIN d ON k.sensor = d.id LEFT JOIN l ON k.sensor = l.id LEFT JOIN c ON k.sensor = c.id
"""


def topic_jumps(messages: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Messages whose temperature differs from the sensor's preceding message (0.0 before
    the first) by more than ``threshold``, in the order in which the topic took them in."""
    rows = previous_rows(add_buckets(messages, "ingest_time"), keys=["id"], values=["temperature"], k=1,
                         order=["ingest_time", "topic_partition", "msg_offset"])
    previous = F.coalesce(F.col("_prev1.temperature"), F.lit(0.0))
    return rows.where(F.abs(F.col("temperature") - previous) > threshold).select(
        "topic_partition", "msg_offset", "id", previous.alias("previous"), F.col("temperature").alias("current"))


def topic_jump_alert(spark: SparkSession, folder: str) -> DataFrame:
    """The readings topic is loaded as a stream, invalid messages set aside, and every jump
    of a sensor's temperature published to an output topic; returns what that holds."""
    prepare(spark)
    run = scratch_path(spark, "topic_jump_alert")
    feed = jobs.stream_table(spark, folder, "sensor_feed")
    jobs.run_ingest(feed, f"{run}/typed", f"{run}/quarantine", f"{run}/checkpoint")
    return publish_to_folder(topic_jumps(jobs.typed_table(spark, f"{run}/typed")), f"{run}/alerts")


TOPIC_JUMP_ALERT_SQL = _PARSED + """,
m AS (SELECT DISTINCT topic_partition, msg_offset, ingest_time, pid AS id, ptemp AS current FROM p WHERE valid),
j AS (SELECT *, coalesce(lag(current) OVER (PARTITION BY id ORDER BY ingest_time, topic_partition, msg_offset), 0.0)
             AS previous FROM m)
SELECT topic_partition, msg_offset, id, previous, current FROM j WHERE abs(current - previous) > 10
"""


def hourly_sensor_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly summary kept up by a stream.  Fails if it differs from the batch job's."""
    prepare(spark)
    run = scratch_path(spark, "hourly_sensor_stats_stream")
    jobs.run_hourly_partials(jobs.stream_table(spark, folder, "readings"), f"{run}/hours", f"{run}/checkpoint")
    result = windows.merge_hourly(read_batches(spark, f"{run}/hours"))
    check_hourly(result, windows.hourly_stats(readings(spark, folder)))
    return result


def check_hourly(result: DataFrame, expected: DataFrame) -> None:
    """Raise unless two hourly summaries agree; means may differ by rounding."""
    a, b = F.col("a.avg_temp"), F.col("b.avg_temp")
    same = a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(b)), F.lit(False))
    for name in ("id", "cnt", "n_temp", "min_temp", "max_temp"):
        same = same & F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
    both = result.alias("a").join(expected.alias("b"), ["id", "hour_start"], "full_outer")
    if different := both.where(~same).count():
        raise ValueError(f"{different} hours differ between the stream and the batch summary")


HOURLY_SENSOR_STATS_STREAM_SQL = HOURLY_SENSOR_STATS_SQL
