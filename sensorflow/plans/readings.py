"""Row-level jobs over readings: projections and named tables, high/low routing, time
columns, data quality, and the user-defined functions.

All of them are narrow (no shuffle) except de-duplication, the quality reports and the
user aggregate, which aggregate partially before their one shuffle.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.udfs import (
    MEAN, hash_code, max_of, partials, register_aggregate, register_hash_code, register_max_temperature, rich_map,
    user_aggregate,
)
from sensorflow.operators import quality, routing
from sensorflow.operators.text import split_lateral
from sensorflow.operators.windows import event_time, processing_time, with_event_time
from sensorflow.plans.common import readings
from sensorflow.session import scratch_path

READINGS_VIEW = "readings"

# --- named table and SQL ------------------------------------------------------------

FILTER_SQL = "SELECT seq, id, temperature FROM {view} WHERE id = 'sensor_1'"


def sensor_filter_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of sensor_1 as ``(seq, id, temperature)``, through the named table.

    The readings are registered as the temporary view ``readings``; the same rows come
    from :func:`sensor_filter_projection_sql`.
    """
    df = readings(spark, folder)
    df.createOrReplaceTempView(READINGS_VIEW)
    return routing.filter_id(spark.table(READINGS_VIEW), "sensor_1", ("seq", "id", "temperature"))


def sensor_filter_projection_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL form of :func:`sensor_filter_projection`."""
    readings(spark, folder).createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(FILTER_SQL.format(view=READINGS_VIEW))


SENSOR_FILTER_PROJECTION_SQL = "SELECT seq, id, temperature FROM readings WHERE id = 'sensor_1'"

# --- routing ------------------------------------------------------------------------


def temperature_split_select(spark: SparkSession, folder: str) -> DataFrame:
    """Readings tagged ``high`` (above 30) or ``low``, both tags selected."""
    return routing.split_select(readings(spark, folder), ("high", "low")).select(
        "seq", "id", "timestamp", "temperature", "tag")


TEMPERATURE_SPLIT_SELECT_SQL = """
SELECT seq, id, timestamp, temperature, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS tag
FROM readings WHERE temperature IS NOT NULL
"""


def temperature_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """High readings on the main output, low ones on the side output, each with its own folder
    and shape; returned as one table read back."""
    main, side = routing.side_output(readings(spark, folder), scratch_path(spark, "temperature_side_output"))
    return main.withColumn("output", F.lit("main")).unionByName(side.withColumn("output", F.lit("side"))).select(
        "seq", "output", "id", "timestamp", "temperature")


TEMPERATURE_SIDE_OUTPUT_SQL = """
SELECT seq, CASE WHEN temperature > 30 THEN 'main' ELSE 'side' END AS output, id, timestamp, temperature
FROM readings WHERE temperature IS NOT NULL
"""


def connect_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """High and low readings merged: warnings with temperature, or a normal status."""
    return routing.connect_warnings(readings(spark, folder))


CONNECT_WARNINGS_SQL = """
SELECT seq, id, CASE WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN temperature > 30 THEN 'high temp warning' ELSE 'normal' END AS status
FROM readings WHERE temperature IS NOT NULL
"""


def high_low_union(spark: SparkSession, folder: str) -> DataFrame:
    """The high stream, the low stream and the whole stream, duplicates kept."""
    return routing.high_low_all(readings(spark, folder))


HIGH_LOW_UNION_SQL = """
SELECT seq, id, timestamp, temperature FROM readings WHERE temperature > 30
UNION ALL SELECT seq, id, timestamp, temperature FROM readings WHERE temperature <= 30
UNION ALL SELECT seq, id, timestamp, temperature FROM readings
"""

# --- time columns -------------------------------------------------------------------


def event_time_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with ``ts``, their event time, declared as event time with a 2 s
    bounded-disorder watermark for downstream windows."""
    df = with_event_time(readings(spark, folder), "2 seconds")
    return df.select("seq", "id", "temperature", "ts")


EVENT_TIME_READINGS_SQL = "SELECT seq, id, temperature, to_timestamp(timestamp) AS ts FROM readings"


def processing_time_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with ``pt``, the wall clock when the job processed them."""
    return processing_time(readings(spark, folder)).select(
        "seq", "id", "timestamp", "temperature", "pt")


# --- data quality -------------------------------------------------------------------


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The first arrival of each distinct (id, timestamp, temperature)."""
    return quality.dedup_first_arrival(readings(spark, folder))


DEDUP_READINGS_SQL = """
SELECT seq, id, timestamp, temperature, arrival_ts FROM readings
QUALIFY row_number() OVER (PARTITION BY id, timestamp, temperature ORDER BY seq) = 1
"""


def duplicate_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: rows, distinct readings and re-delivered copies."""
    return quality.duplicate_report(readings(spark, folder))


DUPLICATE_READING_REPORT_SQL = """
SELECT id, sum(n)::BIGINT AS cnt, count(*) AS distinct_cnt, (sum(n) - count(*))::BIGINT AS copies
FROM (SELECT id, timestamp, temperature, count(*) AS n FROM readings GROUP BY ALL)
GROUP BY id
"""


def arrival_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: arrival delay count, min, max, mean, and rows stamped ahead."""
    return quality.arrival_delays(readings(spark, folder))


ARRIVAL_DELAY_STATS_SQL = """
WITH d AS (SELECT id, epoch_us(arrival_ts) - timestamp * 1000000 AS d FROM readings
           WHERE timestamp IS NOT NULL)
SELECT id, count(*) AS cnt, min(d) / 1e6 AS min_delay_s, max(d) / 1e6 AS max_delay_s,
       CAST(sum(d) AS DOUBLE) / count(*) / 1e6 AS avg_delay_s,
       count(*) FILTER (WHERE d < 0) AS ahead
FROM d GROUP BY id
"""

# --- user-defined functions -----------------------------------------------------------

HASH_FACTOR = 10


def scalar_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with ``hash_code``: the JVM string hash of the id times 10, wrapped to
    32 bits.  Also registered for SQL as ``hash_code(s, factor)``."""
    register_hash_code(spark)
    df = readings(spark, folder)
    return df.select("seq", "id", hash_code("id", HASH_FACTOR).alias("hash_code"))


def scalar_hash_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL form of :func:`scalar_hash`, through the registered function."""
    name = register_hash_code(spark)
    readings(spark, folder).createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(f"SELECT seq, id, {name}(id, {HASH_FACTOR}) AS hash_code FROM {READINGS_VIEW}")


# The UTF-16 code units of the id (characters above the basic plane give a surrogate
# pair), folded with h = (31 h + u) mod 2^32, times the factor, as a signed int.
SCALAR_HASH_SQL = """
WITH u AS (
  SELECT seq, id,
    flatten(list_transform(string_split(id, ''), lambda c:
      CASE WHEN unicode(c) >= 65536
           THEN [55296 + ((unicode(c) - 65536) // 1024), 56320 + ((unicode(c) - 65536) % 1024)]
           ELSE [unicode(c)] END)) AS units
  FROM readings),
h AS (
  SELECT seq, id,
    CASE WHEN id = '' THEN 0::BIGINT
         ELSE list_reduce(units, lambda acc, x: (31 * acc + x) % 4294967296, 0::BIGINT) END AS h
  FROM u)
SELECT seq, id,
  CAST(CASE WHEN (h * 10) % 4294967296 >= 2147483648 THEN (h * 10) % 4294967296 - 4294967296
            ELSE (h * 10) % 4294967296 END AS INTEGER) AS hash_code
FROM h
"""


def split_words_lateral(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading joined to the pieces of its id split on ``_``, with their lengths."""
    df = event_time(readings(spark, folder))
    return split_lateral(df, "id", "_", keep=["seq", "id", "ts"]).select(
        "seq", "pos", "id", "ts", "word", "length")


SPLIT_WORDS_LATERAL_SQL = """
WITH p AS (
  SELECT seq, id, timestamp,
    CASE WHEN id = '' THEN ['']
         WHEN regexp_replace(id, '_+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(id, '_+$', ''), '_') END AS pieces
  FROM readings),
w AS (SELECT seq, id, timestamp, unnest(pieces) AS word, generate_subscripts(pieces, 1) - 1 AS pos FROM p)
SELECT seq, CAST(pos AS INTEGER) AS pos, id, to_timestamp(timestamp) AS ts, word,
       CAST(length(word) + len(regexp_extract_all(word, '[\\x{10000}-\\x{10FFFF}]')) AS INTEGER) AS length
FROM w
"""


def max_temperature_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's highest temperature through the user aggregate ``max_temperature``
    (registered for SQL), applied within each partition first, so a hot sensor is split."""
    register_max_temperature(spark)
    df = readings(spark, folder)
    return user_aggregate(df, ["id"], "temperature", max_of, T.DoubleType(), "max_temp")


def max_temperature_agg_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL form of :func:`max_temperature_agg`."""
    name = register_max_temperature(spark)
    readings(spark, folder).createOrReplaceTempView(READINGS_VIEW)
    return spark.sql(f"SELECT id, {name}(temperature) AS max_temp FROM {READINGS_VIEW} GROUP BY id")


MAX_TEMPERATURE_AGG_SQL = "SELECT id, max(temperature) AS max_temp FROM readings GROUP BY id"


def mean_temperature_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's mean temperature through the user aggregate ``mean_temperature`` in SQL.
    Fails if it differs from the built-in mean by more than rounding."""
    name = register_aggregate(spark, "mean_temperature", MEAN, T.DoubleType())
    df = readings(spark, folder)
    partials(df, ["id"], "temperature", MEAN).createOrReplaceTempView("temperature_partials")
    path = scratch_path(spark, "mean_temperature_agg")  # the means are checked and returned, but worked out once
    spark.sql(f"SELECT id, {name}(temperature) AS mean_temp FROM temperature_partials GROUP BY id").write.parquet(path)
    result = spark.read.schema("id STRING, mean_temp DOUBLE").parquet(path)
    mean, built_in = F.col("mean_temp"), F.col("built_in")
    same = mean.eqNullSafe(built_in) | F.coalesce(F.abs(mean - built_in) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(built_in)), F.lit(False))
    expected = df.groupBy(F.col("id").alias("other")).agg(F.avg("temperature").alias("built_in"))
    both = result.join(expected, F.col("id").eqNullSafe(F.col("other")), "full_outer")
    if differing := both.where(~same).count():
        raise ValueError(f"{differing} sensors have another mean than the built-in function gives")
    return result


MEAN_TEMPERATURE_AGG_SQL = "SELECT id, avg(temperature) AS mean_temp FROM readings GROUP BY id"

NARROW_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts_int", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
])


class NarrowingLog:
    """What one task narrowed; written to the executor's log when the task ends."""

    def __init__(self) -> None:
        self.rows = self.wrapped = 0

    def close(self) -> None:
        logging.getLogger(__name__).warning("narrowed %d timestamps, %d of them wrapped", self.rows, self.wrapped)


def _narrow_batch(batch: pa.RecordBatch, log: NarrowingLog) -> pa.RecordBatch:
    ts = batch.column("timestamp")
    mask = np.asarray(ts.is_null())
    wide = np.asarray(ts.fill_null(0)).astype(np.int64)
    values = wide.astype(np.int32)
    log.rows += len(wide)
    log.wrapped += int((values != wide).sum())
    return pa.RecordBatch.from_arrays(
        [batch.column("seq"), batch.column("id"), pa.array(values, pa.int32(), mask=mask),
         batch.column("temperature")], schema=NARROW_ARROW)


NARROW_ARROW = pa.schema([("seq", pa.int64()), ("id", pa.string()), ("ts_int", pa.int32()),
                          ("temperature", pa.float64())])


def narrow_timestamp_map(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with the timestamp narrowed to a 32-bit int (wrapping), mapped batch by
    batch; each task opens a log of what it narrowed and writes it out at its end."""
    df = readings(spark, folder).select("seq", "id", "timestamp", "temperature")
    return rich_map(df, _narrow_batch, NARROW_SCHEMA, open_fn=NarrowingLog, close_fn=NarrowingLog.close)


NARROW_TIMESTAMP_MAP_SQL = """
SELECT seq, id,
  CAST(CASE WHEN ((timestamp % 4294967296) + 4294967296) % 4294967296 >= 2147483648
            THEN ((timestamp % 4294967296) + 4294967296) % 4294967296 - 4294967296
            ELSE ((timestamp % 4294967296) + 4294967296) % 4294967296 END AS INTEGER) AS ts_int,
  temperature
FROM readings
"""
