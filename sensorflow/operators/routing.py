"""Projections, filters and routing: split and select, side outputs, merging two
streams, and unions.

A reading is *high* when its temperature is strictly above the threshold and *low*
otherwise; exactly the threshold is low, and a reading without temperature is neither.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 30.0
WARNING = "high temp warning"


def tag(temperature: Column | str = "temperature", threshold: float = THRESHOLD) -> Column:
    """``'high'``, ``'low'`` or null (no temperature)."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return F.when(t > threshold, F.lit("high")).when(t.isNotNull(), F.lit("low"))


def split_select(df: DataFrame, select: Sequence[str] = ("high", "low"),
                 threshold: float = THRESHOLD, temperature: str = "temperature") -> DataFrame:
    """Tag rows and keep those whose tag is among ``select``."""
    return (df.withColumn("tag", tag(temperature, threshold))
            .where(F.col("tag").isin(list(select))))


def side_output(df: DataFrame, path: str, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Write high readings to the main output and the others to the side output; returns both.

    The main output has ``(seq, id, timestamp, temperature)``, the side output
    ``(seq, id, temperature, timestamp)``.  The input is read once: all readings are written to a
    folder for each tag, and the low ones are given their own shape from there.
    """
    spark, t = df.sparkSession, tag("temperature", threshold)
    tagged = df.where(t.isNotNull()).select("seq", "id", "timestamp", "temperature", t.alias("tag"))
    tagged.write.partitionBy("tag").parquet(f"{path}/main")
    schema = tagged.schema
    both = spark.read.schema(schema).parquet(f"{path}/main")
    low = both.where("tag = 'low'").select("seq", "id", "temperature", "timestamp")
    low.write.parquet(f"{path}/side")
    return both.where("tag = 'high'").drop("tag"), spark.read.schema(low.schema).parquet(f"{path}/side")


def connect(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two differently shaped inputs into one; missing columns become null."""
    return left.unionByName(right, allowMissingColumns=True)


def connect_warnings(df: DataFrame, threshold: float = THRESHOLD, warning: str = WARNING) -> DataFrame:
    """High readings become ``(seq, id, temperature, warning)``, low ones
    ``(seq, id, null, 'normal')``: the two branches of a split, merged.

    Both branches come from one input, so this is one projection over one scan instead
    of a union of two scans.
    """
    t = tag("temperature", threshold)
    return (df.where(t.isNotNull())
            .select("seq", "id",
                    F.when(t == "high", F.col("temperature")).alias("temperature"),
                    F.when(t == "high", F.lit(warning)).otherwise(F.lit("normal")).alias("status")))


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate same-shaped frames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, frames)


def high_low_all(df: DataFrame, threshold: float = THRESHOLD,
                 columns: Sequence[str] = ("seq", "id", "timestamp", "temperature")) -> DataFrame:
    """The union of the high rows, the low rows and all rows.

    Equal to ``union_all(high, low, df)``, but produced from one scan: every row with a
    temperature is emitted twice (its branch and the whole stream), the rest once.
    """
    t = tag("temperature", threshold)
    copies = F.when(t.isNull(), F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(2)))
    return df.select(*columns, F.explode(copies).alias("_copy")).drop("_copy")


def filter_id(df: DataFrame, sensor: str = "sensor_1", columns: Sequence[str] = ("seq", "id", "temperature")) -> DataFrame:
    """Rows of one sensor (exact match), projected."""
    return df.where(F.col("id") == sensor).select(*columns)


def rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Expose a frame under new field names, in the mapping's order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
