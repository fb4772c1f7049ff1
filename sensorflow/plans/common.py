"""Shared loading for the jobs: session settings and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.session import prepare
from sensorflow.sources.tables import load_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with its declared schema, on a UTC session."""
    prepare(spark)
    return load_table(spark, folder, name)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "readings")
