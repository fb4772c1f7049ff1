"""Keyed upserts: update a stored row per key, insert the rest.

The incoming rows are first reduced to one winner per key (the latest by an order
column), so the store sees one write per key per batch, never one per reading.  Both
forms are safe to repeat: applying the same batch twice leaves the same table.

* :func:`merge_latest` computes the table after the load as a DataFrame (a full outer
  join of the stored table with the winners).
* :func:`upsert_folder` changes a table kept in a folder: each load writes the table's
  next version whole, and :func:`current_table` reads the newest.  Readers of an earlier
  version are not disturbed; versions no longer read can be deleted.
* :func:`upsert_jdbc` stages the winners in a JDBC table and applies one ``MERGE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version"


def latest_per_key(df: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """One row per key: ``value`` of the row with the largest ``order`` tuple."""
    winner = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
    return df.groupBy(key).agg(winner.alias("_w")).select(key, F.col("_w._v").alias(value))


def merge_latest(stored: DataFrame, updates: DataFrame, *, stored_key: str = "sensor",
                 stored_value: str = "temp", key: str = "id", value: str = "temperature",
                 order: str | None = None) -> DataFrame:
    """The stored table after upserting ``updates`` (one row per key).

    With ``order``, a column of both, an update older than the stored row leaves it alone,
    so updates may arrive in any order.
    """
    u = updates.select(F.col(key).alias("_k"), F.col(value).alias("_v"), F.lit(True).alias("_hit"),
                       *([F.col(order).alias("_new_at")] if order else []))
    s = stored.select(F.col(stored_key).alias("_k"), F.col(stored_value).alias("_old"),
                      *([F.col(order).alias("_old_at")] if order else []))
    merged = s.join(u, on="_k", how="full_outer")
    wins = F.col("_hit")
    if order:
        wins = wins & (F.col("_old_at").isNull() | (F.col("_new_at") >= F.col("_old_at")))
    return merged.select(F.col("_k").alias(stored_key),
                         F.when(wins, F.col("_v")).otherwise(F.col("_old")).alias(stored_value),
                         *([F.when(wins, F.col("_new_at")).otherwise(F.col("_old_at")).alias(order)] if order else []))


def create_folder(table: DataFrame, path: str) -> None:
    """Keep ``table`` in folder ``path``, as its version 0."""
    table.write.mode("overwrite").parquet(f"{path}/{VERSION}=0")


def upsert_folder(updates: DataFrame, path: str, version: int, **columns: str) -> None:
    """Load ``updates`` into the table in ``path``, making ``version`` of the one before.

    Repeating a load replaces what its earlier attempt wrote.  ``columns`` are those of
    :func:`merge_latest`.
    """
    before = updates.sparkSession.read.parquet(f"{path}/{VERSION}={version - 1}")
    merge_latest(before, updates, **columns).write.mode("overwrite").parquet(f"{path}/{VERSION}={version}")


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table in ``path``."""
    rows = spark.read.parquet(path)
    newest = rows.agg(F.max(VERSION)).first()[0]
    return rows.where(F.col(VERSION) == newest).drop(VERSION)


def merge_sql(table: str, staging: str, key: str, value: str, quote: str = '"') -> str:
    """A standard SQL ``MERGE`` applying ``staging`` to ``table``.

    Spark creates the staging table with quoted column names, so they are referenced
    quoted (``quote`` is the database's identifier quote); the target's columns are
    used as the caller names them.
    """
    sk, sv = f"{quote}{key}{quote}", f"{quote}{value}{quote}"
    return (f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{sk} "
            f"WHEN MATCHED THEN UPDATE SET {value} = s.{sv} "
            f"WHEN NOT MATCHED THEN INSERT ({key}, {value}) VALUES (s.{sk}, s.{sv})")


def upsert_jdbc(winners: DataFrame, url: str, table: str, *, key: str = "sensor", value: str = "temp",
                staging: str | None = None, properties: dict[str, str] | None = None,
                quote: str = '"', key_type: str = "VARCHAR(255)") -> None:
    """Apply one row per key to a JDBC table: the executors write a staging table in
    bulk, then one ``MERGE`` statement runs in the database.  Re-running after a
    failure is harmless: the staging table is overwritten and the merge sets values
    rather than adding to them.  The staging key column is created as ``key_type`` so
    that it compares with the target's key (a text key would otherwise become a CLOB
    or TEXT column on some databases).  Databases that compare text with trailing
    spaces padded treat ``'a'`` and ``'a '`` as one key; use a binary key type there
    when such keys must stay apart."""
    props = dict(properties or {})
    staging = staging or f"{table}_staging"
    (winners.select(F.col(key), F.col(value)).write.mode("overwrite")
     .option("createTableColumnTypes", f"{key} {key_type}")
     .jdbc(url, staging, properties=props))
    execute_jdbc(winners.sparkSession, url, merge_sql(table, staging, key, value, quote), props)


def execute_jdbc(spark, url: str, statement: str, properties: dict[str, str] | None = None) -> None:
    """Run one statement on a JDBC connection opened by the driver."""
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(statement)
        finally:
            stmt.close()
    finally:
        conn.close()
