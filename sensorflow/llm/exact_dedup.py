"""Exact duplicates of whole texts by two passes over a Bloom filter.

Texts are equal when they are identical after each run of ASCII white space is replaced by
one space.  The first pass enters the hash of every row into a filter that remembers, slot
by slot, whether it was hit once or more often.  The second pass asks the filter about
every row: a row with a slot that was hit only once has no copy and passes straight
through; only the others, possibly repeated, are shuffled and compared exactly.

The filter is made of blocks, each filled by one task from the hashes that belong to it, so the
driver receives the finished filter once, whatever the number of tasks.  It has 8 slots a row, up
to ``MOST_SLOTS``.  Larger tables are cut into ranges of the hash, and each range gets a filter of
its own.  Their rows are stored in the order of the hash, so that a range reads little else.

Null texts count as empty.  An empty table gives an empty result.  Repeated rows are copies
like any others.  Other columns are carried along and never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import tables

MOST_SLOTS = 1 << 30  # 128 MB
SLOTS_PER_ROW = 8
PROBES = 4
BLOCK = 1 << 18
KEYS_AT_ONCE = 1 << 20


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with white space evened out, in lower-case hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _slots(keys: np.ndarray, size: int, block: int = BLOCK) -> np.ndarray:
    """The slots of each key, one row per probe, all in one block; both sizes are powers of two."""
    keys = keys.view(np.uint64)
    within = np.uint64(min(size, block) - 1)
    step = (keys >> np.uint64(32)) | np.uint64(1)
    probes = np.arange(PROBES, dtype=np.uint64)[:, None]
    return (keys & np.uint64(size - 1) & ~within) | ((keys + probes * step) & within)


def _hit(plane: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (plane[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _set(plane: np.ndarray, slots: np.ndarray) -> None:
    np.bitwise_or.at(plane, slots >> np.uint64(3), np.uint8(1) << (slots & np.uint64(7)).astype(np.uint8))


def repeated_slots(keys: DataFrame, size: int) -> bytes:
    """First pass: the bit plane of slots that rows of ``keys`` (one long column) hit twice."""
    block = min(size, BLOCK)

    def twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send on no key more than twice at a time, however many rows have it."""
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy())
            if sum(map(len, held)) >= KEYS_AT_ONCE:
                yield from sent(held)
                held = []
        if held:
            yield from sent(held)

    def sent(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        distinct, counts = np.unique(np.concatenate(held), return_counts=True)
        found = np.repeat(distinct, np.minimum(counts, 2))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(found.view(np.uint64) % np.uint64(size) // np.uint64(block)).cast("int64")],
                                         names=["key", "block"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One block after another, as rows are sorted by block."""
        now, once, again = None, None, None
        for batch in batches:
            keys_, blocks = (column.to_numpy() for column in batch.columns)
            for one in np.unique(blocks).tolist():
                if one != now:
                    if now is not None:
                        yield pa.RecordBatch.from_pydict({"block": [now], "again": [again.tobytes()]})
                    now, (once, again) = one, np.zeros((2, block >> 3), np.uint8)
                slots, hits = np.unique(_slots(keys_[blocks == one], size, block) % np.uint64(block), return_counts=True)
                _set(again, slots[(hits > 1) | _hit(once, slots)])
                _set(once, slots)
        if now is not None:
            yield pa.RecordBatch.from_pydict({"block": [now], "again": [again.tobytes()]})

    dealt = keys.mapInArrow(twice, "key long, block long").repartition("block").sortWithinPartitions("block")
    found = {row.block: row.again for row in dealt.mapInArrow(fill, "block long, again binary").collect()}
    return b"".join(bytes(found.get(number, bytes(block >> 3))) for number in range(size // block))


def possibly_repeated(keys: DataFrame) -> list[tuple[Column, Column]]:
    """A filter for each range of the hashes ``key``: which rows it covers, and which of these may
    have a copy.  A row for which it says no has none."""
    rows, block = keys.count(), BLOCK
    ranges = -(-rows * SLOTS_PER_ROW // MOST_SLOTS) or 1
    size = min(MOST_SLOTS, 1 << max(10, (SLOTS_PER_ROW * rows // ranges).bit_length()))
    ends = [(number << 64) // ranges - (1 << 63) for number in range(ranges + 1)]

    def asked(low: int, high: int) -> tuple[Column, Column]:
        covered = F.col("key").between(low, high - 1)
        plane = keys.sparkSession.sparkContext.broadcast(repeated_slots(keys.where(covered), size))

        @F.pandas_udf("boolean")
        def maybe(key: pd.Series) -> pd.Series:
            return pd.Series(_hit(np.frombuffer(plane.value, np.uint8), _slots(key.to_numpy(np.int64), size, block)).all(axis=0))

        return covered, maybe("key")

    return [asked(low, high) for low, high in zip(ends, ends[1:])]


def parted(rows: DataFrame, filters: list[tuple[Column, Column]]) -> tuple[DataFrame, DataFrame]:
    """Second pass: ``rows`` without a copy, and those that may have one."""
    if len(filters) > 1:
        rows = tables.stored(rows.sortWithinPartitions("key"), "rows-by-hash")
    return tuple(reduce(DataFrame.unionByName, [rows.where(covered).where(maybe == wanted) for covered, maybe in filters])
                 for wanted in (False, True))


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Returns doc_id, keep_id (the smallest key of the group; null keys come last), group_size,
    kept and text_sha256.  Of rows that share both text and key, each is listed as kept.
    """
    digests = docs.select(F.col(key).alias("doc_id"), text_digest(F.col(text)).alias("text_sha256"))
    digests = tables.stored(digests.withColumn("key", F.xxhash64("text_sha256")).sortWithinPartitions("key"), "digests")
    single, repeated = parted(digests, possibly_repeated(digests.select("key")))
    groups = repeated.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    alone = single.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    compared = repeated.drop("key").join(tables.stored(groups, "copy-groups"), "text_sha256")
    return alone.unionByName(compared).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: that with the smallest key.

    Columns keep their names and order.  Rows that cannot have a copy are not shuffled; of
    the others each task sends on one row per text.
    """
    row = docs.select(F.struct("*").alias("row"), text_digest(F.col(text)).alias("digest")).withColumn("key", F.xxhash64("digest"))
    keys = tables.stored(row.select("key").sortWithinPartitions("key"), "text-hashes")
    single, repeated = parted(row, possibly_repeated(keys))
    first = F.min_by("row", F.struct(F.col(f"row.`{key}`").isNull(), F.col(f"row.`{key}`")))
    return single.select("row.*").unionByName(repeated.groupBy("digest").agg(first.alias("row")).select("row.*"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document."""
    return copy_groups(tables.read(spark, folder, "documents"))
