"""Token ids in binary shards with keyed access.

A shard is a pair of files.  ``<name>.ids`` holds the ids of its documents one after another,
little-endian and unsigned, in ascending key order.  ``<name>.idx`` holds a minimal perfect
hash of the keys and, at the slot that the hash gives a key, a fingerprint of the key and
where its ids lie.  So a key is found in constant time, and a key that was never stored is
refused by its fingerprint (but for one in four billion).

The hash is a cascade of bit arrays.  A key that is alone at its position in a level sets
the bit there; keys that collide go on to the next level.  The slot is the number of bits
set before the key's own.

Shards are split by ranges of the key, so a row per shard (its first key, path and number
of ids) tells where any key lies.  Files get names of their own in each attempt of a task,
and only those of finished attempts are listed, so lost executors leave no half shards.

Null texts are stored as the end id alone, and null keys under ``NO_KEY``.  Rows that repeat
a key are stored each and found together.  An empty table gives no shards.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import tables
from sensorflow.llm.words import encoder
from sensorflow.session import scratch_path

END_ID = 2
NO_KEY = -(1 << 63)
ROWS_PER_READ = 256
WIDTH = "<u2"  # so a vocabulary can have 65,536 ids
SHARD_SCHEMA = "path string, first_key long, documents long, tokens long"


def mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """Well-mixed 64-bit hashes of unsigned 64-bit keys, other ones for each salt."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps each of a set of distinct keys to a slot of its own, from 0 without gaps."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes  # the bits of all levels, and the words in each
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            size = len(keys) // 48 + 1
            at = mix(keys, len(levels)) % np.uint64(64 * size)
            alone = np.bincount(at.astype(np.int64), minlength=64 * size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at.astype(np.int64)]]
        return cls(np.concatenate(levels or [np.zeros(0, "<u8")]), np.array([len(x) for x in levels], np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for keys outside the set."""
        found, first, open_ = np.full(len(keys), -1), 0, np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            at = mix(keys[open_], level) % np.uint64(64 * size)
            word, bit = (at >> np.uint64(6)).astype(np.int64) + first, at & np.uint64(63)
            hit = self.words[word] >> bit & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            open_, first = open_[~hit], first + size
        return found


def write_shard(folder: str, rows: Iterator[tuple[int, bytes]]) -> tuple[str, int, int, int] | None:
    """Write (key, packed ids) rows, sorted by key, as one shard; its row of the shard list."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{path}/{uuid.uuid4().hex}"
    keys, ends = [], [0]
    with store.open_output_stream(f"{name}.ids") as out:
        for key, ids in rows:
            out.write(np.frombuffer(ids, "<u4").astype(WIDTH).tobytes())
            keys.append(key)
            ends.append(ends[-1] + len(ids) // 4)
    if not keys:
        return None
    distinct, first, copies = np.unique(np.array(keys, np.int64), return_index=True, return_counts=True)
    index = PerfectHash.build(distinct.view(np.uint64))
    order = np.argsort(index.slots(distinct.view(np.uint64)))
    packed = io.BytesIO()
    np.savez(packed, words=index.words, sizes=index.sizes, row=first[order], copies=copies[order],
             fingerprints=(mix(distinct.view(np.uint64), -2) >> np.uint64(32)).astype("<u4")[order],
             ends=np.array(ends, np.int64))
    with store.open_output_stream(f"{name}.idx") as out:
        out.write(packed.getvalue())
    return f"{folder}/{name.rpartition('/')[2]}", keys[0], len(keys), ends[-1]


class Shard:
    """Keyed access to a written shard."""

    def __init__(self, location: str):
        store, path = fs.FileSystem.from_uri(location)
        with store.open_input_stream(f"{path}.idx") as file:
            index = np.load(io.BytesIO(file.read()))
            self.row, self.copies, self.fingerprints, self.ends = (
                index[name] for name in ("row", "copies", "fingerprints", "ends"))
            self.hash = PerfectHash(index["words"], index["sizes"])
        self.ids = store.open_input_file(f"{path}.ids")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its first row in the shard, and how many rows it has: 0 if none."""
        keys = keys.view(np.uint64)
        slots = self.hash.slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == (mix(keys[known], -2) >> np.uint64(32)).astype("<u4")
        return np.where(known, self.row[slots], 0), np.where(known, self.copies[slots], 0)

    def read(self, row: int, rows: int = 1) -> np.ndarray:
        """The ids of one row, or of several that follow one another."""
        size = np.dtype(WIDTH).itemsize
        first, last = int(self.ends[row]), int(self.ends[row + rows])
        return np.frombuffer(self.ids.read_at((last - first) * size, first * size), WIDTH)

    def read_all(self, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Key, first position and ids of every stored row of sorted ``keys``.

        Rows that follow one another in the shard are fetched by one read.
        """
        first, copies = self.find(keys)
        row = np.repeat(first, copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        key = np.repeat(keys, copies)
        runs = np.flatnonzero(np.diff(row, prepend=-2) != 1) if len(row) else row
        for a, b in zip(runs.tolist(), [*runs[1:].tolist(), len(row)]):
            for c in range(a, b, ROWS_PER_READ):
                d = min(b, c + ROWS_PER_READ)
                ids, ends = self.read(row[c], d - c).astype("<u4"), self.ends[row[c]:row[c] + d - c + 1].tolist()
                for one, start, end in zip(key[c:d].tolist(), ends, ends[1:]):
                    yield one, start, ids[start - ends[0]:end - ends[0]]


def write(docs: DataFrame, folder: str, model: bytes, key: str = "doc_id", text: str = "text",
          end_id: int = END_ID) -> DataFrame:
    """Encode every text, write the shards below ``folder`` and return the list of shards.

    Raises an error if the vocabulary has ids that are too large for the shards.
    """
    tokenizer = json.loads(model)
    largest = max(end_id, *tokenizer["model"]["vocab"].values(), *(token["id"] for token in tokenizer.get("added_tokens", ())))
    if largest > np.iinfo(WIDTH).max:
        raise ValueError(f"id {largest} doesn't fit into the {np.dtype(WIDTH).itemsize} bytes that a shard has for each id")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(sent.value).packed
        rows = ((doc_id.as_py(), encode(words.as_py()) + end)
                for batch in batches for doc_id, words in zip(*batch.columns))
        if shard := write_shard(folder, rows):
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in shard],
                                             names=["path", "first_key", "documents", "tokens"])

    keyed = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text))
    return tables.stored(keyed.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, SHARD_SCHEMA),
                         "token-shards")


def look_up(keys: DataFrame, shards: DataFrame) -> DataFrame:
    """Fetch the stored ids of every key (one long column) and describe them.

    Returns doc_id, start (the number of ids stored before), n_tokens and ids_crc32, with a
    row for each stored row of a key and none for keys that are not stored.  The list of
    shards has a row per file, so the driver holds it.
    """
    listed = sorted((row.first_key, row.path, row.tokens) for row in shards.collect())
    firsts, paths = [x[0] for x in listed], [x[1] for x in listed]
    starts = np.cumsum([0, *(x[2] for x in listed)]).tolist()

    @F.arrow_udf("int")
    def shard_of(column: pa.Array) -> pa.Array:
        return pa.array([bisect_right(firsts, x) - 1 for x in column.to_pylist()], pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = None, None
        for batch in batches:
            key, at = (column.to_numpy() for column in batch.columns)
            for one in np.unique(at).tolist():
                if one != number:
                    number, shard = one, Shard(paths[one])
                rows = [(None if doc_id == NO_KEY else doc_id, starts[one] + start, len(ids), zlib.crc32(ids))
                        for doc_id, start, ids in shard.read_all(key[at == one])]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])

    asked = keys.toDF("key").withColumn("shard", shard_of("key")).where("shard >= 0")
    # a number given is kept, so that the few keys are not merged into one task that reads all shards
    return asked.repartition(max(1, len(paths)), "shard").sortWithinPartitions("shard", "key").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents, then fetch each document's by its key."""
    docs = tables.read(spark, folder, "documents")
    shards = write(docs, scratch_path(spark, "token-files"), tables.tokenizer_file("word_bpe_49k.json"))
    return look_up(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY))).distinct(), shards)
