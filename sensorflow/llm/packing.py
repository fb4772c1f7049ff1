"""Packing documents into sequences of bounded length with as few sequences as possible.

Best-fit packing by large-item matching.  At most two documents above a third of the
capacity fit into one sequence, so those are matched greedily, the longest first and each
with the longest partner that still fits.  The smaller ones, longest first, then go into
the tightest gap that takes them.

Lengths are whole numbers up to the capacity, so how many documents have each length says
all that the packing needs: a table of at most ``capacity`` rows, whatever the corpus.  The
driver packs those counts into runs of equally filled sequences, and every task then reads
off where each of its pieces goes, by the piece's rank among those of its length.

Null and blank texts are packed as a lone end id.  An empty table gives an empty result.
Repeated rows are packed each.  Only texts longer than the capacity are cut, and all their
pieces are packed.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm import tables
from sensorflow.llm.words import encoder

CAPACITY = 2048
END_ID = 0
RANK_BITS = 44


class Run(NamedTuple):
    """Neighbouring sequences that are filled alike."""
    first: int
    count: int


class Placement(NamedTuple):
    """Where the pieces of one length go, from a rank on: ``each`` per sequence, side by side."""
    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Pack ``counts[length]`` pieces of every length into sequences of ``capacity``."""
    placed: list[Placement] = []
    ranks: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[Run]] = defaultdict(list)
    left = dict(counts)
    sequences = 0

    def put(length: int, run: Run, each: int, gap: int) -> None:
        placed.append(Placement(length, ranks[length], run.first, each, capacity - gap))
        ranks[length] += run.count * each
        left[length] -= run.count * each

    def open_run(count: int) -> Run:
        nonlocal sequences
        sequences += count
        return Run(sequences - count, count)

    large = [length for length in sorted(counts, reverse=True) if 3 * length > capacity]
    for length in large:
        for partner in (x for x in large if x <= min(length, capacity - length)):
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if pairs > 0:
                run = open_run(pairs)
                if partner == length:
                    put(length, run, 2, capacity)
                else:
                    put(length, run, 1, capacity)
                    put(partner, run, 1, capacity - length)
                gaps[capacity - length - partner].append(run)
        if left[length]:
            run = open_run(left[length])
            put(length, run, 1, capacity)
            gaps[capacity - length].append(run)

    for length in (x for x in sorted(counts, reverse=True) if 3 * x <= capacity):
        for gap in range(length, capacity):
            each = gap // length
            while left[length] and gaps[gap]:
                run = gaps[gap].pop()
                full = min(run.count, left[length] // each)
                if full:
                    put(length, Run(run.first, full), each, gap)
                    gaps[gap - each * length].append(Run(run.first, full))
                elif left[length]:
                    full, rest = 1, left[length]
                    put(length, Run(run.first, 1), rest, gap)
                    gaps[gap - rest * length].append(Run(run.first, 1))
                if full < run.count:
                    gaps[gap].append(Run(run.first + full, run.count - full))
        each = capacity // length
        if left[length] >= each:
            run = open_run(left[length] // each)
            put(length, run, each, capacity)
            gaps[capacity - each * length].append(run)
        if left[length]:
            rest, run = left[length], open_run(1)
            put(length, run, rest, capacity)
            gaps[capacity - rest * length].append(run)
    return placed


def cut_texts(docs: DataFrame, model: bytes, capacity: int = CAPACITY, end_id: int = END_ID,
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every text's ids: doc_id, piece, start, length, ids_crc32, and the task
    that cut it with the piece's rank among those of its length there."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(sent.value).packed
        task, ranks = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(words.as_py()) + end
                for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[first:first + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, first // 4, length, zlib.crc32(part), task, int(ranks[length])))
                    ranks[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), [batch.schema.field(0).type, *kinds])],
                    names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return docs.select(F.col(key), F.col(text)).mapInArrow(
        cut, f"doc_id {dict(docs.dtypes)[key]}, piece int, start long, length long, ids_crc32 long, task int, task_rank long")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, a stored table as ``cut_texts`` returns it."""
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    counts = {row.length: row.pieces for row in
              per_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    placements = sorted(plan(counts, capacity))
    sent = pieces.sparkSession.sparkContext.broadcast(
        np.array(placements or [(0, 0, 0, 1, 0)], np.int64).T)
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("task")) - F.col("pieces")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, each, offsets = sent.value
        keys = (lengths << RANK_BITS) + ranks
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            at = np.searchsorted(keys, (length << RANK_BITS) + rank, side="right") - 1
            nth = rank - ranks[at]
            columns = [*batch.columns[:-1], pa.array(sequences[at] + nth // each[at]),
                       pa.array(offsets[at] + nth % each[at] * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = pieces.join(per_task.select("task", "length", before.alias("before")), ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("task_rank")).alias("rank"))
    return ranked.mapInArrow(place, ", ".join(
        f"{name} {kind}" for name, kind in ranked.dtypes[:-1]) + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize whole documents and pack them; one row per piece with its place."""
    model = tables.tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    return pack(tables.stored(cut_texts(docs, model), "pieces"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in sequences of at most 2048 tokens."""
    return pack_documents(tables.read(spark, folder, "documents"))
