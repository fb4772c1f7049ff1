"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A text's words are runs without ASCII white space, A-Z in lower case.  Each run of
``shingle`` words is hashed, and a bit of the 64-bit fingerprint is set when it is set in
over half of the hashes.  Texts whose fingerprints differ in at most ``distance`` bits are
linked, and so are texts joined by a chain of links.

Links are found between distinct fingerprints only.  Three forests of vantage-point trees
each cover a third of the bits, so two fingerprints that differ in at most four bits differ
in at most one bit of some third.  A third is cut into bands, and a fingerprint's distances
to the vantage point in each band name its shard.  By the triangle inequality those
distances differ by no more than the fingerprints do, so a fingerprint is looked up in its
own shard and in the shards that lie one step across a boundary, and all others are pruned.
Inside a shard, a vantage-point tree over whole fingerprints finds the exact pairs.  The
more fingerprints there are, the narrower the bands and the more shards.

Null and blank texts have fingerprint zero, which is linked like any other.  An empty table
gives an empty result.  Repeated rows share a fingerprint and so a component.  Different texts may share a key,
as in tables merged from several sources: links run between fingerprints, not keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import tables
from sensorflow.llm.components import connected_components

SHINGLE = 4
DISTANCE = 4
SEED = 42
THIRDS = ((0, 21), (21, 21), (42, 22))
VANTAGE = np.uint64(0x9E3779B97F4A7C15)  # any point serves; this one has mixed bits
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20
TEXT_HASH = "_text_hash"


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text, as an unsigned 64-bit integer."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-shingle].tolist()]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    set_bits = np.zeros(64, np.int64)
    for first in range(0, len(stops), HASHES_AT_ONCE):
        part = slice(first, first + HASHES_AT_ONCE)
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts[part], stops[part])])
        set_bits += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(stops)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                 carried: tuple[str, ...] = ()) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit integer) of every text, and the ``carried`` columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), *batch.columns[2:]],
                                             names=["doc_id", "fingerprint", *carried])

    kinds = dict(docs.dtypes)
    return docs.select(key, text, *carried).mapInArrow(
        run, ", ".join([f"doc_id {kinds[key]}", "fingerprint long", *(f"{name} {kinds[name]}" for name in carried)]))


def band_width(points: int) -> int:
    """Bits per band: narrower for more fingerprints, to keep shards at a few hundred."""
    return 7 if points < 50_000 else 3 if points < 2_000_000 else 1


def rings(points: np.ndarray, third: tuple[int, int], width: int) -> np.ndarray:
    """Distances of each fingerprint to the vantage point in every band of a third."""
    first, size = third
    apart = points ^ VANTAGE
    return np.array([np.bitwise_count(apart >> np.uint64(at) & np.uint64((1 << min(width, first + size - at)) - 1))
                     for at in range(first, first + size, width)], np.uint64)


def shards(points: DataFrame, width: int) -> DataFrame:
    """The shards of ``points`` (node, fingerprint): one home row per third, and a visitor row
    for each shard one step further out in one band.

    Of two fingerprints on either side of a boundary, the inner one visits the outer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, value = (batch.column(i).to_numpy() for i in (0, 1))
            for number, third in enumerate(THIRDS):
                ring = rings(value.view(np.uint64), third, width)
                scale = np.uint64(width + 1) ** np.arange(len(ring), dtype=np.uint64)[:, None]
                home = (ring * scale).sum(axis=0, dtype=np.uint64)
                looks = [(False, home, slice(None))]
                for band, step in enumerate(scale[:, 0]):
                    inner = ring[band] < min(width, third[1] - band * width)
                    looks.append((True, home[inner] + step, inner))
                for visitor, shard, rows in looks:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((shard * np.uint64(3) + np.uint64(number)).view(np.int64)),
                         pa.array(np.full(len(shard), visitor)), pa.array(node[rows]), pa.array(value[rows])],
                        names=["shard", "visitor", "node", "fingerprint"])

    return points.mapInArrow(run, "shard long, visitor boolean, node long, fingerprint long")


class Groups:
    """Connected groups of numbered points, merged a batch of pairs at a time."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.root[left], self.root[right]
            open_ = a != b
            if not open_.any():
                return
            left, right, a, b = left[open_], right[open_], a[open_], b[open_]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (above := self.root[self.root]).tolist() != self.root.tolist():
                self.root = above


def near_pairs(points: np.ndarray, asked: np.ndarray, among: np.ndarray,
               distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of numbers (of ``asked``, of ``among``) whose fingerprints are within ``distance``.

    Splits ``among`` at its median distance to a vantage point.  What is asked for goes only
    where the triangle inequality lets a partner be.
    """
    stack = [(asked, among)]
    while stack:
        asked, among = stack.pop()
        if not len(asked) or not len(among):
            continue
        if len(among) > 64 and len(asked) * len(among) > PAIRS_AT_ONCE >> 4:
            vantage = points[among[len(among) // 2]]
            near, far = (np.bitwise_count(points[x] ^ vantage).astype(np.int64) for x in (among, asked))
            middle = int(np.median(near))
            inner = near <= middle
            if not inner.all():
                stack += [(asked[far <= middle + distance], among[inner]),
                          (asked[far > middle - distance], among[~inner])]
                continue
        step = max(1, PAIRS_AT_ONCE // len(among))
        for first in range(0, len(asked), step):
            part = asked[first:first + step]
            i, j = np.nonzero(np.bitwise_count(points[part][:, None] ^ points[among][None, :]) <= distance)
            yield part[i], among[j]


def shard_links(rows: DataFrame, distance: int) -> DataFrame:
    """Links between nodes of each shard, enough to connect what is connected in it."""

    def links(nodes: np.ndarray, points: np.ndarray, visitor: np.ndarray) -> pa.RecordBatch | None:
        if len(nodes) < 2 or visitor.all():
            return None
        groups, numbers = Groups(len(nodes)), np.arange(len(nodes))
        for pair in near_pairs(points.view(np.uint64), numbers, numbers[~visitor], distance):
            groups.join(*pair)
        tied = groups.root != numbers
        return pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[groups.root[tied]])],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def close() -> Iterator[pa.RecordBatch]:
            if held and (found := links(*(np.concatenate(x) for x in zip(*held)))):
                yield found
            held.clear()

        last = None
        for batch in batches:
            shard, visitor, node, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cuts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1).tolist(), len(shard)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    if shard[a] != last:
                        yield from close()
                    last = shard[a]
                    held.append((node[a:b], value[a:b], visitor[a:b]))
        yield from close()

    return rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id: the smallest key that links reach.

    ``key`` is an integer; ``distance`` is at most 5, so that one of three parts differs in
    at most one bit.
    """
    if not 0 <= distance <= 5:
        raise ValueError("distance must lie between 0 and 5")
    found = tables.stored(fingerprints(docs, key, text, shingle), "fingerprints")
    return found.join(components(found, distance), "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def components(found: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """For each fingerprint in ``found`` (doc_id, fingerprint): its component's smallest fingerprint,
    as ``root``, and smallest key, as ``component_id``."""
    points = tables.stored(found.groupBy("fingerprint").agg(F.min(F.col("doc_id").cast("long")).alias("least"))
                           .select(F.col("fingerprint").alias("node"), "fingerprint", "least"), "points")
    links = tables.stored(shard_links(shards(points.drop("least"), band_width(points.count())), distance).distinct(), "links")
    reached = connected_components(links).withColumnRenamed("component_id", "root")
    rooted = tables.stored(points.join(reached, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("root"), "least"), "roots")
    least = tables.stored(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "least-keys")
    return tables.stored(rooted.drop("least").join(least, "root"), "groups")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component: one with the smallest key.

    Rows are told apart by key and text, so a text is not lost when another one has its key.
    """
    found = tables.stored(fingerprints(docs.withColumn(TEXT_HASH, F.xxhash64(text)), key, text, carried=(TEXT_HASH,)), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", TEXT_HASH)
    first = found.join(components(found).select("fingerprint", "root"), "fingerprint").groupBy("root").agg(F.min(row).alias("row"))
    first = first.select(F.col("row.doc_id").alias("first_id"), F.col(f"row.{TEXT_HASH}").alias("first_hash"))
    counted = found.groupBy("doc_id", TEXT_HASH).agg(F.count("*").alias("copies"))
    extra = tables.stored(counted.join(
        first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col(TEXT_HASH) == F.col("first_hash")), "left").select(
        F.col("doc_id").alias("extra_id"), F.col(TEXT_HASH).alias("extra_hash"), F.col("first_hash").isNotNull().alias("first"), "copies")
        .where("not first or copies > 1"), "near-duplicates")
    same = docs[key].eqNullSafe(F.col("extra_id")) & (F.xxhash64(docs[text]) == F.col("extra_hash"))
    single = docs.join(extra, same, "left_anti")
    repeated = extra.where("first")
    return single if repeated.isEmpty() else single.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([key, text]))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicates of every document."""
    return near_duplicates(tables.read(spark, folder, "documents"))
