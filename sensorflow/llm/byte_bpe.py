"""Byte-level byte-pair encoding from a file of token ranks, and its decoding.

A text is cut by a split pattern, and each match is encoded by itself: of all neighbouring
tokens, the leftmost pair with the lowest rank is merged, again and again.  A segment tree
over the byte positions of a match keeps that pair at its root, so a merge costs a few
updates of logarithmic length, also in a match of a megabyte.

Null texts count as empty and have no ids.  An empty table gives an empty result; repeated
rows are encoded each.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import tables
from sensorflow.llm.kept import kept

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_MATCHES = 700_000  # kept per worker
LONGEST_KEPT = 64


def codec(ranks_file: bytes) -> "ByteBpe":
    """This worker's codec for a file of ranks."""
    return kept(("bytes", hash(ranks_file)), lambda: ByteBpe(ranks_file))


class ByteBpe:
    """Encodes texts by token ranks; a token's id is its rank."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.matches = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``, packed as little-endian unsigned 32-bit integers."""
        matches = self.matches(text or "")
        try:
            return b"".join(map(self.known.__getitem__, matches))
        except KeyError:
            pass
        known, ids = self.known, []
        for match in matches:
            found = known.get(match)
            if found is None:
                found = np.array(self.merge(match.encode("utf-8")), "<u4").tobytes()
                if len(match) <= LONGEST_KEPT:
                    if len(known) >= MOST_MATCHES:
                        known.clear()
                    known[match] = found
            ids.append(found)
        return b"".join(ids)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one match.

        A leaf of the tree stands for the pair whose left token starts at that byte, and
        holds rank * leaves + position, so the least value is the leftmost lowest pair.
        """
        rank_of = self.ranks.get
        if (whole := rank_of(piece)) is not None:
            return [whole]
        size = len(piece)
        leaves = 1 << (size - 1).bit_length()
        none = len(self.ranks) * leaves << 1
        tree = [none] * (2 * leaves)
        for at in range(size - 1):
            if (rank := rank_of(piece[at:at + 2])) is not None:
                tree[leaves + at] = rank * leaves + at
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        end = list(range(1, size + 1))
        before = list(range(-1, size - 1))

        def update(at: int, pair: bytes | None) -> None:
            rank = None if pair is None else rank_of(pair)
            node, value = leaves + at, none if rank is None else rank * leaves + at
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                value = value if value < other else other
                if tree[node] == value:
                    return
                tree[node] = value

        while tree[1] < none:
            at = tree[1] & (leaves - 1)
            right = end[at]
            stop = end[at] = end[right]
            update(right, None)
            if stop < size:
                before[stop] = at
                update(at, piece[at:end[stop]])
            else:
                update(at, None)
            if before[at] >= 0:
                update(before[at], piece[before[at]:stop])
        ids, at = [], 0
        while at < size:
            ids.append(rank_of(piece[at:end[at]]))
            at = end[at]
        return ids


def encode_texts(docs: DataFrame, ranks_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids of every text as packed bytes (``ids``), and the bytes they decode to (``decoded``)."""
    return _coded(docs, ranks_file, key, text, "ids binary, decoded binary", lambda ids, back: (ids, back))


def digest_texts(docs: DataFrame, ranks_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text the number of ids, and SHA-256 digests of the packed ids and of the decoded bytes."""
    return _coded(docs, ranks_file, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                  lambda ids, back: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back).hexdigest()))


def _coded(docs: DataFrame, ranks_file: bytes, key: str, text: str, schema: str, result) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(ranks_file)
    names = ["doc_id", *(column.split()[0] for column in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(sent.value)
        for batch in batches:
            rows = []
            for words in batch.column(1):
                ids = bpe.encode(words.as_py())
                rows.append(result(ids, bpe.decode(ids)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=names)

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, f"doc_id {dict(docs.dtypes)[key]}, {schema}")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    return digest_texts(tables.read(spark, folder, "documents"),
                        tables.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
