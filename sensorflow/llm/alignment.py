"""How the tokens of two tokenizers line up in the same texts.

Tokenizer A is byte-level, B works on word pieces.  Where a token of A and one of B end at the
same byte, the text is cut into groups; where their bytes overlap, the two are linked.  The
count of a pair of ids is the number of documents that hold it linked, so it tells which ids
of B stand in for an id of A.

Equal texts are brought together first, and each distinct text is tokenised and aligned once,
with the number of its documents as its weight.  Texts are taken in chunks of bounded size; a
chunk asks once for the count of each pair that it holds, so neither texts nor all pairs
travel.  At last the measures of each text are joined to its documents.

A text has no tokens, and all its measures are zero, if it is null or empty or if either
tokenizer doesn't give back its bytes.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import tables
from sensorflow.llm.kept import kept

# how the byte-level vocabulary splits a text before it merges bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"  # stands for a space in the pieces of B
PAIRS_PER_CHUNK = 1 << 20
TEXTS_AT_ONCE = 64

MEASURES = "n_a long, n_b long, n_groups long, n_links long"
ALIGNED = f"chunk string, digest string, {MEASURES}, groups_sha256 string, places array<int>, times array<int>, pairs array<long>, pair_docs array<long>"
MEASURED = f"digest string, {MEASURES}, n_best long, count_sum long, groups_sha256 string"


NO_TOKENS = (0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))


class Aligner:
    """Two tokenizers, with the length in bytes and the printed form of each of their ids."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [token for token, _ in sorted(tokens.items(), key=lambda item: item[1])]
        self.bytes_b = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode("utf-8")
                        for i in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(i)]]
        self.size_a, self.size_b = (np.array([len(token) for token in side]) for side in (self.bytes_a, self.bytes_b))
        # an id is followed by a comma, or by the mark that ends its side of a group
        self.printed_a, self.printed_b = (np.array([[f"{i}{end}".encode() for end in ("," + mark)] for i in range(len(side))], object)
                                          for side, mark in ((self.bytes_a, "|"), (self.bytes_b, ";")))

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text the number of tokens of A and B, of groups and of links, the digest of the
        groups, the distinct pairs of its links as ``a << 32 | b``, and how often it has each."""
        ids_b = self.b.encode(texts, num_threads=1)
        for text, b in zip(texts, ids_b):
            whole = f" {text}".encode("utf-8")
            a = self.a.encode_ordinary(f" {text}")
            if not text or any(b"".join(map(side.__getitem__, ids)) != whole for side, ids in ((self.bytes_a, a), (self.bytes_b, b))):
                yield NO_TOKENS
                continue
            a, b = np.array(a), np.array(b)
            ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
            in_b = np.searchsorted(ends_b, ends_a)  # the token of B that holds the last byte of each of A
            cut_a = ends_b[in_b] == ends_a
            cut_b = np.zeros(len(b), bool)
            cut_b[in_b[cut_a]] = True
            # links: each stretch between neighbouring ends lies in one token of either side
            inner = np.flatnonzero(~cut_b)
            in_a = np.searchsorted(ends_a, ends_b[inner])
            links = np.concatenate((a << 32 | b[in_b], a[in_a] << 32 | b[inner]))
            # a group's ids of A come before its ids of B
            group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
            last_a, last_b = np.flatnonzero(cut_a) + 1, np.flatnonzero(cut_b) + 1
            printed = np.empty(len(a) + len(b), object)
            printed[np.arange(len(a)) + np.append(0, last_b)[group_a]] = self.printed_a[a, cut_a.astype(int)]
            printed[np.arange(len(b)) + last_a[group_b]] = self.printed_b[b, cut_b.astype(int)]
            digest = hashlib.sha256(b"".join(printed.tolist())[:-1]).hexdigest()
            yield len(a), len(b), len(last_a), len(links), digest, *np.unique(links, return_counts=True)


def _chunk(digests: list[str], weights: list[int], found: list[tuple]) -> pa.RecordBatch:
    """A row per text, with the places of its pairs in the chunk's own list of pairs; then a row
    with that list and the number of documents of this chunk that hold each pair."""
    sizes = [len(text[5]) for text in found]
    pairs, places = np.unique(np.concatenate([text[5] for text in found]), return_inverse=True)
    docs = np.bincount(places, np.repeat(weights, sizes), len(pairs)).astype(np.int64)
    ends = pa.array([0, *np.cumsum(sizes), sum(sizes)], pa.int32())
    last = pa.array([False] * len(found) + [True])
    lists = [pa.ListArray.from_arrays(ends, pa.array(column, pa.int32()), mask=last)
             for column in (places, np.concatenate([text[6] for text in found]))]
    listed = [pa.array([None] * len(found) + [column], pa.list_(pa.int64())) for column in (pairs, docs)]
    return pa.RecordBatch.from_arrays(
        [pa.repeat(uuid.uuid4().hex, len(last)), pa.array([*digests, None], pa.string()),
         *(pa.array([*(text[at] for text in found), None]) for at in range(5)), *lists, *listed],
        names=[field.split()[0] for field in ALIGNED.split(", ")])


def aligned_texts(texts: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """Tokenise and align distinct texts (digest, text, docs), chunk by chunk."""
    sent = texts.sparkSession.sparkContext.broadcast((ranks, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept(("aligner", hash(sent.value)), lambda: Aligner(*sent.value))
        digests, weights, found = [], [], []
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                digest, text, docs = (column.to_pylist() for column in batch[at:at + TEXTS_AT_ONCE].columns)
                for one, weight, result in zip(digest, docs, aligner.align(text)):
                    digests.append(one)
                    weights.append(weight)
                    found.append(result)
                if sum(len(text[5]) for text in found) > PAIRS_PER_CHUNK:
                    yield _chunk(digests, weights, found)
                    digests, weights, found = [], [], []
        if found:
            yield _chunk(digests, weights, found)

    return tables.stored(texts.select("digest", "text", "docs").mapInArrow(run, ALIGNED), "aligned-texts")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, count (documents that hold it linked) and best: whether no other pair of its id of A has more."""
    asked = aligned.where("digest is null").select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("x")).select("x.*")
    counts = tables.stored(asked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("pair_docs").alias("count")), "pair-counts")
    id_a = F.shiftright("pair", 32)
    most = counts.groupBy(id_a.alias("a")).agg(F.max("count").alias("most"))
    return counts.withColumn("a", id_a).join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _measure(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Sum the counts over the links of each text of a chunk."""
    order = np.argsort(answers["place"].to_numpy())
    places, times = (texts[name].combine_chunks() for name in ("places", "times"))
    ends = np.append(0, np.cumsum(places.value_lengths().to_numpy()))
    sums = [np.append(0, np.cumsum(answers[name].to_numpy()[order][places.flatten().to_numpy()] * times.flatten().to_numpy()))
            for name in ("best", "count")]
    n_best, count_sum = (pa.array(total[ends[1:]] - total[ends[:-1]], pa.int64()) for total in sums)
    return pa.table([*(texts[name] for name in ("digest", "n_a", "n_b", "n_groups", "n_links")), n_best, count_sum, texts["groups_sha256"]],
                    names=[field.split()[0] for field in MEASURED.split(", ")])


def alignments(docs: DataFrame, ranks: bytes, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and the measures of the alignment of each document's text.

    n_a, n_b, n_groups and n_links count tokens, groups and links; n_best those links whose pair
    has the highest count of all pairs of its id of A; count_sum is the sum of the links' counts.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    distinct = rows.groupBy("text").agg(F.count("*").alias("docs")).withColumn("digest", F.sha2("text", 256))
    aligned = aligned_texts(distinct, ranks, pieces)
    asked = aligned.where("digest is null").select(F.col("chunk").alias("asker"), F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(pair_counts(aligned), "pair").select("asker", "place", "count", "best")
    texts = aligned.where("digest is not null").drop("pairs", "pair_docs")
    measured = texts.groupBy("chunk").cogroup(answers.groupBy("asker")).applyInArrow(_measure, MEASURED)
    return rows.select("doc_id", F.sha2("text", 256).alias("digest")).join(tables.stored(measured, "measured-texts"), "digest").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How two public vocabularies line up in each document."""
    docs = tables.read(spark, folder, "documents", tables.SHORT_ROWS_PER_BATCH)
    return alignments(docs, tables.tokenizer_file("byte_bpe_50k.tiktoken"), tables.tokenizer_file("piece_bpe_32k.model"))
