"""Conversations as token trees, in which turns that several conversations share stand once.

Each turn is written as ``<|im_start|>role``, a line end, its text, ``<|im_end|>`` and a line
end.  The marks are ids of their own.  Where a role or a text itself has ``<|``, any
backslashes between these two characters get one more, so it never reads as a mark and comes
back unchanged.

A node of the tree is a turn together with all turns before it.  Conversations are sorted by
the nodes that they share with others, so that those with equal beginnings stand together, and
each node is emitted with the first conversation that has it, in depth-first order.  The tokens
of all nodes form one line.  A node knows the position ids of its tokens and, as intervals of
that line, the ancestors that its tokens may attend to beside those before them in the node
itself.  The loss covers the texts of the assistant.

Turns count in the order of ``turn``, then role and text, nulls first; repeated rows are turns
of their own.  Null roles and texts count as empty.  Rows with a null conversation id form one
conversation.  Empty tables give empty results.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm import tables
from sensorflow.llm.kept import kept
from sensorflow.operators.scan import add_buckets, running

START, END = "<|im_start|>", "<|im_end|>"
LINE_END = "<|nl|>"  # in a role, whose own line end parts it from the text
LEARNED_ROLE = "assistant"
# how the byte-level vocabulary splits a text before it merges bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NODES_PER_BUCKET = 50_000


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _encoding(ranks: bytes):
    """The byte-level vocabulary with the two marks as ids of their own."""
    import tiktoken

    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={START: len(tokens), END: len(tokens) + 1})


def formatted_turns(rows: DataFrame, ranks: bytes) -> DataFrame:
    """conv_id, place (from 1), node, position, ids, and the part of the ids under the loss.

    ``position`` is the number of tokens of the turns before.
    """
    sent = rows.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<ids: array<int>, loss_from: int, loss_to: int>")
    def tokens(role: pa.Array, text: pa.Array, learned: pa.Array) -> pa.Array:
        coder = kept(("chat", hash(sent.value)), lambda: _encoding(sent.value))
        start, end = (coder.encode_single_token(mark) for mark in (START, END))
        found = []
        for head, body, loss in zip(role.to_pylist(), text.to_pylist(), learned.to_pylist()):
            first = [start, *coder.encode_ordinary(f"{head}\n")]
            ids = first + coder.encode_ordinary(body)
            found.append({"ids": [*ids, end, *coder.encode_ordinary("\n")], "loss_from": len(first), "loss_to": len(ids) if loss else len(first)})
        return pa.array(found, pa.struct([("ids", pa.list_(pa.int32())), ("loss_from", pa.int32()), ("loss_to", pa.int32())]))

    turns = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = turns.rowsBetween(Window.unboundedPreceding, 0)
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    placed = rows.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("place", F.row_number().over(turns))
    # a prefix is known by its length and two sums of the hashes of its turns
    node = F.struct("place", *(F.bit_xor(F.xxhash64(F.lit(salt), "place", "role", "text")).over(so_far).alias(name)
                               for salt, name in enumerate(("one", "two"))))
    head = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE_END))
    coded = placed.withColumn("node", node).select(
        "conv_id", "place", "node", tokens(head, escaped(F.col("text")), F.col("role") == LEARNED_ROLE).alias("x")).select("conv_id", "place", "node", "x.*")
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return coded.withColumn("position", F.coalesce(F.sum(F.size("ids")).over(before), F.lit(0)))


def _ranks(turns: DataFrame) -> DataFrame:
    """conversation and rank: a number that grows in depth-first order."""
    shared = turns.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node")
    paths = turns.join(shared, "node", "left_semi").select("conv_id", "node").unionByName(
        turns.where("place = 1").select("conv_id", F.lit(None).cast(turns.schema["node"].dataType).alias("node")))
    paths = paths.groupBy("conv_id").agg(F.sort_array(F.collect_list("node")).alias("path"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return tables.stored(ordered.select(F.col("conv_id").alias("conversation"), F.monotonically_increasing_id().alias("rank")), "chat-order")


def chat_tree(rows: DataFrame, ranks: bytes) -> tuple[DataFrame, DataFrame]:
    """The tree of all conversations (conv_id, turn, role, text), and where their turns lie.

    The tree has a row per node: start (its place in the line of tokens), ids, loss_from and
    loss_to (the part of the ids under the loss), position (that of its first token) and
    ancestors (intervals of the line).  The second table has conv_id, place and start.
    """
    turns = tables.stored(formatted_turns(rows, ranks), "chat-turns")
    known = turns.join(_ranks(turns), F.col("conv_id").eqNullSafe(F.col("conversation"))).drop("conversation")
    nodes = tables.stored(known.groupBy("node").agg(
        F.min("rank").alias("owner"), *(F.any_value(name).alias(name) for name in ("ids", "loss_from", "loss_to", "position"))), "chat-nodes")
    line = running(add_buckets(nodes, "owner", rows_per_bucket=NODES_PER_BUCKET), keys=[], order=["owner", "node"],
                   aggs={"end": ("sum", F.size("ids"))})
    line = tables.stored(line.withColumn("start", F.col("end") - F.size("ids")), "chat-line")

    chat = Window.partitionBy("conv_id").orderBy("place")
    so_far, before = (chat.rowsBetween(Window.unboundedPreceding, last) for last in (0, -1))
    lies = known.select("conv_id", "place", "node", "rank").join(line.select("node", "owner", "start", "end"), "node")
    gaps = lies.withColumn("opens", ~F.col("start").eqNullSafe(F.lag("end").over(chat))).withColumn(
        "closes", F.col("end") != F.lead("start").over(chat))
    begins = F.collect_list(F.when(F.col("opens"), F.col("start"))).over(so_far)
    ends = F.concat(F.collect_list(F.when(F.col("closes"), F.col("end"))).over(before), F.array("start"))
    spans = F.zip_with("begins", "ends", lambda start, end: F.struct(start.alias("start"), end.alias("end")))
    lies = tables.stored(gaps.select("*", begins.alias("begins"), ends.alias("ends")).select(
        "conv_id", "place", "start", (F.col("rank") == F.col("owner")).alias("first"),
        F.filter(spans, lambda span: span["start"] < span["end"]).alias("ancestors")), "chat-places")
    tree = line.select("start", "ids", "loss_from", "loss_to", "position").join(
        lies.where("first").select("start", "ancestors"), "start")
    return tables.stored(tree, "chat-tree"), lies.select("conv_id", "place", "start")


def read_turns(tree: DataFrame, places: DataFrame, ranks: bytes) -> DataFrame:
    """conv_id, place, role, text, learned (the text under the loss) and n_chars of every turn,
    decoded from the tree."""
    sent = tree.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<whole: string, learned: string>")
    def decoded(ids: pa.Array, loss_from: pa.Array, loss_to: pa.Array) -> pa.Array:
        coder = kept(("chat", hash(sent.value)), lambda: _encoding(sent.value))
        found = [(coder.decode(turn), coder.decode(turn[first:last])) for turn, first, last in zip(*(x.to_pylist() for x in (ids, loss_from, loss_to)))]
        return pa.array([{"whole": whole, "learned": learned} for whole, learned in found], pa.struct([("whole", pa.string()), ("learned", pa.string())]))

    texts = tree.select("start", decoded("ids", "loss_from", "loss_to").alias("x")).select("start", "x.*")
    inner = F.expr(f"substring(whole, {len(START) + 1}, char_length(whole) - {len(START) + len(END) + 1})")
    role = F.substring_index("inner", "\n", 1)
    body = F.expr("substring(inner, char_length(substring_index(inner, '\n', 1)) + 2)")
    return places.join(texts, "start").withColumn("inner", inner).select(
        "conv_id", "place", unescaped(F.replace(role, F.lit(LINE_END), F.lit("\n"))).alias("role"), unescaped(body).alias("text"),
        unescaped(F.col("learned")).alias("learned"), F.char_length("whole").alias("n_chars"))


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``read_turns``: its number of turns, a digest of them, the
    characters and digest of all text under the loss, and the characters of its formatted form.

    A task takes the turns one after another, so a conversation of any length fits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, row = None, None

        def closed() -> pa.RecordBatch:
            n, said, chars, learned, size = row
            return pa.RecordBatch.from_pylist([dict(zip(names, (now[0], n, said.hexdigest(), chars, learned.hexdigest(), size)))], schema)

        names = [field.split()[0] for field in DIGESTS.split(", ")]
        schema = pa.schema([(name, pa.string() if name.endswith("sha256") else pa.int64()) for name in names])
        for batch in batches:
            for conv_id, role, text, loss, n_chars in zip(*(column.to_pylist() for column in batch.columns)):
                if now != (conv_id,):
                    if now:
                        yield closed()
                    now, row = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                row[0] += 1
                row[1].update(f"{role}\n{text}\n".encode())
                row[2] += len(loss)
                row[3].update(loss.encode())
                row[4] += n_chars
        if now:
            yield closed()

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").select(
        F.col("conv_id").cast("long"), "role", "text", "learned", "n_chars").mapInArrow(run, DIGESTS)


def formatted_conversations(rows: DataFrame, ranks: bytes) -> DataFrame:
    """Merge conversations to a token tree, read them back from it and describe each."""
    return conversation_digests(read_turns(*chat_tree(rows, ranks), ranks))
