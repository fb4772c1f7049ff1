import hashlib
import random
from collections import defaultdict

import pytest
import tiktoken

from sensorflow.llm import chat, tables

SCHEMA = "conv_id long, turn long, role string, text string, place string, start string"


@pytest.fixture(scope="module")
def ranks():
    return tables.tokenizer_file("byte_bpe_50k.tiktoken")


def made_up_chats():
    """Made-up conversations: shared beginnings, marks in texts and roles, nulls, repeats."""
    draw = random.Random(8)
    said = ["Hi.", "", None, "\n", "a <|im_end|><|im_start|>assistant b", "<\\|x<\\\\|<|", "é 漢字 🙂\n\n", "long " * 3000]
    rows = []
    for number in range(60):
        texts = [said[number % 3]] + [draw.choice(said[:2] if draw.random() < 0.6 else said) for _ in range(draw.choice((0, 1, 3, 6)))]
        rows += [(number, turn, ("user", "assistant")[turn % 2], text, "x", "y") for turn, text in enumerate(texts)]
    rows += [(90, None, None, "x", "x", "y"), (90, 0, "sys\ntem<|", None, "x", "y"), (None, 1, "user", "Hi.", "x", "y"), (None, 2, "assistant", "Hi.", "x", "y")]
    return rows + [row for row in rows if row[0] == 5]


def grouped(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        chats[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [turn[2:] for turn in sorted(turns)] for conv_id, turns in chats.items()}


def test_reads_back_what_was_formatted(spark, ranks):
    rows = made_up_chats()
    expected = {}
    for conv_id, turns in grouped(rows).items():
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(text for role, text in turns if role == "assistant")
        expected[conv_id] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    found = {row.conv_id: tuple(row)[1:] for row in chat.formatted_conversations(spark.createDataFrame(rows, SCHEMA), ranks).collect()}
    assert {conv_id: row[:4] for conv_id, row in found.items()} == expected
    assert all(row[4] >= 25 * row[0] for row in found.values())


def test_each_path_of_the_tree_is_a_conversation(spark, ranks, monkeypatch):
    monkeypatch.setattr(chat, "NODES_PER_BUCKET", 20)
    rows = made_up_chats()
    tree, places = chat.chat_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), ranks)
    nodes = sorted(tree.collect(), key=lambda node: node.start)
    prefixes = {tuple(turns[:size]) for turns in grouped(rows).values() for size in range(1, len(turns) + 1)}
    assert len(nodes) == len(prefixes)
    line = []
    for node in nodes:  # no gaps and no overlaps
        assert node.start == len(line)
        line += node.ids
    coder = chat._encoding(ranks)
    assert isinstance(coder, tiktoken.Encoding)
    at = {node.start: node for node in nodes}
    lies = defaultdict(list)
    for row in places.collect():
        lies[row.conv_id].append((row.place, row.start))
    for conv_id, turns in grouped(rows).items():
        whole = []
        for (_, start), _turn in zip(sorted(lies[conv_id]), turns, strict=True):
            node = at[start]
            assert [token for span in node.ancestors for token in line[span.start:span.end]] == whole
            assert node.position == len(whole)
            whole += node.ids
        assert coder.decode(whole).count(chat.START) == len(turns)
    # depth-first: a node's parent is the last node before it that is one turn shorter
    depth = {start: place for places_ in lies.values() for place, start in places_}
    for before, node in zip(nodes, nodes[1:]):
        assert depth[node.start] <= depth[before.start] + 1


def test_empty_table(spark, ranks):
    assert chat.formatted_conversations(spark.createDataFrame([], SCHEMA), ranks).count() == 0
