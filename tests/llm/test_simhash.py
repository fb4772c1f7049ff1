import random
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sensorflow.llm import simhash
from sensorflow.llm.components import connected_components


def plain_fingerprint(text, shingle=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(points, distance):
    """Smallest node reachable, by comparing all pairs."""
    label = {node: node for node, _ in points}
    values = np.array([value for _, value in points], np.uint64)
    changed = True
    near = [(points[i][0], points[j][0]) for i in range(len(points))
            for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= distance).tolist()]
    while changed:
        changed = False
        for a, b in near:
            if label[b] > label[a]:
                label[b], changed = label[a], True
    return label


def test_near_duplicates_match_all_pairs(odd_docs, odd_texts):
    points = sorted({(doc_id, plain_fingerprint(text)) for doc_id, text in odd_texts})
    label = components(points, 4)
    found = {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert found == {(node, value, label[node]) for node, value in points}
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == set(label.values())
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_texts_that_share_a_key_are_kept(spark):
    one, two = (" ".join(f"{name}{n}" for n in range(300)) for name in ("one", "two"))
    rows = [(1, one), (2, one + " "), (2, two), (3, two), (4, "alone"), (4, "alone")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, one), (2, two), (4, "alone")]


def test_shards_lose_no_link_at_any_band_width(spark):
    draw = random.Random(2)
    values = [draw.getrandbits(64) for _ in range(150)]
    for _ in range(600):
        value = draw.choice(values)
        for _ in range(draw.randint(1, 6)):
            value ^= 1 << draw.randrange(64)
        values.append(value)
    points = list(enumerate(dict.fromkeys(values)))
    table = spark.createDataFrame([(n, v - (v >> 63 << 64)) for n, v in points], "node long, fingerprint long")
    expected = {node: least for node, least in components(points, 4).items() if node != least}
    for width in (7, 3, 1):
        links = simhash.shard_links(simhash.shards(table, width), 4)
        assert {r.node: r.component_id for r in connected_components(links).collect()} == expected


def test_tree_search_finds_all_pairs():
    draw = np.random.default_rng(4)
    points = np.unique(draw.integers(0, 1 << 63, 600).astype(np.uint64) & np.uint64(0xFFFFFF))
    numbers = np.arange(len(points))
    found = {(a, b) for x, y in simhash.near_pairs(points, np.tile(numbers, 200), numbers, 3) for a, b in zip(x.tolist(), y.tolist())}
    assert found == {(a, b) for a in numbers.tolist() for b in np.flatnonzero(np.bitwise_count(points ^ points[a]) <= 3).tolist()}


def test_chains_and_stars_contract(spark):
    chain = [(n, n + 1) for n in range(100, 160)]
    star = [(7, n) for n in range(200, 260)]
    links = spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")
    groups = defaultdict(set)
    for row in connected_components(links).collect():
        groups[row.component_id].add(row.node)
    assert groups == {100: set(range(101, 161)), 7: set(range(200, 260))}
    assert connected_components(links.where(F.lit(False))).count() == 0
