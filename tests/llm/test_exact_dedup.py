import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from sensorflow.llm import exact_dedup


def even(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_match_a_plain_grouping(odd_docs, odd_texts):
    groups = defaultdict(list)
    for doc_id, text in odd_texts:
        groups[even(text)].append(doc_id)
    expected = sorted((doc_id, min(groups[even(text)]), len(groups[even(text)]), doc_id == min(groups[even(text)]),
                       hashlib.sha256(even(text).encode()).hexdigest()) for doc_id, text in odd_texts)
    assert sorted(map(tuple, exact_dedup.copy_groups(odd_docs).collect())) == expected


def test_one_row_of_each_text_stays_with_its_columns(odd_docs, odd_texts):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert len(rows) == len({even(row.text) for row in rows}) == len({even(text) for _, text in odd_texts})
    assert {row.doc_id for row in rows} >= {0, 1 + 1, 4}


def test_empty_table(odd_docs):
    assert exact_dedup.copy_groups(odd_docs.limit(0)).count() == 0
    assert exact_dedup.drop_copies(odd_docs.limit(0)).count() == 0


def test_filter_finds_every_repeat_and_few_others(spark):
    keys = spark.range(0, 20000, 1, 7).select(F.xxhash64((F.col("id") % 19000).cast("string")).alias("key"))
    size = 1 << 19
    plane = np.frombuffer(exact_dedup.repeated_slots(keys, size), np.uint8)
    values = np.array([row.key for row in keys.collect()], np.int64)
    flagged = exact_dedup._hit(plane, exact_dedup._slots(values, size)).all(axis=0)
    distinct, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    assert flagged[counts[inverse] > 1].all()
    assert flagged[counts[inverse] == 1].mean() < 0.02


def test_large_tables_get_a_filter_for_each_range(spark, odd_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MOST_SLOTS", 1 << 12)
    monkeypatch.setattr(exact_dedup, "BLOCK", 1 << 10)
    rows = spark.range(0, 2000).select(F.xxhash64((F.col("id") % 1900).cast("string")).alias("key"))
    filters = exact_dedup.possibly_repeated(rows)
    assert len(filters) == 4
    single, repeated = exact_dedup.parted(rows, filters)
    assert single.count() > 1650 and single.count() + repeated.count() == 2000
    assert single.distinct().count() == single.count()
    monkeypatch.setattr(exact_dedup, "MOST_SLOTS", 1 << 8)
    monkeypatch.setattr(exact_dedup, "BLOCK", 1 << 6)
    test_groups_match_a_plain_grouping(odd_docs, odd_texts)
    test_one_row_of_each_text_stays_with_its_columns(odd_docs, odd_texts)
