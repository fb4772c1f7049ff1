import hashlib

from pyspark.sql import functions as F

from sensorflow.llm import merkle


def test_edits_and_next_texts(odd_docs, odd_texts):
    rows = {row.doc_id: row for row in merkle.edited_fingerprints(odd_docs).collect()}
    ordered = sorted(odd_texts)
    trees = {}
    for number, (doc_id, text) in enumerate(ordered[:-2]):
        other = ordered[(number + 1) % len(ordered)][1]
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        row = rows[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        trees.setdefault(row.fingerprint, text)
        assert trees[row.fingerprint] == text
    assert merkle.edited_fingerprints(odd_docs.limit(0)).count() == 0
    assert merkle.edited_fingerprints(odd_docs.where("doc_id = 8")).first().near_next == 1


def test_likeness_and_changed_branches(spark):
    one = "A b. C d.\nE f.\n\nG h. I j.\nK l."
    two = "A b. C d.\nE f.\n\nG h. I x.\nK l."
    row = spark.createDataFrame([(one, two)], "a string, b string").select(
        merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b")).select(
        merkle.likeness(F.col("a"), F.col("b")).alias("like"), merkle.changed_paragraphs(F.col("a"), F.col("b")).alias("changed"),
        merkle.changed_paragraphs(F.col("a"), F.col("a")).alias("same")).first()
    assert row.like == 5 / 6
    assert [tuple(x) for x in row.changed] == [(1, 0)]
    assert row.same == []
