"""A text quality classifier on learned subword vectors.

Every word and its character n-grams are hashed to rows of a table of learned vectors.  The
average of a document's vectors goes through a softmax over the two labels.  Vectors and
output weights are trained together by stochastic gradient descent, on a bounded sample of
labelled documents.

The output is linear in the average, so after training each vector shrinks to the one
number it adds to the score.  A worker keeps that number for the words it has met.

Null and blank texts average to nothing and get the score of the bias alone.  Rows without
a label, or with a null one, are not learned from.  An empty table gives an empty result.
Without labelled rows every score is 0.5.  Repeated rows get equal scores.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import tables
from sensorflow.llm.kept import kept

SAMPLE_ROWS = 4000
BUCKETS = 1 << 17
SIZES = (3, 4)
DIMENSIONS = 8
PASSES = 6
RATE = 0.5
MOST_WORDS = 250_000  # kept per worker


class Model(NamedTuple):
    """What each hashed n-gram adds, before averaging, and the bias."""
    weights: np.ndarray
    bias: float


def grams(word: bytes) -> list[int]:
    """The buckets of a word and of its character n-grams, ends marked."""
    marked = b"<" + word + b">"
    found = [zlib.crc32(marked, 1) % BUCKETS]
    for size in SIZES:
        found += [zlib.crc32(marked[at:at + size]) % BUCKETS for at in range(len(marked) - size + 1)]
    return found


def features(docs: DataFrame, text: str, label: str) -> DataFrame:
    """Label, distinct buckets and their shares for every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            found = []
            for words in batch.column(1):
                total = np.zeros(BUCKETS, np.float32)
                for word in (words.as_py() or "").encode("utf-8").split():
                    if word not in known:
                        known[word] = grams(word)
                    np.add.at(total, known[word], 1)
                used = np.flatnonzero(total)
                found.append((used.astype(np.int32), total[used] / max(1, total.sum())))
            if found:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, map(list, zip(*found)))],
                                                 names=["label", "buckets", "shares"])

    return docs.select(F.col(label).cast("int").alias("label"), F.col(text)).mapInArrow(
        run, "label int, buckets array<int>, shares array<float>")


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 1) -> Model:
    """Fit vectors and output weights by gradient descent, one document at a time."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((2, DIMENSIONS)), np.zeros(2)
    steps, step = PASSES * len(rows), 0
    for _ in range(PASSES):
        for number in draw.permutation(len(rows)):
            label, buckets, shares = rows[number]
            rate = RATE * (1 - step / steps)
            step += 1
            average = shares @ vectors[buckets]
            scores = output @ average + bias
            chance = np.exp(scores - scores.max())
            error = chance / chance.sum()
            error[label] -= 1
            change = rate * (error @ output)
            output -= rate * np.outer(error, average)
            bias -= rate * error
            # rare n-grams must learn as well as frequent ones, so shares are evened out
            vectors[buckets] -= np.outer(np.minimum(1, shares * len(buckets)), change)
    return Model(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
        sample_rows: int = SAMPLE_ROWS) -> Model:
    """Train on the texts of at most ``sample_rows`` labels, those whose keys hash lowest.

    The sample is drawn from the labels alone, so only its keys travel to the texts.
    """
    sample = (labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("sample_key"), F.col(label).alias("sample_label"))
              .orderBy(F.xxhash64("sample_key"), "sample_key").limit(sample_rows))
    texts = docs.select(F.col(key).alias("text_key"), F.col(text).alias("sample_text")).join(
        F.broadcast(sample), F.col("text_key") == F.col("sample_key"))
    found = features(texts, "sample_text", "sample_label").toArrow()
    rows = [(answer, buckets.values.to_numpy(), shares.values.to_numpy())
            for answer, buckets, shares in zip(found["label"].to_pylist(), found["buckets"], found["shares"])]
    # training depends on the order of rows, and theirs depends on how the texts were split up
    return train(sorted((row for row in rows if len(row[1])), key=lambda row: (row[0], row[1].tobytes(), row[2].tobytes())))


def score(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """The chance of label 1, between 0 and 1, as a column of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        model = sent.value
        scorer = kept(("quality", model.bias, float(model.weights.sum())), lambda: Scorer(model))
        return pa.array([scorer.score(x.as_py()) for x in texts], pa.float64())

    return run(F.col(text))


class Scorer:
    """Scores texts, keeping what each word adds."""

    def __init__(self, model: Model):
        self.model = model
        self.sums: dict[bytes, float] = {}
        self.counts: dict[bytes, int] = {}

    def score(self, text: str | None) -> float:
        words = (text or "").encode("utf-8").split()
        try:
            total = sum(map(self.sums.__getitem__, words))
        except KeyError:
            self.learn(words)
            total = sum(map(self.sums.__getitem__, words))
        logit = self.model.bias + total / max(1, sum(map(self.counts.__getitem__, words)))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, logit))))

    def learn(self, words: list[bytes]) -> None:
        if len(self.sums) > MOST_WORDS:
            self.sums.clear()
            self.counts.clear()
        new = list(set(words).difference(self.sums))
        found = [grams(word) for word in new]
        sizes = [len(x) for x in found]
        weights = self.model.weights[np.array([x for part in found for x in part])]
        totals = np.add.reduceat(weights, np.cumsum([0, *sizes[:-1]]))
        self.sums.update(zip(new, totals.tolist()))
        self.counts.update(zip(new, sizes))


def held_out(key: str = "doc_id") -> Column:
    """Rows that are kept from training: a third, by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def fit_documents(spark: SparkSession, folder: str) -> Model:
    """The quality model of a folder's labelled documents that are not held out."""
    labels = tables.read(spark, folder, "labels").where(~held_out()).select("doc_id", "quality")
    return fit(tables.read(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and predicted label of every document."""
    docs = tables.read(spark, folder, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), score(docs, fit_documents(spark, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
