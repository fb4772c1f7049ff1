"""Phrases whose words occur together more often than apart, from a weighted de Bruijn graph.

The nodes of the graph are runs of three words and its edges runs of four, which join two
nodes that overlap in two words.  An edge weighs as much as it occurs.  Each word of a text
starts one edge; near the end of a piece, where fewer than four words are left, it starts a
shorter run instead.  So only edges and these ends are counted, and all else follows: a run
of three words occurs as often as edges leave its node, plus its own ends, and likewise down
to single words.

Where a node has one way in and one way out, of the same weight, its edges are compacted
into one path: a fixed passage.  A phrase inside a path, or inside any other longer phrase,
that seldom occurs without it is left out.

Texts are split at punctuation and line ends into pieces and at blanks and tabs into words;
only A-Z are made small.  Null texts count as empty, null languages as ``und``.  Repeated
rows count each time.  Texts without a phrase that is frequent enough give an empty result.
"""

from __future__ import annotations

import io
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm import tables

LEAST_COUNT = 30
MOST_PHRASES = 2000
SHARE_INSIDE = 80  # per cent of its occurrences in one longer phrase that make a phrase superfluous
SCALE = 2_000_000
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORDS_AT_ONCE = 3_000_000
PLACES_PER_PARTITION = 4  # more places take less memory each, but cut the runs into smaller blocks
WORDS = ("one", "two", "three", "four")
MARK = 2
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)  # odd numbers that mix bits well
PARTS = 64

_SPLIT = bytes.maketrans(PIECE_ENDS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * len(PIECE_ENDS) + b" abcdefghijklmnopqrstuvwxyz")


def _starts(column: np.ndarray) -> np.ndarray:
    """Where a sorted column has another value than in the row before."""
    return np.append(np.ones(min(1, len(column)), bool), column[1:] != column[:-1])


class _Runs:
    """Counts runs of up to four words for a while, with a number for each word met."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.end, self.blank = self.numbers[b"\n"], self.numbers[b""]
        self.texts: dict[str, list[np.ndarray]] = defaultdict(list)
        self.words = self.characters = 0

    @property
    def enough(self) -> bool:
        return self.words > WORDS_AT_ONCE or self.characters > 16 * WORDS_AT_ONCE

    def add(self, lang: str, text: str) -> None:
        words = text.encode("utf-8").translate(_SPLIT).replace(b"\n", b" \n ").split(b" ")
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        self.texts[lang].append(np.append(numbers[numbers != self.blank], self.end))
        self.words += len(words)
        self.characters += len(text)

    def counted(self, least: int, places: int) -> Iterator[pa.RecordBatch]:
        """Rows of ``word_runs``."""
        words = pa.array(list(self.numbers), pa.binary()).cast(pa.string())
        hashes = np.fromiter(map(zlib.crc32, self.numbers), np.uint64, len(self.numbers))
        for lang, texts in self.texts.items():
            run = [np.concatenate([*texts, np.full(3, self.end)])]
            for _ in range(3):  # after a piece's end nothing follows
                run.append(np.where(run[-1][:-1] == self.end, self.end, run[0][len(run):]))
            run = [column[:len(run[3])][run[0][:len(run[3])] != self.end] for column in run]
            head, tail = run[0] << 32 | run[1], run[2] << 32 | run[3]
            order = np.lexsort((tail, head))
            head, tail = head[order], tail[order]
            first, pair = np.flatnonzero(_starts(head) | _starts(tail)), np.flatnonzero(_starts(head))
            of_pair, start = np.diff(np.append(pair, len(head))), np.searchsorted(first, pair)
            head, tail, n = head[first], tail[first], np.diff(np.append(first, len(head)))
            sure = np.repeat(of_pair >= least, np.diff(np.append(start, len(first)))).astype(np.int8)
            known = head[start[of_pair >= least]]  # each sure pair also tells those who are not sure
            none = np.full(len(known), self.end << 32 | self.end)
            head, tail = np.concatenate((head, known)), np.concatenate((tail, none))
            n, sure = np.append(n, np.full(len(known), least)), np.append(sure, np.full(len(known), MARK, np.int8))
            run = [side >> shift & 0xFFFFFFFF for side in (head, tail) for shift in (32, 0)]
            # rows of a pair share a place; rows of a sure pair are spread by their whole run
            mixed = sum((hashes[column] * np.uint64(factor) * (np.uint64(1) if at < 2 else (sure == 1).astype(np.uint64))
                         for at, (column, factor) in enumerate(zip(run, FACTORS))), np.uint64(zlib.crc32(lang.encode())))
            place = ((mixed ^ mixed >> np.uint64(31)) * np.uint64(FACTORS[0]) >> np.uint64(33)) % np.uint64(places)
            order = np.argsort(place.astype(np.uint32), kind="stable")
            lines = [words.take(pa.array(column[order], pa.int64(), mask=column[order] == self.end)).fill_null("") for column in run]
            lines += [pa.array(n[order]).cast(pa.string()), pa.array(["0\n", "1\n", f"{MARK}\n"]).take(pa.array(sure[order]))]
            _, offsets, text = pc.binary_join_element_wise(*lines, "\t").buffers()
            place = place[order]
            starts = np.flatnonzero(_starts(place))
            ends = np.frombuffer(offsets, np.int32)[np.append(starts, len(place))].tolist()
            pack, text = zstandard.ZstdCompressor(level=1).compress, memoryview(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(place[starts].astype(np.int64)), pa.repeat(lang, len(starts)), pa.array([pack(text[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())],
                names=["place", "lang", "runs"])


def word_runs(docs: DataFrame, least: int, places: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """The runs of up to four words that start at each word, counted and packed by place.

    A task counts some million words at a time.  It is sure of a pair of words that it has itself
    met ``least`` times.  Runs that start with such a pair are spread over all places, and a mark
    is left at the pair's own place; all others go to the place of their pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _Runs()
        for batch in batches:
            for language, words in zip(*batch.columns):
                runs.add(language.as_py(), words.as_py())
                if runs.enough:
                    yield from runs.counted(least, places)
                    runs = _Runs()
        yield from runs.counted(least, places)

    return docs.select(F.coalesce(F.col(lang), F.lit("und")), F.coalesce(F.col(text), F.lit(""))).mapInArrow(
        run, "place long, lang string, runs binary")


def without_rare_pairs(runs: DataFrame, least: int, partitions: int) -> DataFrame:
    """lang, phrase and n: the runs whose first two words occur ``least`` times together, whole,
    and the others cut to their first word, as no longer phrase can be frequent there."""

    def cut(lang: str, blocks: list[bytes]) -> Iterator[pa.RecordBatch]:
        text = b"".join(map(zstandard.ZstdDecompressor().decompress, blocks))
        rows = csv.read_csv(
            io.BytesIO(text), csv.ReadOptions(use_threads=False, column_names=[*WORDS, "n", "sure"], block_size=len(text) + 1),
            csv.ParseOptions(delimiter="\t", quote_char=False, double_quote=False),
            csv.ConvertOptions(column_types={**dict.fromkeys(WORDS, pa.string()), "n": pa.int64(), "sure": pa.int8()}, strings_can_be_null=False))
        rows = rows.combine_chunks()
        pair = pc.binary_join_element_wise(rows["one"], rows["two"], " ").combine_chunks().dictionary_encode().indices.to_numpy()
        sure = rows["sure"].to_numpy()
        whole = (np.bincount(pair, rows["n"].to_numpy())[pair] >= least) | (sure == 1)
        left = rows.filter(pa.array(whole & (sure != MARK)))
        phrase = pc.utf8_rtrim(pc.binary_join_element_wise(*(left[name] for name in WORDS), " "), " ")
        for column, n in ((phrase, left["n"]), (rows["one"].filter(pa.array(~whole)), rows["n"].filter(pa.array(~whole)))):
            total = pa.table({"phrase": column, "n": n}).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
            yield from pa.table({"lang": pa.repeat(lang, len(total)), "phrase": total["phrase"], "n": total["n_sum"]}).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (_, lang), group in groupby(rows, key=lambda row: row[:2]):
            yield from cut(lang, [runs_ for _, _, runs_ in group])

    return runs.repartition(partitions, "place").sortWithinPartitions("place", "lang").mapInArrow(
        run, "lang string, phrase string, n long")


def _n_words(phrase: Column) -> Column:
    return F.size(F.split(phrase, " "))


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, text: str = "text", lang: str = "lang") -> DataFrame:
    """lang, phrase and count of every phrase of 2 to 4 words that occurs ``least`` times,
    and of every single word.

    Runs are counted once.  From there on only sums go down: from edges to nodes, from nodes to
    pairs of words, and from pairs to words.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = word_runs(docs, least, PLACES_PER_PARTITION * partitions, text, lang)
    level = without_rare_pairs(runs, least, partitions).withColumn("found", F.lit(False))
    for words in (4, 3, 2, 1):
        level = level.groupBy("lang", "phrase", "found").agg(F.sum("n").alias("n"))
        # a phrase is found at the level of its own length; its flow goes on to the words it starts with
        onward = F.struct(F.substring_index("phrase", " ", words - 1).alias("phrase"), "n", F.lit(False).alias("found"))
        itself = F.struct("phrase", "n", F.lit(True).alias("found"))
        frequent = (_n_words(F.col("phrase")) == words) & (F.col("n") >= least)
        if words > 1:
            level = level.select("lang", F.inline(F.when(F.col("found"), F.array(itself)).when(
                frequent, F.array(itself, onward)).otherwise(F.array(onward))))
    return tables.stored(level.select("lang", "phrase", F.col("n").alias("count")), "phrase-counts")


def _part(phrase: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def fixed_passages(counts: DataFrame) -> DataFrame:
    """lang, passage and count: the edges of the graph, with unary paths compacted into one.

    Each round doubles the distance over which a node knows the path before it.  A path can't
    close to a ring, as every piece of text has a start.
    """
    edges = counts.where(_n_words(F.col("phrase")) == 4).withColumns(
        {"node": _part(F.col("phrase"), 1, 3), "to": _part(F.col("phrase"), 2, 3)})
    nodes = counts.where(_n_words(F.col("phrase")) == 3)
    goes_on = edges.join(nodes.select("lang", F.col("phrase").alias("to"), F.col("count").alias("reached")), ["lang", "to"]).join(
        nodes.select("lang", F.col("phrase").alias("node"), F.col("count").alias("left")), ["lang", "node"])
    alike = (F.col("count") == F.col("reached")) & (F.col("count") == F.col("left"))
    marked = tables.stored(goes_on.select("lang", "node", "to", "count", alike.alias("unary")), "phrase-edges")
    back = marked.where("unary").select("lang", F.col("to").alias("node"), F.col("node").alias("head"), F.lit(1).alias("steps"))
    before = -1
    while True:
        back = tables.stored(back, "phrase-paths")
        if (distance := back.agg(F.sum("steps")).first()[0]) == before:
            break
        before = distance
        further = back.select("lang", F.col("node").alias("head"), F.col("head").alias("first"), F.col("steps").alias("more"))
        back = back.join(further, ["lang", "head"], "left").select(
            "lang", "node", F.coalesce("first", "head").alias("head"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
    words = back.join(marked.where("unary").select("lang", F.col("to").alias("node"), "count"), ["lang", "node"])
    tail = F.transform(F.sort_array(F.collect_list(F.struct("steps", _part(F.col("node"), 3, 1).alias("word")))),
                       lambda step: step["word"])
    paths = words.groupBy("lang", "head").agg(F.array_join(tail, " ").alias("tail"), F.max("count").alias("count"))
    single = marked.where("not unary").select("lang", F.concat_ws(" ", "node", _part(F.col("to"), 3, 1)), "count")
    return paths.select("lang", F.concat_ws(" ", "head", "tail").alias("passage"), "count").union(single)


def _not_inside(counts: DataFrame, phrases: DataFrame, share: int) -> DataFrame:
    """``phrases`` without those that occur mostly inside a longer one."""
    longer = fixed_passages(counts).union(counts.where(_n_words(F.col("phrase")) == 3))
    words = F.split("passage", " ")
    inner = F.flatten(F.transform(F.array(F.lit(2), F.lit(3)), lambda length: F.when(
        length < F.size(words), F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda start: F.array_join(
            F.slice(words, start, length), " "))).otherwise(F.array())))
    most = longer.select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "count").groupBy("lang", "phrase").agg(
        F.max("count").alias("inside"))
    kept = F.col("inside").isNull() | (F.col("inside").cast("decimal(20)") * 100 < F.col("count").cast("decimal(20)") * share)
    return phrases.join(most, ["lang", "phrase"], "left").where(kept).drop("inside")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES, share: int = SHARE_INSIDE,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase that occurs ``a`` times is cut in two parts, which occur ``l`` and ``r`` times by
    themselves.  Its score is the share 2a / (l + r) in millionths at the worst cut.  ``n`` is
    the number of words of the language.
    """
    counts = phrase_counts(docs, least, text, lang)
    phrases = _not_inside(counts, counts.where(_n_words(F.col("phrase")) > 1), share)
    size = _n_words(F.col("phrase"))
    cuts = phrases.withColumnRenamed("count", "a").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "*", _part(F.col("phrase"), F.lit(1), F.col("k")).alias("left"),
        _part(F.col("phrase"), F.col("k") + 1, size).alias("right"))
    for part, column in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(column)), ["lang", part])
    score = F.expr(f"(cast(a as decimal(20)) * {SCALE}) div (cast(l as decimal(20)) + r)")
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = worst.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = (F.desc("score"), F.desc("a"), "phrase")
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))  # first the best of each part, so that no task sorts a whole language
    few = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= most)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    total = counts.where(_n_words(F.col("phrase")) == 1).groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.where(F.col("rank") <= most).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language of the documents."""
    return collocations(tables.read(spark, folder, "documents", tables.SHORT_ROWS_PER_BATCH))
