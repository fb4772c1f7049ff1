"""Document fingerprints as Merkle trees over paragraphs and sections.

Sections are parted by empty lines, paragraphs by line ends, and a paragraph's leaves by
white space after punctuation.  Every leaf is hashed, every paragraph's hash is that of its
leaves, every section's that of its paragraphs, and the root's that of all sections.  The
fingerprint writes out the tree: ``root:section(paragraph leaf leaf,paragraph leaf;...)``.

So equal roots mean equal texts, and differing branches lead to the edits.  Two trees are as
alike as the share of leaves they have in common.

All of it is DataFrame functions.  Null texts count as empty; an empty text has one empty
leaf.  An empty table gives an empty result.  Repeated rows have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm import tables

LEAF_END = r"(?<=[.!?,;:|])(?=\s)"
ROWS_PER_RANGE = 1 << 14


def fingerprint(text: Column) -> Column:
    """The Merkle tree of a text, written out."""

    def paragraph(line: Column) -> Column:
        leaves = F.array_join(F.transform(F.split(line, LEAF_END), lambda leaf: F.hex(F.xxhash64(leaf))), " ")
        return F.concat(F.hex(F.xxhash64(leaves)), F.lit(" "), leaves)

    def section(part: Column) -> Column:
        paragraphs = F.array_join(F.transform(F.split(part, "\n"), paragraph), ",")
        return F.concat(F.hex(F.xxhash64(paragraphs)), F.lit("("), paragraphs, F.lit(")"))

    sections = F.array_join(F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section), ";")
    return F.concat(F.sha2(sections, 256), F.lit(":"), sections)


def likeness(one: Column, other: Column) -> Column:
    """The share of distinct leaves that two fingerprints have in common, from 0 to 1."""
    a, b = (F.array_distinct(F.regexp_extract_all(tree, F.lit(" ([0-9A-F]+)"))) for tree in (one, other))
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Positions (section, paragraph), from 0, where the trees of two fingerprints differ.

    Sections with equal hashes are passed over without a look at their paragraphs.
    """

    def sections(tree: Column) -> Column:
        return F.split(F.substring_index(tree, ":", -1), ";")

    def paragraphs(section: Column) -> Column:
        return F.split(F.regexp_extract(section, r"\((.*)\)", 1), ",")

    def differing(a: Column, b: Column, what) -> Column:
        positions = F.sequence(F.lit(0), F.greatest(F.size(a), F.size(b)) - 1)
        return F.flatten(F.transform(positions, lambda at: F.when(
            ~F.get(a, at).eqNullSafe(F.get(b, at)), what(at)).otherwise(F.array())))

    a, b = sections(one), sections(other)
    return differing(a, b, lambda section: differing(
        paragraphs(F.coalesce(F.get(a, section), F.lit(""))), paragraphs(F.coalesce(F.get(b, section), F.lit(""))),
        lambda at: F.array(F.struct(section.alias("section"), at.alias("paragraph")))))


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, text and next_text, the text of the row with the next larger key.

    The last row is followed by the first; null keys come first.  Rows meet in ranges of the
    integer key, each with a copy of the first row of the range after it.  Only one row per
    range is broadcast: its first key.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    low, high, count = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(count // ROWS_PER_RANGE + 1, 4 * partitions)
    width = ((high or 0) - (low or 0)) // ranges + 1
    cell = F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)) / width), F.lit(-1)).cast("long")
    firsts = sorted(tuple(row) for row in rows.groupBy(cell.alias("cell")).agg(F.min("doc_id")).collect())
    guests = docs.sparkSession.createDataFrame(
        [(first, firsts[number - 1][0]) for number, (_, first) in enumerate(firsts)], "first_id long, before long")
    homes = F.array(F.struct(cell.alias("cell"), F.lit(False).alias("guest")))
    visits = F.array(F.struct(F.col("before").alias("cell"), F.lit(True).alias("guest")))
    met = rows.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("first_id")), "left").select(
        "doc_id", "text", F.inline(F.when(F.col("before").isNull(), homes).otherwise(F.concat(homes, visits))))
    order = Window.partitionBy("cell").orderBy("guest", "doc_id")
    return met.withColumn("next_text", F.lead("text").over(order)).where("not guest").select("doc_id", "text", "next_text")


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they are.

    The edit replaces the second half of a text by as much of the start of the next one.
    """
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    trees = with_next(docs, key, text).select(
        "doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "text", "next_text").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"), fingerprint(F.col("next_text")).alias("next"))
    return trees.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of all documents and of their edited texts."""
    return edited_fingerprints(tables.read(spark, folder, "documents"))
