"""The main text of web pages, by page differencing and page structure.

A page is read into lines: the text of each block element, without markup.  Menus, notices
and footers repeat on neighbouring pages of a host.  So every page is paired with the page
of its host whose URL path is nearest, the lines of both are aligned by their longest common
subsequence, and the lines they share are deleted.

Two articles may quote the same passage, and some pages have no neighbour.  So a line within
the page's own ``article`` or ``main`` element is kept although it is shared, and a line
within a menu, form, advert, footer or the like is deleted although it is not.  All other
lines stand or fall by the comparison, also on a page with an ``article`` element, which may
be a mere teaser beside the text.

Class names tell less than elements do: ``has-sidebar`` or ``widget`` may stand on a wrapper of the
whole page.  So they never mark the page, its body or an article, and an article within a part
marked by its name alone is main text, unless the part lies in an article itself, as comments do.

Null and empty pages have an empty text; null URLs belong to a host without a name.
An empty table gives an empty result.  Repeated rows are each other's neighbours, and what
they share outside their articles is deleted.  Pages with the same page_id but other content
are pages of their own.  Columns of other names are dropped.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm import tables

MOST_BITS = 1 << 28  # of an alignment that is held at once: 32 MB
FREQUENT = 64

#: A comment, an element whose content is not text, a tag, or plain text.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|object|select|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<""", re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SELF_CLOSING = frozenset("dd dt li option p td th tr".split())  # a new one ends the one before
MAIN = frozenset(("article", "main"))
WHOLE = MAIN | {"html", "body"}  # never marked by a class name
ASIDE = frozenset("aside button dialog footer form head menu nav".split())
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
#: Names of parts beside the text, but not names that say which parts a page has, as in ``no-sidebar``.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])"
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav|navbar|navigation|"
    r"newsletter|notices?|popup|promo|related|share|sidebar|social|sponsored|toolbar|widget)"
    r"(?![_-](?:open|closed|enabled|disabled)\b)(?:$|[\s_-])", re.I)
#: Where a line stands: outside any known part, in the main element, beside the text, or in a
#: part that only its class name sets beside the text.
OPEN, IN_MAIN, BESIDE, NAMED = 0, 1, 2, 3
CHUNK = "chunk"


def lines(page: str | None) -> list[tuple[str, int]]:
    """The text lines of a page, each with where it stands."""
    found: list[tuple[str, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = []
    place = OPEN

    def close_line() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            found.append((text, place))
        parts.clear()

    for match in MARKUP.finditer(page or ""):
        name = match[3]
        if name is None:
            if match[0][0] != "<" or match[0] == "<":
                parts.append(match[0])
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close_line()
        if match[2]:
            for at in range(len(stack) - 1, -1, -1):
                if stack[at][0] == name:
                    place = stack[at][1]
                    del stack[at:]
                    break
        elif name not in VOID and not match[4].endswith("/"):
            if name in SELF_CLOSING and stack and stack[-1][0] == name:
                place = stack.pop()[1]
            stack.append((name, place))
            if name in ASIDE or name == "header" and place != IN_MAIN:
                place = BESIDE
            elif name in MAIN and place != BESIDE:
                place = IN_MAIN
            elif name not in WHOLE and place != BESIDE and match[4] and \
                    any(ASIDE_NAMES.search(x) for x in NAMES.findall(match[4])):
                place = BESIDE if any(outer == "article" for outer, _ in stack) else NAMED
    close_line()
    return found


class _Where:
    """For each line of a text, a whole number with a bit set at every place that has it."""

    def __init__(self, lines_: list[int]) -> None:
        self.size, self.places, self.frequent = len(lines_), defaultdict(list), {}
        for at, line in enumerate(lines_):
            self.places[line].append(at)

    def __getitem__(self, line: int) -> int:
        places = self.places.get(line, ())
        if len(places) < FREQUENT:  # most lines are rare, and keeping a number for each would take much memory
            return sum(1 << at for at in places)
        if line not in self.frequent:
            bits = np.zeros(self.size, np.uint8)
            bits[places] = 1
            self.frequent[line] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
        return self.frequent[line]


def _alignment(one: list[int], other: list[int]) -> Iterator[int]:
    """The rows of an alignment: after each line of ``one``, a bit is clear where the longest
    common subsequence with ``other`` grows by one."""
    where, full = _Where(other), (1 << len(other)) - 1
    row = full
    yield row
    for line in one:
        hits = row & where[line]
        row = (row + hits | row - hits) & full
        yield row


def _lengths(one: list[int], other: list[int]) -> np.ndarray:
    """The length of the longest common subsequence of ``one`` and each start of ``other``."""
    for row in _alignment(one, other):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(other) // 8 + 1, "little"), np.uint8), count=len(other), bitorder="little")
    return np.append(0, np.cumsum(1 - bits.astype(np.int64)))


def shared(one: list[int], other: list[int]) -> list[int]:
    """Positions in ``one`` of a longest common subsequence with ``other``.

    Equal starts and ends are set aside.  What is left is aligned at once if the alignment is
    small enough to be held; otherwise ``one`` is halved, and ``other`` where it suits best.
    """
    common = set(one) & set(other)
    parts = [([at for at, line in enumerate(one) if line in common], [line for line in other if line in common])]
    found = []
    while parts:
        mine, theirs = parts.pop()
        while mine and theirs and one[mine[-1]] == theirs[-1]:
            found.append(mine.pop())
            theirs.pop()
        start = next((at for at, (place, line) in enumerate(zip(mine, theirs)) if one[place] != line), min(len(mine), len(theirs)))
        found += mine[:start]
        mine, theirs = mine[start:], theirs[start:]
        lines_ = [one[at] for at in mine]
        if len(mine) > 1 and len(mine) * len(theirs) > MOST_BITS:
            half = len(mine) // 2
            cut = int(np.argmax(_lengths(lines_[:half], theirs) + _lengths(lines_[:half - 1:-1], theirs[::-1])[::-1]))
            parts += [(mine[:half], theirs[:cut]), (mine[half:], theirs[cut:])]
            continue
        rows, row, column = list(_alignment(lines_, theirs)), len(mine), len(theirs)
        while row and column:
            bit = 1 << column - 1
            if rows[row] & bit:
                column -= 1
            elif not rows[row - 1] & bit:
                row -= 1
            else:
                row, column = row - 1, column - 1
                found.append(mine[row])
    return sorted(found)


def line_hashes(pages: DataFrame) -> DataFrame:
    """page_id, host, path and a hash of every line, for pages (page_id, url, html)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.array([xxhash.xxh64_intdigest(text) for text, _ in lines(page.as_py())], np.uint64).view(np.int64)
                      for page in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(hashes, pa.list_(pa.int64()))],
                                             names=["page_id", "host", "path", "lines"])

    url = F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    path = F.regexp_extract(url, "^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)
    return pages.select("page_id", host.alias("host"), path.alias("path"), "html").mapInArrow(
        run, f"page_id {dict(pages.dtypes)['page_id']}, host string, path string, lines array<long>")


def shared_lines(pages: DataFrame) -> DataFrame:
    """page_id and the positions of the lines that a page shares with its nearest neighbour.

    Hosts and paths are sorted, and the neighbour is the page before or after, whichever
    path has the longer start in common.  Sorted rows are cut into chunks, and each gets a
    copy of the rows at the edges of its neighbours, so a host with many pages is spread.
    """
    order = ("host", "path", "page_id")
    rows = tables.stored(line_hashes(pages).repartitionByRange(*order).withColumn(CHUNK, F.spark_partition_id()), "page-lines")
    place = F.struct(*order)
    edges = tables.stored(rows.groupBy(CHUNK).agg(*(
        by(F.struct(*rows.columns[:-1]), place).alias(name) for by, name in ((F.min_by, "first"), (F.max_by, "last")))), "page-edges")
    by_chunk = Window.orderBy(CHUNK)  # a row for each chunk
    guests = edges.select(CHUNK, F.lag("last").over(by_chunk).alias("before"), F.lead("first").over(by_chunk).alias("after"))
    guests = guests.select(CHUNK, F.explode(F.array("before", "after")).alias("row")).where("row is not null")
    met = rows.withColumn("guest", F.lit(False)).unionByName(guests.select("row.*", CHUNK, F.lit(True).alias("guest")))
    sorted_ = Window.partitionBy(CHUNK).orderBy(*order)
    near = met.select("page_id", "host", "path", "lines", "guest", *(
        move(F.struct("host", "path", "lines")).over(sorted_).alias(name) for move, name in ((F.lag, "before"), (F.lead, "after"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nearness(path: str, other: dict) -> int:
            return next((at for at, (a, b) in enumerate(zip(path, other["path"])) if a != b), min(len(path), len(other["path"])))

        for batch in batches:
            found = []
            for row in batch.select(["host", "path", "lines", "before", "after"]).to_pylist():
                others = [x for x in (row["before"], row["after"]) if x and x["host"] == row["host"]]
                best = max(others, key=lambda x: nearness(row["path"], x), default=None)
                found.append(shared(row["lines"], best["lines"]) if best else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["page_id", "shared"])

    return near.where("not guest").drop("guest").mapInArrow(run, f"page_id {dict(pages.dtypes)['page_id']}, shared array<int>")


def main_text(page: str | None, repeated: list[int] | None) -> str:
    """The lines of a page that are its own, joined by line ends."""
    found = lines(page)
    gone = set(repeated or ())
    return "\n".join(text for at, (text, place) in enumerate(found)
                     if place == IN_MAIN or place == OPEN and at not in gone)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for pages (page_id, url, html); other columns are dropped."""
    # pages with one page_id are told apart by their content
    pages = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("page"))
    repeated = shared_lines(pages.select(F.col("page").alias("page_id"), "url", "html")).groupBy(
        F.col("page_id").alias("page")).agg(F.min("shared").alias("shared"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), gone.as_py()) for page, gone in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    return pages.join(repeated, "page", "left").select("page_id", "url", "html", "shared").mapInArrow(
        run, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(tables.read(spark, folder, "pages"))
