"""Credentials in texts, with a random forest that removes false findings.

Patterns propose every long run of letters, digits and symbols that is not just a plain word,
every value that is assigned to a secret's name, and every password in a URL.  Most of them are
identifiers, checksums, words or code.  A random forest, trained on labelled findings, tells them
apart by their length, their character transitions, how much of them dictionary words cover, the
path they were found at, the words beside them, and whether they are part of something public, such
as a certificate, a public key, a checksum, an image or a link.  Secrets that overlap are reported as one.

Null texts have no findings, null paths count as empty.  An empty table gives an empty
result.  Repeated rows are scanned each.  Columns of other names are carried along when
texts are redacted, and not read otherwise.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import forest, tables
from sensorflow.llm.findings import Finding, starter_findings

#: At least 16 characters, with a digit or two capitals: plain words are passed over early.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*(?:[0-9]|[A-Z][A-Za-z+/_-]*[A-Z]))[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_-])")
#: A value of any length and any symbols behind a secret's name and = or :, in quotes or up to a space.
ASSIGNED_VALUE = re.compile(
    r"(?i:token|secret|passw|passphrase|pwd|(?:api|access|private).?key|auth(?!ors?\b)|credential|(?<![a-z])pass(?![a-z]))"
    r"""[\w-]{0,40}+["']?\s*+(?::\s*+\w++\s*+=\s*+(?=["'])|=>|[:=]{1,3}+)\s*+"""
    r"""(?:"((?:\\.|[^"\\\n])++)"|'((?:\\.|[^'\\\n])++)'|["']?([^\s"']*[^\s"',;.)\]}]))""")
URL_PASSWORD = re.compile(r"""://[^\s/:@"'<>]*+:(?!\d+[?#])([^\s/"'<>]+)@(?=[\w\[$\{])""")
IN_URL = re.compile(r"(?:://|^)[^\s/:@]*:$")
#: Code or a blank to fill in, where a value could stand.
PLACEHOLDER = re.compile(r"\$\{?\w+.*|\{\{?\w.*|<.*|%[(\w].*|[A-Za-z_][\w.]*[(\[].*|[A-Za-z_]\w*(?:(?:\.|->|::)[A-Za-z_]\w*)+.*|"
                         r"[a-z][a-z0-9+.-]*://.*|[./~]?/.*|(.)\1*", re.S)
SECRET_HINT = re.compile(r"(?i)(?:token|secret|passw|api.?key|auth|bearer|credential|access.?key|private.?key)[\w-]*[\s\"':=]*$")
PLAIN_HINT = re.compile(r"(?i)(?:commit|checksum|sha\d*|md5|digest|hash|revision|uuid|guid|order|invoice|id|build)[\s\"':=]*$")
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
SAMPLE_PATH = re.compile(r"(?i)(?:^|[/_.-])(?:tests?|fixtures?|examples?|samples?|docs?|lock|min)(?:[/_.-]|$)")
PREFIX = re.compile(r"AKIA[A-Z2-7]|gh[opsu]_|[sr]k_live_|xox[abp]-|AIza|eyJ|-----BEGIN")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+(?:-----END (?:[A-Z]+ )*PRIVATE KEY-----)?")
#: What is meant to be seen: certificates, public keys, checksums of files, embedded images, links without a password.
PUBLIC = re.compile(r"""-----BEGIN (?:[A-Z0-9]+ )*(?:CERTIFICATE(?: REQUEST)?|PUBLIC KEY)-----[A-Za-z0-9+/=\s]+"""
                    r"""|\b(?:ssh-(?:rsa|dss|ed25519)|ecdsa-sha2-[a-z0-9]+) [A-Za-z0-9+/=]+|\bsha(?:1|256|384|512)[-:][A-Za-z0-9+/=]+"""
                    r"""|\bdata:[\w/.+-]*(?:;[\w=-]+)*;base64,[A-Za-z0-9+/=]+|\bhttps?://(?![^\s/"'<>]*@)[^\s"'<>]+""")
NEAR = 40
MASK = "[secret]"


class Scanner(NamedTuple):
    """A trained scanner: the dictionary, the weight of each character transition, the trees."""
    words: frozenset[str]
    transitions: dict[str, float]
    trees: list[forest.Tree]


def dictionary(model: bytes) -> list[str]:
    """The whole words of at least three letters in a tokenizer file."""
    tokens = json.loads(model)["model"]["vocab"]
    return sorted(word for token in tokens if token.endswith("</w>")
                  and len(word := token.removesuffix("</w>")) >= 3 and word.isascii() and word.isalpha())


def character_transitions(words: list[str]) -> dict[str, float]:
    """How surprising each pair of neighbouring letters is, in bits, among dictionary words."""
    pairs = Counter(word[at:at + 2] for word in words for at in range(len(word) - 1))
    firsts = Counter(word[at] for word in words for at in range(len(word) - 1))
    return {pair: -math.log2(count / firsts[pair[0]]) for pair, count in pairs.items()}


def covered(candidate: str, words: frozenset[str]) -> float:
    """The share of a candidate's characters that dictionary words of 3 to 12 letters cover."""
    text, at, total = candidate.lower(), 0, 0
    while at < len(text):
        size = next((size for size in range(min(12, len(text) - at), 2, -1) if text[at:at + size] in words), 0)
        total += size
        at += size or 1
    return total / len(text)


def public_parts(text: str) -> list[tuple[int, int]]:
    """Start and end of the public parts of a text, in order."""
    return [match.span() for match in PUBLIC.finditer(text)]


def features(candidate: str, before: str, after: str, path: str, public: bool, words: frozenset[str],
             transitions: dict[str, float]) -> list[float]:
    """What the forest sees of a candidate.  ``public`` tells whether it lies in a public part."""
    size, lower = len(candidate), candidate.lower()
    digits = sum(map(str.isdigit, candidate))
    kinds = ["0" if x.isdigit() else "a" if x.islower() else "A" if x.isupper() else "-" for x in candidate]
    return [
        size, digits / size, sum(x == "A" for x in kinds) / size, sum(x == "-" for x in kinds) / size,
        len(set(candidate)) / min(size, 64), all(x in "0123456789abcdef" for x in candidate),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        sum(transitions.get(lower[at:at + 2], 12.0) for at in range(size - 1)) / size,
        covered(candidate, words), bool(PREFIX.match(candidate)), candidate.count("/"),
        bool(SECRET_HINT.search(before)), bool(PLAIN_HINT.search(before)), bool(ASSIGNED.search(before)),
        after[:1] in ("\"", "'"), bool(SAMPLE_PATH.search(path)),
        after[:1] == "@" and bool(IN_URL.search(before)), bool(PLACEHOLDER.fullmatch(candidate)), candidate.count(" "), public,
    ]


def _inside(parts: list[tuple[int, int]], at: int) -> bool:
    number = bisect_right(parts, (at, math.inf)) - 1
    return number >= 0 and at < parts[number][1]


def train(findings: list[Finding], words: list[str]) -> Scanner:
    """Fit a scanner to labelled findings."""
    known, transitions = frozenset(words), character_transitions(words)
    rows = np.array([features(*x[:4], _inside(public_parts(x.before + x.candidate + x.after), len(x.before)), known, transitions)
                     for x in findings], float)
    return Scanner(known, transitions, forest.train(rows, np.array([finding.secret for finding in findings])))


def starter_scanner(tokenizer_dir: str | None = None) -> Scanner:
    """A scanner trained on the starter findings, with a tokenizer's words as dictionary."""
    words = dictionary(tables.tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return train(starter_findings(words), words)


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of everything in a text that could be a secret, in order; some overlap."""
    spans = {match.span() for match in CANDIDATE.finditer(text)}
    for pattern in (ASSIGNED_VALUE, URL_PASSWORD, PRIVATE_KEY):
        spans.update(match.span(match.lastindex or 0) for match in pattern.finditer(text))
    return sorted(spans)


def find(text: str | None, path: str | None, scanner: Scanner) -> list[tuple[int, int, float]]:
    """Start, end and chance of every candidate that is more likely a secret than not."""
    text = text or ""
    spans = candidates(text)
    if not spans:
        return []
    public = public_parts(text)
    rows = np.array([features(text[a:b], text[max(0, a - NEAR):a], text[b:b + NEAR], path or "", _inside(public, a), scanner.words,
                              scanner.transitions) for a, b in spans], float)
    found: list[tuple[int, int, float]] = []
    for (a, b), chance in zip(spans, forest.chance(scanner.trees, rows).tolist()):
        if chance >= 0.5:
            if found and a < found[-1][1]:
                first, last, other = found.pop()
                a, b, chance = first, max(b, last), max(chance, other)
            found.append((a, b, chance))
    return found


def scan(docs: DataFrame, scanner: Scanner, key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """A row per secret: doc_id, start and end in code points, length, chance, and the first
    four characters.  The secret itself is not copied."""
    sent = docs.sparkSession.sparkContext.broadcast(scanner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, words, place in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                body = words.as_py()
                rows += [(doc_id, a, b, b - a, chance, body[a:a + 4]) for a, b, chance in find(body, place.as_py(), sent.value)]
            if rows:
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.schema.field(0).type), *map(pa.array, columns[1:])],
                    names=["doc_id", "start", "end", "length", "chance", "begins"])

    return docs.select(F.col(key), F.col(text), F.col(path).cast("string")).mapInArrow(
        run, f"doc_id {dict(docs.dtypes)[key]}, start long, end long, length long, chance double, begins string")


def redacted(docs: DataFrame, scanner: Scanner, text: str = "text", path: str = "source") -> Column:
    """The text column with every secret replaced by ``MASK``."""
    sent = docs.sparkSession.sparkContext.broadcast(scanner)

    def mask(body: str | None, place: str | None) -> str | None:
        for a, b, _ in reversed(find(body, place, sent.value)):
            body = body[:a] + MASK + body[b:]
        return body

    @F.arrow_udf("string")
    def run(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([mask(x.as_py(), y.as_py()) for x, y in zip(texts, paths)], pa.string())

    return run(F.col(text), F.col(path).cast("string"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in the documents."""
    return scan(tables.read(spark, folder, "documents"), starter_scanner())
