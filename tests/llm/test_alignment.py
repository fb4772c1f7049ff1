import base64
import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorflow.llm import alignment, tables


@pytest.fixture(scope="module")
def vocabularies():
    return tables.tokenizer_file("byte_bpe_50k.tiktoken"), tables.tokenizer_file("piece_bpe_32k.model")


def by_hand(rows, pieces, ranks):
    """The measures of each text, token by token."""
    a_side = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    token = {int(rank): base64.b64decode(text) for text, rank in map(bytes.split, ranks.splitlines())}
    b_bytes = [bytes([int(p[3:-1], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
               for i in range(b_side.get_piece_size()) for p in [b_side.id_to_piece(i)]]
    held, found = Counter(), []
    for doc_id, text in rows:
        spans = []
        for ids, known in ((a_side.encode(" " + (text or ""), add_special_tokens=False).ids, token), (b_side.encode(text or ""), b_bytes)):
            side, at = [], 0
            for i in ids:
                side.append((i, at, at + len(known[i])))
                at += len(known[i])
            spans.append(side)
        a, b = spans
        if not text or b"".join(b_bytes[i] for i, _, _ in b) != f" {text}".encode():
            found.append((doc_id, 0, 0, 0, [], ""))
            continue
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in spans))
            start = cut
        held.update(set(links))
        found.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = defaultdict(int)
    for (i, _), count in held.items():
        most[i] = max(most[i], count)
    return sorted((doc_id, n_a, n_b, n_groups, len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), sha)
                  for doc_id, n_a, n_b, n_groups, links, sha in found)


def test_equals_aligning_token_by_token(spark, odd_docs, vocabularies, monkeypatch):
    docs = odd_docs.where("length(text) < 5000 or text is null")
    extra = [(900, "<|endoftext|> <s>a</s> <unk>", "x", 0, False, "k"), (901, "tab\tand\x00 ▁ and ﬁ   é\n\n  end ", "x", 0, False, "k")]
    docs = docs.union(spark.createDataFrame(extra, docs.schema))
    expected = by_hand([(row.doc_id, row.text) for row in docs.collect()], vocabularies[1], vocabularies[0])
    for size in (alignment.PAIRS_PER_CHUNK, 100):
        monkeypatch.setattr(alignment, "PAIRS_PER_CHUNK", size)
        found = alignment.alignments(docs.withColumn("digest", F.lit(1)).withColumn("chunk", F.lit("c")), *vocabularies)
        assert sorted(map(tuple, found.collect())) == expected


def test_empty_table(odd_docs, vocabularies):
    assert alignment.alignments(odd_docs.limit(0), *vocabularies).count() == 0
    assert [tuple(row)[1:] for row in alignment.alignments(odd_docs.where("text is null"), *vocabularies).collect()] == [(0,) * 6 + ("",)]
