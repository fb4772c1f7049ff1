"""Encoders against the libraries they stand for, packing against its limits, shards by round trip."""
import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorflow.llm import byte_bpe, packing, tables, token_store
from sensorflow.llm.words import encoder
from sensorflow.session import scratch_path

WORD_MODEL = tables.tokenizer_file("word_bpe_49k.json")
RANKS = tables.tokenizer_file("byte_bpe_multi_50k.tiktoken")
CODEC = byte_bpe.ByteBpe(RANKS)
TIKTOKEN = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=CODEC.ranks, special_tokens={})
TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
TOKENIZER.encode_special_tokens = True

ANY_TEXT = st.text(st.characters(exclude_categories=["Cs"], max_codepoint=0x1FFFF) | st.sampled_from("aetions  \t\n'.0É̈"), max_size=80)


def ids_of(text):
    return TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(ANY_TEXT)
def test_word_encoder_gives_the_library_ids(text):
    assert np.frombuffer(encoder(WORD_MODEL).packed(text), "<u4").tolist() == ids_of(text)


def test_every_latin_greek_and_cyrillic_character():
    text = " ".join(f"{chr(code)} ab{chr(code)}e" for code in range(0x20, 0x600))
    assert np.frombuffer(encoder(WORD_MODEL).packed(text), "<u4").tolist() == ids_of(text)


@settings(max_examples=400, deadline=None)
@given(ANY_TEXT)
def test_byte_bpe_gives_the_library_ids(text):
    ids = CODEC.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == TIKTOKEN.encode_ordinary(text)
    assert CODEC.decode(ids).decode() == text


def test_long_matches():
    for text in ("ab" * 20000, " " * 5000, "Über" * 900, "<|endoftext|> it's"):
        assert np.frombuffer(CODEC.encode(text), "<u4").tolist() == TIKTOKEN.encode_ordinary(text)


def test_digests_of_texts(odd_docs, odd_texts):
    expected = sorted((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                       hashlib.sha256(text.encode()).hexdigest())
                      for doc_id, text in odd_texts for ids in [TIKTOKEN.encode_ordinary(text)])
    assert sorted(map(tuple, byte_bpe.digest_texts(odd_docs, RANKS).collect())) == expected
    row = byte_bpe.encode_texts(odd_docs.where("doc_id = 7"), RANKS).first()
    assert bytes(row.decoded).decode() == dict(odd_texts)[7]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40)))
def test_plan_places_every_piece_once(counts):
    used = defaultdict(list)
    seen = Counter()
    by_length = defaultdict(list)
    for placement in packing.plan(counts, 30):
        by_length[placement.length].append(placement)
    for length, count in counts.items():
        for rank in range(count):
            place = max((x for x in by_length[length] if x.rank <= rank), key=lambda x: x.rank)
            nth = rank - place.rank
            used[place.sequence + nth // place.each].append((place.offset + nth % place.each * length, length))
            seen[length] += 1
    assert seen == counts
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 30
    total = sum(length * count for length, count in counts.items())
    assert len(used) <= 1 + max(1.5 * total / 30, sum(n for x, n in counts.items() if 2 * x > 30) + total / 20)


def test_packed_documents(odd_docs, odd_texts):
    rows = packing.pack(tables.stored(packing.cut_texts(odd_docs, WORD_MODEL, 256), "pieces"), 256).collect()
    expected = Counter()
    for doc_id, text in odd_texts:
        ids = [*ids_of(text), 0]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start:start + 256]
            expected[doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        assert [a for a, _ in sorted(places)] == np.cumsum([0, *(b for _, b in sorted(places))]).tolist()[:-1]
        assert sum(b for _, b in places) <= 256
    assert len(sequences) <= 1.1 * sum(row.length for row in rows) / 256 + 1
    empty = packing.cut_texts(odd_docs.limit(0), WORD_MODEL)
    assert packing.pack(tables.stored(empty, "pieces")).count() == 0


def test_perfect_hash_has_a_slot_for_each_key():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 40, 5000)).astype(np.uint64)
    index = token_store.PerfectHash.build(keys)
    assert sorted(index.slots(keys).tolist()) == list(range(len(keys)))


def test_stored_ids_are_found_by_key(spark, odd_docs, odd_texts):
    shards = token_store.write(odd_docs, scratch_path(spark, "ids"), WORD_MODEL)
    keys = odd_docs.select("doc_id").distinct()
    rows = sorted(map(tuple, token_store.look_up(keys, shards).collect()))
    expected, start = [], 0
    for doc_id, text in sorted(odd_texts):
        ids = [*ids_of(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows == expected
    assert token_store.look_up(spark.range(1000, 1400), shards).count() == 0


@pytest.mark.parametrize("rows", [[], [(None, "x")]])
def test_stores_without_keys(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = token_store.write(docs, scratch_path(spark, "ids"), WORD_MODEL)
    keys = spark.createDataFrame([(token_store.NO_KEY,)], "key long")
    assert [row.doc_id for row in token_store.look_up(keys, shards).collect()] == [None] * len(rows)


def test_ids_too_large_for_a_shard_are_refused(odd_docs):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="70000"):
        token_store.write(odd_docs, "unused", model.to_str().encode(), end_id=70_000)
