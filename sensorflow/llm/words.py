"""Token ids of whole texts through a ``tokenizers`` model, each distinct word encoded once.

The model drops white space and capitals and never joins characters across white space, so
the ids of a text are those of its lower-case words in order.  Nor does it join a letter
with punctuation after it, so a word's end marks are looked up apart.  Words of small
letters alone need none of the model's clean-up, so they go straight to its merges.  A
worker keeps the ids of the words it has met, also for its later tasks.
"""

from __future__ import annotations

import os
from unicodedata import is_normalized

import numpy as np

from sensorflow.llm.kept import kept

MOST_WORDS = 300_000  # kept per worker, about 60 MB
WORDS_AT_ONCE = 400
SEPARATOR = "\x01"  # a control character, which the model gives an id of its own
END_MARKS = b".,;:!?*&%$#|)\"'"
WORD_END = "</w>"  # ends the last token of every word


def encoder(model: bytes) -> "WordEncoder":
    """This worker's encoder for a tokenizer file."""
    return kept(("words", hash(model)), lambda: WordEncoder(model))


def is_plain(word: str) -> bool:
    """Whether the model's clean-up leaves a word as it is and in one part: small Latin, Greek
    or Cyrillic letters, each a single character."""
    return word.isalpha() and (word.isascii() or (
        max(word) < "\u0530" and word == word.lower() and is_normalized("NFC", word)))


class WordEncoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids."""

    def __init__(self, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(model.decode("utf-8"))
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.separator, = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.merges.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}

    def packed(self, text: str | None) -> bytes:
        """The ids of ``text``; none for a null or blank text."""
        words = (text or "").encode("utf-8").lower().split()
        distinct = set(words)
        if new := distinct.difference(self.known):
            self.learn(new, distinct)
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, new: set[bytes], distinct: set[bytes]) -> None:
        """Keep the ids of the ``new`` of a text's ``distinct`` words."""
        if len(self.known) + len(new) > MOST_WORDS:
            self.known.clear()
            new = distinct.copy()
        marked = [(word, stem) for word in new if (stem := word.rstrip(END_MARKS)) != word and stem[-1:].isalnum()]
        new.difference_update(word for word, _ in marked)
        for word, stem in marked:
            new.update((stem, word[len(stem):]))
        self.encode(list(new.difference(self.known)))
        self.known.update((word, self.known[stem] + self.known[word[len(stem):]]) for word, stem in marked)

    def encode(self, words: list[bytes]) -> None:
        """Have the model encode words, many in one call."""
        plain, others = [], []
        for word in words:
            (plain if word.isalpha() or is_plain(word.decode("utf-8")) else others).append(word)
        for at in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[at:at + WORDS_AT_ONCE]
            text = b" ".join(part).decode("utf-8")
            ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            self.keep(part, ids, np.flatnonzero(self.ends_word[ids]) + 1, 0)
        apart = [[word] for word in others if SEPARATOR.encode() in word]
        others = [word for word in others if SEPARATOR.encode() not in word]
        for part in (*apart, *(others[at:at + WORDS_AT_ONCE] for at in range(0, len(others), WORDS_AT_ONCE))):
            text = f" {SEPARATOR} ".encode().join(part).decode("utf-8")
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            inner = np.flatnonzero(ids == self.separator) if len(part) > 1 else ids[:0]
            self.keep(part, ids, np.append(inner, len(ids)), 1)

    def keep(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray, between: int) -> None:
        """Keep the ids of words that lie one after another, ``between`` ids apart."""
        packed, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self.known[word] = packed[4 * start:4 * end]
            start = end + between
