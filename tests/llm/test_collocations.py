import random
import re
from collections import Counter, defaultdict

from sensorflow.llm import collocations


def by_hand(rows, least, most, share=80):
    """The collocations by plain counting."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3, 4):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        scored = []
        for p, a in found.items():
            if not inside[p] or 100 * inside[p] < share * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_rows():
    """Made-up texts: few words, a passage that repeats, odd blanks and punctuation, nulls."""
    draw = random.Random(3)
    passage = "nobody shall be held to answer for any loss that comes of using these notes in any way at all"
    words = "Alpha beta gamma delta, eta theta. iota kappa\tlambda  mu nu é ß ; : !".split(" ")
    rows = [(None, None), ("", "en"), (" \t\n", "en"), (". , ;", None), ("word " * 500, "en")]
    for number in range(300):
        text = " ".join(draw.choice(words) for _ in range(draw.choice((1, 2, 3, 5, 30))))
        text += draw.choice(("", "\n", " ", ".")) + (passage if number % 5 == 0 else "") + draw.choice(("", " to the end", "!"))
        rows.append((text, draw.choice(("en", "en", "de", None))))
    return rows + rows[-3:]


def test_equals_plain_counting(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n long, phrase string")
    for words_at_once in (collocations.WORDS_AT_ONCE, 50):
        monkeypatch.setattr(collocations, "WORDS_AT_ONCE", words_at_once)
        for least, most in ((3, 40), (8, 2000)):
            found = sorted(map(tuple, collocations.collocations(docs.repartition(3), least, most).collect()))
            assert found == by_hand(rows, least, most)
            assert len(found) > 20


def test_paths_hold_whole_passages(spark):
    rows = made_up_rows()
    counts = collocations.phrase_counts(spark.createDataFrame(rows, "text string, lang string"), 5)
    passages = [row.passage for row in collocations.fixed_passages(counts).collect()]
    assert any("shall be held to answer for any loss that comes of using these notes in any way at all" in x for x in passages)


def test_empty_and_rare(spark):
    docs = spark.createDataFrame([("one two three", "en")], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0
