import random

import pytest

WORDS = "the of and to in is you that it he was for on are as with his they at be this have from or one had by word but not".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls, blanks, copies, a repeated row, a long text and clashing column names."""
    draw = random.Random(5)
    texts = [None, "", " ", "\n", "One two  three.", "One two\tthree.", "One two three.", "ÀÉ Straße 漢字 🙂", "a" * 3000]
    texts += [" ".join(draw.choice(WORDS) for _ in range(draw.choice((3, 40, 400)))) for _ in range(60)]
    texts += [texts[20], texts[20] + " ", texts[21].replace("the", "this", 1), " ".join(draw.choice(WORDS) for _ in range(9000))]
    rows = [(number, text, "x", number % 3, False, "k") for number, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, source string, n_chars long, kept boolean, fingerprint string")


@pytest.fixture(scope="session")
def odd_texts(odd_docs):
    return [(row.doc_id, row.text or "") for row in odd_docs.collect()]
