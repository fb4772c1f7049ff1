"""Starter labels for the secret scanner: what credentials look like, and what only looks so.

The rows follow the published formats of common credentials, and those of the identifiers,
checksums, numbers, paths and long words that scanners report by mistake.  All of them are
made up by a seeded random generator; none was ever valid.  Teams add their own reviewed
findings as further rows of the same shape.
"""

from __future__ import annotations

import random
from typing import NamedTuple

HEX = "0123456789abcdef"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BASE32 = UPPER + "234567"
LETTERS = UPPER + UPPER.lower()
BASE62 = LETTERS + "0123456789"
SYMBOLS = "!#$%&*+-.:;=?@^_~"
SECRET_NAMES = ("token", "secret", "password", "passwd", "api_key", "apikey", "auth", "access_key", "private_key")
PLAIN_NAMES = ("commit", "checksum", "sha1", "md5", "digest", "revision", "uuid", "order", "invoice", "id", "build")


class Finding(NamedTuple):
    """A candidate, the text around it, the path it was found at, and whether it is a secret."""
    candidate: str
    before: str
    after: str
    path: str
    secret: bool


def starter_findings(words: list[str], rows: int = 6000, seed: int = 1) -> list[Finding]:
    """Labelled findings, half of them secrets, set among ``words``."""
    draw = random.Random(seed)

    def some(alphabet: str, size: int) -> str:
        return "".join(draw.choice(alphabet) for _ in range(size))

    def named(names: tuple[str, ...]) -> str:
        return draw.choice(names) + draw.choice(("=", " = ", ": ", ' = "', '="', ": '"))

    def long_word() -> str:
        word = ""
        while len(word) < 16:
            word += draw.choice(words)
        return draw.choice((word, word.upper(), word.capitalize()))

    def password() -> str:
        word = draw.choice(words)
        if draw.random() < 0.5:
            word = word.translate(str.maketrans("aeio", "4310"))
        parts = [draw.choice((word, word.capitalize())), some("0123456789", draw.randint(1, 4)), some(SYMBOLS, draw.randint(0, 2))]
        if draw.random() < 0.3:
            draw.shuffle(parts)
        return "".join(parts) if len(word) > 3 else "".join(parts) + some(BASE62, 4)

    def url() -> str:
        return draw.choice(("postgres", "mysql", "redis", "amqp", "mongodb", "https", "ftp")) + "://" + draw.choice((*words, "")) + ":"

    def host() -> str:
        return "@" + draw.choice(words) + draw.choice(("", ".example.com", ":5432/" + draw.choice(words)))

    def code() -> str:
        one, two = draw.choice(words), draw.choice(words)
        return draw.choice((f"{one}_{two}", f"{one}.{two}", f"{one}_{two}(", f"{one}.{two}[", f"${{{one.upper()}_{two.upper()}",
                            f"${one.upper()}", f"{{{{ {one}", f"/{one}/{two}", f"https://{one}.example.com/{two}", f"{one}{two.capitalize()}"))

    def block() -> str:
        return "".join(some(BASE62 + "+/", 64) + "\n" for _ in range(draw.randint(1, 3)))

    def link() -> str:
        return f"https://{draw.choice(words)}.example.com/" + "/".join(draw.choice(words) for _ in range(draw.randint(1, 3)))

    secrets = (
        lambda: ("", "AKIA" + some(BASE32, 16)),
        lambda: (named(SECRET_NAMES), "AKIA" + some(BASE32, 16)),
        lambda: (named(SECRET_NAMES), some(HEX, draw.choice((16, 18, 20, 24, 32, 40, 64)))),
        lambda: (named(SECRET_NAMES), some(BASE62, draw.randint(16, 48))),
        lambda: (named(SECRET_NAMES), some(BASE62 + "+/", 40)),
        lambda: ("", draw.choice(("ghp_", "gho_", "ghs_")) + some(BASE62, 36)),
        lambda: ("", draw.choice(("sk_live_", "rk_live_", "xoxb-")) + some(BASE62, 24)),
        lambda: ("", "AIza" + some(BASE62 + "-_", 35)),
        lambda: ("Bearer ", "eyJ" + some(BASE62 + "-_", draw.randint(30, 90))),
        lambda: (named(SECRET_NAMES), password()),
        lambda: (named(SECRET_NAMES), password()),
        lambda: (named(SECRET_NAMES), some(BASE62, 1) + some(BASE62 + SYMBOLS, draw.randint(6, 22)) + some(BASE62, 1)),
        lambda: (url(), draw.choice((password(), some(BASE62 + SYMBOLS, draw.randint(6, 24)))), host()),
        lambda: (url(), draw.choice(words), host()),
        lambda: ("", f"-----BEGIN {draw.choice(('', 'RSA ', 'EC '))}PRIVATE KEY-----\n" + block() + "-----END PRIVATE KEY-----"),
        lambda: (link() + "?" + draw.choice(("access_token=", "api_key=", "token=")), some(BASE62, draw.randint(20, 44))),
    )
    others = (
        lambda: (named(PLAIN_NAMES), some(HEX, draw.choice((32, 40, 64)))),
        lambda: ("", some(HEX, draw.choice((32, 40, 64)))),
        lambda: ("", some("0123456789", draw.randint(16, 22))),
        lambda: (named(PLAIN_NAMES), "-".join(some(HEX, size) for size in (8, 4, 4, 4, 12))),
        lambda: ("", long_word()),
        lambda: ("", long_word() + some("0123456789", draw.randint(1, 3))),
        lambda: ("", "/".join(draw.choice(words) for _ in range(5)) + "/" + some("0123456789", 4)),
        lambda: ("", "-".join(some("0123456789", size) for size in (4, 4, 4, 4))),
        lambda: (named(SECRET_NAMES), draw.choice("xX0*-_1") * draw.randint(16, 32)),
        lambda: (named(SECRET_NAMES), draw.choice(("your", "my", "example", "insert")) + "_" + long_word()),
        lambda: (named(SECRET_NAMES), draw.choice((str.lower, str.upper, str.capitalize))(draw.choice(words))),
        lambda: (draw.choice(SECRET_NAMES) + ': "', " ".join(draw.choice(words) for _ in range(draw.randint(2, 9)))),
        lambda: (named(SECRET_NAMES), some("0123456789", draw.randint(1, 5))),
        lambda: (named(SECRET_NAMES), draw.choice(".,:-/").join(some("0123456789", draw.randint(1, 4)) for _ in range(draw.randint(2, 3)))),
        lambda: (named(SECRET_NAMES), draw.choice("xX*.-") * draw.randint(1, 15)),
        lambda: (named(SECRET_NAMES), code()),
        lambda: (named(SECRET_NAMES), code()),
        lambda: ("-----BEGIN CERTIFICATE-----\n" + block() * draw.randint(0, 1), some(BASE62 + "+/", 64), "\n" + block() + "-----END CERTIFICATE-----"),
        lambda: ("-----BEGIN PUBLIC KEY-----\n", some(BASE62 + "+/", 64), "\n" + block() + "-----END PUBLIC KEY-----"),
        lambda: (draw.choice(("ssh-rsa ", "ssh-ed25519 ")), "AAAA" + some(BASE62 + "+/", draw.choice((64, 180, 368)))),
        lambda: (draw.choice(("integrity=\"", "", "nginx@")) + "sha" + draw.choice(("256", "384", "512")) + "-", some(BASE62 + "+/", draw.choice((43, 64, 86)))),
        lambda: (draw.choice(("src=\"", "url(")) + f"data:image/{draw.choice(('png', 'gif', 'jpeg'))};base64,", some(BASE62 + "+/", draw.randint(40, 400))),
        lambda: (link() + "/", some(BASE62 + "-_", draw.randint(16, 60)), draw.choice(("", "/edit", ".js", "?usp=sharing"))),
        lambda: (link() + "/", some(HEX, draw.choice((32, 40, 64))), draw.choice(("", "/", ".js", ".png"))),
        lambda: (url(), draw.choice(("*" * draw.randint(3, 9), "x" * draw.randint(3, 9), f"${{{draw.choice(words).upper()}}}")), host()),
    )
    found = []
    for number in range(rows):
        secret = number % 2 == 0
        name, candidate, *end = draw.choice(secrets if secret else others)()
        path = draw.choice(("src/app.py", "config/prod.env", "deploy.yaml", "notes.txt", "") if secret or draw.random() < 0.7
                           else ("tests/fixtures/sample.json", "docs/example.md", "package-lock.json"))
        before, after = (" ".join(draw.choice(words) for _ in range(3)) for _ in range(2))
        end = end[0] if end else '"' if name.endswith('"') else draw.choice(('"', "'", ""))
        found.append(Finding(candidate, f"{before} {name}", f"{end} {after}", path, secret))
    return found
