import random

from pyspark.sql import functions as F

from sensorflow.llm import quality, secrets, tables
from sensorflow.llm.findings import starter_findings

WORDS = secrets.dictionary(tables.tokenizer_file("word_bpe_49k.json"))


def test_held_out_accuracy(spark, data_dir):
    rows = quality.document_quality(spark, f"{data_dir}/sf0.1").join(
        tables.read(spark, f"{data_dir}/sf0.1", "labels").where("quality is not null"), "doc_id")
    assert rows.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.95


def test_quality_of_odd_rows(spark, odd_docs):
    labels = odd_docs.select("doc_id", F.when(F.col("doc_id") % 5 > 0, (F.length("text") > 500).cast("int")).alias("quality"))
    model = quality.fit(odd_docs, labels)
    scores = odd_docs.select("doc_id", quality.score(odd_docs, model).alias("score")).collect()
    assert len(scores) == odd_docs.count() and all(0 <= row.score <= 1 for row in scores)
    unlabelled = quality.fit(odd_docs, labels.where("quality is null"))
    assert odd_docs.select(quality.score(odd_docs, unlabelled).alias("score")).distinct().collect() == [(0.5,)]


def test_scanner_separates_findings_it_has_not_seen():
    scanner = secrets.starter_scanner()
    found = starter_findings(WORDS, 800, seed=9)
    right = sum(bool([x for x in secrets.find(f"{f.before}{f.candidate}{f.after}", f.path, scanner)]) == f.secret for f in found)
    assert right > 0.95 * len(found)


def test_secrets_are_masked_and_clean_texts_kept(spark, odd_docs):
    draw = random.Random(3)  # the key and the token are made up for this test
    key, token = "AKIA" + "".join(draw.choices("ABCDEFG234567", k=16)), "".join(draw.choices("0123456789abcdef", k=40))
    text = f'Überall {key} steht token = "{token}" und 4041894974608795 hier.'
    docs = odd_docs.unionByName(odd_docs.limit(1).withColumn("doc_id", F.lit(999).cast("long")).withColumn("text", F.lit(text)))
    scanner = secrets.starter_scanner()
    rows = secrets.scan(docs, scanner).collect()
    assert [(row.doc_id, text[row.start:row.end]) for row in sorted(rows, key=lambda row: row.start)] == [(999, key), (999, token)]
    masked = {row.doc_id: row.masked for row in docs.select("doc_id", secrets.redacted(docs, scanner).alias("masked")).collect()}
    assert masked.pop(999) == text.replace(key, secrets.MASK).replace(token, secrets.MASK)
    assert masked == {row.doc_id: row.text for row in odd_docs.collect()}


def test_short_passwords_are_masked(spark):
    scanner = secrets.starter_scanner()
    # the passwords are made up for this test
    texts = {'password = "Tr0ub4dor&3" # old': 'password = "[secret]" # old', "see postgres://user:pa55!x@host/a": "see postgres://user:[secret]@host/a",
             '{"passwd": "hunter2"}': '{"passwd": "[secret]"}', "password: str = 'x9!q Z7'": "password: str = '[secret]'",
             "token=" + "aB3x" * 5 + "&9!": "token=[secret]"}
    texts |= {text: text for text in ("password: required", "max_tokens = 512", "tokens: 1,024", "token = get_token()", "author: Miller",
                                      'password = os.environ["DB"]', "amqp://user:${SECRET}@host", "http://host:80/a@b")}
    docs = spark.createDataFrame([(text, "") for text in texts], "text string, source string")
    assert {row.text: row.masked for row in docs.select("text", secrets.redacted(docs, scanner).alias("masked")).collect()} == texts


# written for this test after public formats; none of the values belongs to anyone
PUBLIC_TEXTS = [
    "-----BEGIN CERTIFICATE-----\nMIIDdzCCAl+gAwIBAgIEAgBBuTANBgkqhkiG9w0BAQUFADBaMQswCQYDVQQGEwJJ\nRTESMBAGA1UEChMJU2FtcGxlQ29ycDETMBEGA1UECxMKU2FtcGxlVHJ1c3QxIjAg\n"
    "BgNVBAMTGVNhbXBsZSBDeWJlclRydXN0IFJvb3QwHhcNMDAwNTEyMTg0NjAwWhcN\n-----END CERTIFICATE-----",
    "Add this key: ssh-rsa AAAAB3NzaC1yc2EAAAADAQABAAABAQDKwPq7Yt0x8VbU2sJr4hF6mZc1LdXgNf5oEiTnRyKa9WvHuBjCe3SqMlGz anna@laptop",
    "ssh-ed25519 AAAAC3NzaC1lZDI1NTE5AAAAIJ8vQ2mTn4Lx7RbWcYpZsKfHd0uEoGaVi5XtNr1MqBjC deploy",
    '<link href="a.css" integrity="sha384-oqVuBfXRKap7fdgcDY5uykM6+R9GqQ8K/uxz9rx7HNQlGYl1kPzQho2wx4JwY8wC" crossorigin>',
    'integrity sha512-tJ1bQkzQ2wGmS7vLr8NfXpYc0DhEaVi4UoKqZsTnRy6MxWgBjHl3CeFdOu9PtIv5SaKmXrQwYzNbLcGhJfDk2A==',
    '<img alt="dot" src="data:image/gif;base64,R0lGODlhAQABAIAAAAAAAP///yH5BAEAAAAALAAAAAABAAEAAAIBRAA7">',
    "The minutes are at https://docs.example.com/document/d/1CyjNWt1YSB6oGNeLwCeCAkhnVVrqumct85PhwF3vqnt/edit for all to read.",
    "See https://git.example.org/tools/parser/commit/9fcfb02d0ae598e95dc970b74767f19372d61af8 for the change.",
    "commit 7c211433f02071597741e6ff5a8ea34789abbf43", "e3b1c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b856  empty.txt",
    "docker pull nginx@sha256:4c0fdaa8b6341bfdeca5f18f7837462c80cff90527ee35ef185571e1c327beac",
]


def test_public_texts_are_left_alone():
    scanner = secrets.starter_scanner()
    for text in PUBLIC_TEXTS:
        assert [text[a:b] for a, b, _ in secrets.find(text, "", scanner)] == []


def test_private_keys_and_tokens_in_links_are_found():
    scanner = secrets.starter_scanner()
    key = PUBLIC_TEXTS[0].replace("CERTIFICATE", "RSA PRIVATE KEY")  # made up: no key has these bytes
    assert [(a, b) for a, b, _ in secrets.find(f"old: {key} end", "", scanner)] == [(5, 5 + len(key))]
    link, token = "https://api.example.com/v1/users?access_token=", "q7Rk2mXw9ZtLb4VnYc6HsJd1PfGa8Eu3"
    assert [(link + token)[a:b] for a, b, _ in secrets.find(link + token, "", scanner)] == [token]


def test_one_model_for_any_partitioning(spark):
    # made-up texts and labels
    rows = [(n, " ".join(WORDS[(n * k) % len(WORDS)] for k in range(3, 12)), n % 2) for n in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    models = [quality.fit(docs.select("doc_id", "text").repartition(parts), docs.select("doc_id", "quality")) for parts in (1, 5)]
    assert models[0].bias == models[1].bias and (models[0].weights == models[1].weights).all()
