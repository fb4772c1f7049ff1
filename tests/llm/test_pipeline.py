"""The corpus pipeline on a small table with nulls, copies, near copies and credentials."""

import corpus_pipeline
from sensorflow.llm import tables

# made up for this test
TOKEN = "9f2c4be17a60d3358e41c7b2a95d0f6e83b1c4d7"


def test_every_stage_decides_on_what_the_one_before_kept(spark, data_dir, scratch):
    docs = tables.read(spark, f"{data_dir}/sf0.001", "documents")
    good = max((row for row in docs.join(tables.read(spark, f"{data_dir}/sf0.001", "labels").where("quality = 1"), "doc_id")
                .collect()), key=lambda row: 500 < len(row.text) < 4000)
    words = good.text.split(" ")
    near = " ".join([*words[:-1], "changed"])
    added = [(9001, None), (9002, ""), (9003, good.text), (9004, good.text.replace(" ", "  ", 3)), (9005, near),
             (9006, f'{" ".join(reversed(words))} token = "{TOKEN}"')]
    rows = spark.createDataFrame([(key, text, "en", "made up", len(text or "")) for key, text in added], docs.schema)
    docs.unionByName(rows).unionByName(rows.where("doc_id = 9003")).write.parquet(f"{scratch}/documents.parquet")
    tables.read(spark, f"{data_dir}/sf0.001", "labels").write.parquet(f"{scratch}/labels.parquet")

    now, kept = tables.read(spark, scratch, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, now = now, tables.stored(stage(spark, now, scratch), "stage")
        assert now.columns == docs.columns
        kept[name] = {row.doc_id: row.text for row in now.collect()}
        assert kept[name].keys() <= {row.doc_id for row in before.select("doc_id").collect()}
    scored, distinct, different, masked = kept.values()
    assert {9003, 9004, 9005, 9006} <= scored.keys()
    alike = {good.doc_id, 9003, 9004}
    assert len(alike & distinct.keys()) == 1 and 9005 in distinct
    assert len((alike | {9005}) & different.keys()) == 1
    assert masked[9006] == different[9006].replace(TOKEN, "[secret]") != different[9006]
    assert now.where("n_chars <> char_length(text)").count() == 0

    packed = corpus_pipeline.STAGES[-1][1](spark, now, scratch)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == masked.keys()


def test_empty_tables(spark, data_dir, scratch):
    for name in ("documents", "labels"):
        tables.read(spark, f"{data_dir}/sf0.001", name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
