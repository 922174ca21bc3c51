"""The whole corpus pipeline on small made-up documents."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(90)) for _ in range(30)]
    texts[3] += " write to someone@mail.example.org"
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in enumerate(texts)]
    rows += [(100, texts[0], None, None, None), (101, texts[1] + " more", "en", "a", 5), (102, None, "en", "a", None),
             (103, "", "en", None, 0), (104, "too short", "en", "b", 9), rows[2]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(row.doc_id for row in docs.collect()))
    assert kept[0] == sorted([*range(30), 2, 100, 101]) and kept[1] == kept[2] == list(range(30))
    assert docs.where("doc_id = 3").first().text.endswith(" write to <email>")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in encoded.collect()} <= set(range(30)) and encoded.count() > 30


def test_an_empty_table_stays_empty(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
