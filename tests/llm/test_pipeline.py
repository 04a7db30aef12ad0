"""The corpus pipeline on a small corpus made up for the test, stage after stage."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = {"en": "the river walks under stone bridge slowly while people watch birds from their windows every morning".split(),
         "de": "der fluss fließt langsam unter die brücke während menschen jeden morgen vögel aus ihren fenstern sehen".split()}


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    say = lambda lang, n: " ".join(rng.choice(WORDS[lang]) for _ in range(n))
    rows = [(i, say("de" if i % 3 == 0 else "en", 60), "de" if i % 3 == 0 else "en") for i in range(60)]
    item = say("en", 20)
    rows += [(100, rows[7][1], "en"), (101, rows[7][1], None), (102, f"{say('en', 20)} {item}", "en"), (103, None, "en"), (104, "12 34", None)]
    key = "".join(rng.choices("0123456789abcdef", k=40))  # made up, valid nowhere
    rows += [(105, f'{say("en", 50)} token = "{key}"', "en")]
    spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, lang string, _id int, spans string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept == {*range(60), 105}


def test_unlabelled_and_empty_documents(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 2
    none = docs.where("false")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_each_group, corpus_pipeline.without_secrets):
        result = stage(spark, none, "")
        assert result.columns == docs.columns and result.count() == 0
