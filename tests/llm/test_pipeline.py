"""The corpus pipeline, stage by stage, on a small folder of tables."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from dimloom.llm.storage import stored
from tests.conftest import data_folder


def test_stages_keep_clean_documents(spark):
    folder = data_folder("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    kept = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        kept[name] = stored(stage(spark, list(kept.values())[-1], folder), name)
        if name != "tokens":
            assert kept[name].columns == docs.columns
    good = kept["quality"].join(labels, "doc_id").agg(F.avg("quality")).first()[0]
    assert good > 0.95
    texts = kept["near_duplicates"].groupBy("text").count().where("count > 1")
    assert texts.count() == 0
    tokens = corpus_pipeline.run(spark, folder)
    assert 0 < tokens.count() < docs.count() and tokens.where("NOT round_trip").count() == 0


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    # Made-up texts: "a" to "e" have nothing in common.
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcde")
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (1, d), (3, e), (2, e), (None, e)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(a, None), (b, None), (c, 1), (d, 1), (e, 2)]


def test_ids_are_stored_before_they_are_decoded(spark, capsys):
    docs = spark.createDataFrame([(1, "en", "web", "some words"), (2, "en", "web", None)],
                                 "doc_id bigint, lang string, source string, text string")
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    tokens.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.n_tokens > 0, r.round_trip) for r in tokens.collect()) == [(1, True, True), (2, False, True)]
