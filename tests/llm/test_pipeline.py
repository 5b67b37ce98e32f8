"""Stages of the corpus pipeline on tables whose ids are repeated or null."""

import pytest

import corpus_pipeline

WORDS = "one two three four five six seven eight nine ten eleven twelve"


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_of_each_text_stays(spark, stage):
    docs = spark.createDataFrame([(3, WORDS), (3, WORDS), (5, WORDS), (5, "other"), (None, WORDS), (None, "third"), (None, "third")],
                                 "doc_id long, text string")
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == [(3, WORDS), (5, "other"), (None, "third")]


def test_mix_takes_documents_with_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, WORDS, "a"), (None, WORDS + " x", "a"), (None, WORDS + " y", "a"), (1, WORDS + " z", "a")],
                                 "doc_id long, text string, source string")
    found = corpus_pipeline.mix_by_weight(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, docs.collect()), key=str)
