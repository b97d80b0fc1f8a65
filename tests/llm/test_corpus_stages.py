"""Every stage of the corpus pipeline on small rows, odd ones and clashing columns included."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import ngram_lm

ENGLISH = "the cat sat on the mat and looked at the big red house near the river while it was raining"
FRENCH = "le chat est assis sur le tapis et regarde la grande maison rouge pendant que la pluie tombe"
# Made-up documents: copies, a near copy, texts without words, a repeated row and a missing id.
ROWS = [
    (1, ENGLISH, "en", "a"),
    (2, ENGLISH.upper(), "en", "a"),
    (3, ENGLISH + " today", "en", "b"),
    (4, FRENCH, "fr", "b"),
    (4, FRENCH, "fr", "b"),
    (5, "", None, None),
    (6, None, "en", "c"),
    (8, "mat", None, "c"),
    (None, "the cat looked at the river", "en", None),
]
# Names that the stages use for columns of their own.
CLASHING = ["row_key", "document", "ids", "encoded", "n_tokens", "found", "copies", "digest", "taken"]


@pytest.fixture(scope="module")
def documents(spark):
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return frame.withColumns({name: F.lit("x") for name in CLASHING})


@pytest.fixture(scope="module")
def stages():
    return dict(corpus_pipeline.STAGES)


def ids(frame) -> Counter:
    return Counter(r.doc_id for r in frame.select("doc_id").collect())


def test_language_stage_drops_texts_without_letters(spark, stages, documents):
    found = stages["language"](spark, documents, "")
    assert found.columns == documents.columns
    assert ids(found) == Counter([1, 2, 3, 4, 4, 8, None])
    assert found.where("lang IS NULL").count() == 0


def test_copies_go_and_one_of_each_group_stays(spark, stages, documents):
    left = stages["exact copies"](spark, documents, "")
    assert left.columns == documents.columns
    assert ids(left) == Counter([2, 3, 4, 6, 8, None])
    left = stages["near copies"](spark, left, "")
    assert left.columns == documents.columns
    assert ids(left) == Counter([2, 4, 6, 8, None])


def test_mixture_keeps_the_columns_and_only_whole_rows(spark, stages, documents):
    found = stages["mixture"](spark, documents, "")
    assert found.columns == documents.columns
    assert found.distinct().exceptAll(documents.distinct()).count() == 0


def test_tokens_replace_columns_of_their_name(spark, stages, documents):
    found = stages["tokens"](spark, documents, "")
    assert sorted(found.columns) == sorted([*documents.columns, "decoded"])
    assert ids(found) == ids(documents)
    assert dict(found.dtypes)["ids"] == "array<int>"


def test_every_stage_takes_an_empty_table(spark, stages, documents):
    for stage in stages.values():
        assert stage(spark, documents.limit(0), "").count() == 0


def test_scores_replace_columns_of_their_name_and_take_an_empty_table(documents):
    for rows in (documents, documents.limit(0)):
        model, counts = ngram_lm.train(rows)
        found = ngram_lm.score_texts(rows, model, counts)
        assert ids(found) == ids(rows)
        assert dict(found.dtypes)["n_tokens"] == "bigint"
        assert "text" not in found.columns and "row_key" in found.columns
