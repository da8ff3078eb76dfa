"""Language identification, on words made up for the tests from each language's own syllables."""

from __future__ import annotations

import random

import pytest

from kerbside.llm.language_id import fit_languages, language_sample, predict_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["éa", "ñu", "ço", "où"]}
DOCS = "doc_id bigint, text string, lang string"


def texts(lang, count, seed):
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(draw.randint(3, 40)))
            for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(None, text, lang) for lang in SYLLABLES for text in texts(lang, 60, 1)]
    return fit_languages(spark.createDataFrame([*rows, (1, None, "aa"), (2, "kalo", None)], DOCS))


def test_unseen_texts_get_their_language(spark, model):
    rows = [(k, text, lang) for lang in SYLLABLES for k, text in enumerate(texts(lang, 40, 2))]
    for lang in SYLLABLES:
        # The column of languages says something else, as it must not be read.
        docs = spark.createDataFrame([(k, text, "zz") for k, text, own in rows if own == lang], DOCS)
        found = predict_languages(docs, model).collect()
        assert len(found) == 40
        assert {row.lang_pred for row in found} == {lang}
        assert all(0 < row.score <= 1 for row in found)


def test_odd_texts_have_defined_results(spark, model):
    odd = [(1, None), (2, ""), (3, "12 --- 34"), (4, "kalomi tulo"), (4, "kalomi tulo"), (None, "éañu " * 100_000)]
    docs = spark.createDataFrame([(*row, 0.5) for row in odd], "doc_id bigint, text string, score double")
    found = sorted((row.doc_id or 0, row.lang_pred, row.score > 0) for row in predict_languages(docs, model).collect())
    assert found == [(0, "cc", True), (1, "und", False), (2, "und", False), (3, "und", False),
                     (4, "aa", True), (4, "aa", True)]


def test_empty_tables(spark, model):
    nothing = spark.createDataFrame([], DOCS)
    assert predict_languages(nothing, model).count() == 0
    some = spark.createDataFrame([(1, "kalo", "aa")], DOCS)
    assert [(row.lang_pred, row.score) for row in predict_languages(some, fit_languages(nothing)).collect()] == [
        ("und", 0.0)]


def test_copies_do_not_enlarge_the_sample(spark):
    few = [(1, text, "aa") for text in set(texts("aa", 20, 3))]
    docs = spark.createDataFrame(few, DOCS).unionByName(
        spark.range(50).selectExpr("id doc_id", "'kalo kalo' text", "'aa' lang"))
    assert language_sample(docs).count() == len(few) + 1
