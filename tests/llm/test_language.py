"""Tests for language identification, using synthetic languages that share most syllables within a family."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from groundsill.llm.language import (
    OneVersusOne,
    OneVersusRest,
    fit_svm,
    gram_features,
    train_language_model,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_vocabulary,
)

NORTH = "sk ard orn vik hel gru tor und"
SOUTH = "ia lo mar ena ci vo lu sa"
SYLLABLES = {
    "da": f"{NORTH} æg",
    "no": f"{NORTH} kj",
    "sv": f"{NORTH} ök",
    "es": f"{SOUTH} ñe",
    "pt": f"{SOUTH} ão",
    "xx": "го ры жи ще",
}
LANGUAGE_FAMILIES = {
    "da": "germanic",
    "no": "germanic",
    "sv": "germanic",
    "es": "romance",
    "pt": "romance",
    "xx": "xx",
}
WORDS = {
    lang: make_vocabulary(syllables, 2_000) for lang, syllables in SYLLABLES.items()
}


def make_corpus_df(spark, seeds, extra_rows=()):
    rows = [
        (lang, generate_text(40, seed, words))
        for lang, words in WORDS.items()
        for seed in seeds
    ]
    return spark.createDataFrame([*rows, *extra_rows], "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "no language"),
        ("digits", "123"),
        ("es", None),
        *[("es", "ia ñe")] * 100,
    ]
    return train_language_model(
        make_corpus_df(spark, range(60), edge_case_rows).withColumn("digest", lit("x")),
        max_per_language=40,
    )


def test_predicts_family_and_language_of_held_out_texts(spark, model):
    predictions = model.predict(make_corpus_df(spark, range(100, 150))).collect()
    assert all(
        row.family == LANGUAGE_FAMILIES[row.lang] and 0 < row.score <= 1
        for row in predictions
    )
    assert np.mean([row.lang_pred == row.lang for row in predictions]) >= 0.98


def test_trains_one_svm_per_family_and_per_related_language_pair(model):
    assert (model.families.entrants, model.families.weights.shape[1]) == (
        ["germanic", "romance", "xx"],
        3,
    )
    svm_counts = {
        family: classifier.weights.shape[1]
        for family, classifier in model.within.items()
    }
    assert svm_counts == {"germanic": 3, "romance": 1, "xx": 0}


def test_identify_does_not_truncate_long_text(model):
    assert model.identify(
        f"{generate_text(2_000, 1, WORDS['sv'])} {generate_text(200_000, 2, WORDS['pt'])}"
    )[:2] == ("romance", "pt")


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark, model):
    df = make_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"score": lit("x"), "lang_pred": lit(1)}
    )
    predictions = model.predict(df).collect()
    assert len(predictions) == 2 * len(EDGE_CASE_TEXTS)
    for row in predictions:
        assert row.lang_pred in (
            SYLLABLES if any(map(str.isalpha, row.text or "")) else ["und"]
        )
        assert 0 <= row.score <= 1
    assert model.predict(df.limit(0)).count() == 0


def test_trains_one_svm_per_unrelated_language(spark):
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    vocabularies = {
        f"x{k}": make_vocabulary(" ".join(random.Random(k).sample(syllables, 12)), 500)
        for k in range(24)
    }
    rows = [
        (lang, generate_text(40, seed, words))
        for lang, words in vocabularies.items()
        for seed in range(20)
    ]
    model = train_language_model(make_corpus_df(spark, [], rows))
    assert model.families.weights.shape[1] == 24
    assert [
        model.identify(generate_text(40, 99, words))[1]
        for words in vocabularies.values()
    ] == list(vocabularies)


def test_trains_on_zero_or_one_language(spark):
    assert train_language_model(make_corpus_df(spark, [])).identify("text") == (
        "und",
        "und",
        0,
    )
    assert train_language_model(make_corpus_df(spark, [], [("fr", "oui")])).identify(
        "text"
    ) == ("romance", "fr", 1)


def test_svm_places_separable_examples_on_margin():
    examples = [gram_features(text) for text in ("aaa ab", "aab", "zzz zb", "bz")]
    weights = fit_svm(examples, np.array([1, 1, -1, -1]), cost=100)
    assert [weights[buckets] @ values for buckets, values in examples] == pytest.approx(
        [1, 1, -1, -1], abs=0.05
    )


@pytest.mark.parametrize("machines", [OneVersusOne, OneVersusRest])
def test_ties_resolve_to_first_label(machines):
    assert machines(["a", "b", "c"], np.zeros((2**14, 3))).winner(
        *gram_features("text")
    ) == ("a", 0.5)
