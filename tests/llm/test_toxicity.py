"""Tests for the toxicity model, using synthetic text with made-up insults injected into individual sentences."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from groundsill.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text

INSULTS = ["grubnik", "snarfle", "blörk", "zoggit"]


def labelled(number):
    """Return a synthetic text and its toxic sentence (None if the text is clean)."""
    rng = random.Random(number)
    toxic_sentence = (
        None
        if number % 4
        else f"you éclair {rng.choice(INSULTS).title()} {generate_text(1, number).strip('.')}"
    )
    return (
        f"{generate_text(rng.randint(5, 150), number)}! {toxic_sentence or 'you éclair'}? {generate_text(30, -number)}",
        toxic_sentence,
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [labelled(i)[0] for i in range(400)]
    # Flip 2% of the labels, then add null, duplicate and orphaned labels.
    rows = [(i, int((i % 4 == 0) != (i % 50 == 2))) for i in range(400)]
    rows += [(None, 1), (1, None), (0, 0), (0, 1), (400, 0), (999, 1)]
    docs_df = make_documents_df(
        spark, [*texts, None, texts[3], "x"], ids=[*range(401), 3, None]
    ).withColumn("toxic", lit(1))
    return train_toxicity_model(docs_df, make_labels_df(spark, rows), max_per_label=200)


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    texts, sentences = zip(*map(labelled, range(1_000, 1_200)))
    scored = model.score(make_documents_df(spark, texts)).collect()
    assert [row.predicted for row in scored] == [
        int(sentence is not None) for sentence in sentences
    ]
    flagged_sentences = [
        [row.text[span.start : span.end] for span in row.offending] for row in scored
    ]
    assert flagged_sentences == [
        [sentence] if sentence else [] for sentence in sentences
    ]


def test_long_texts_cause_no_false_positives_or_negatives(spark, model):
    long_text = generate_text(300_000, 1)
    scored = model.score(
        make_documents_df(spark, [long_text, f"{long_text}。“Grubnik”—said he"])
    ).collect()
    assert [row.predicted for row in scored] == [0, 1]
    assert [scored[1].text[span.start : span.end] for span in scored[1].offending] == [
        "Grubnik”—said he"
    ]


def test_learns_co_occurring_toxic_terms_without_overfitting_near_duplicates(spark):
    clean_texts = [generate_text(60, i) for i in range(100)]
    toxic_texts = [
        f"{generate_text(60, i)}. Grubnik.{' Snarfle.' * (i % 2)}"
        for i in range(100, 160)
    ]
    near_duplicates = [
        f"{generate_text(400, 0)} quince. Grubnik {i}" for i in range(30)
    ]
    labels_df = make_labels_df(spark, [(i, int(i >= 100)) for i in range(190)])
    model = train_toxicity_model(
        make_documents_df(spark, clean_texts + toxic_texts + near_duplicates), labels_df
    )
    scored = model.score(
        make_documents_df(spark, ["grubnik", "snarfle", "quince"])
    ).collect()
    assert [row.predicted for row in scored] == [1, 1, 0]


@pytest.mark.parametrize(
    "crowd", [["yon"] * 60_000, [f"w{k}" for k in range(21_000)]], ids=["uses", "words"]
)
def test_frequent_terms_do_not_displace_rarer_toxic_term(spark, crowd):
    clean_texts = [generate_text(60, i) for i in range(100)]
    shuffled = (" ".join(random.Random(i).sample(crowd, len(crowd))) for i in range(40))
    frequent_term_texts = [
        f"{generate_text(60, 100 + i)}. {words}" for i, words in enumerate(shuffled)
    ]
    rare_term_texts = [f"{generate_text(60, i)}. Snarfle." for i in range(140, 160)]
    labels_df = make_labels_df(spark, [(i, int(i >= 100)) for i in range(160)])
    model = train_toxicity_model(
        make_documents_df(spark, clean_texts + frequent_term_texts + rare_term_texts),
        labels_df,
    )
    scored = model.score(
        make_documents_df(spark, ["snarfle", " ".join(crowd), clean_texts[0]])
    ).collect()
    assert [row.predicted for row in scored] == [1, 1, 0]


def test_training_is_independent_of_block_size(spark):
    docs_df = make_documents_df(spark, [labelled(i)[0] for i in range(400)])
    labels_df = make_labels_df(
        spark, [(i, int((i % 4 == 0) != (i % 50 == 2))) for i in range(400)]
    )
    baseline_model = train_toxicity_model(docs_df, labels_df, max_per_label=200)
    blockwise_model = train_toxicity_model(
        docs_df, labels_df, max_per_label=200, places_per_block=60
    )
    assert set(INSULTS) <= set(blockwise_model.weights)
    assert (blockwise_model.weights, blockwise_model.leak) == (
        pytest.approx(baseline_model.weights),
        pytest.approx(baseline_model.leak),
    )


def test_sentence_scores_combine_by_noisy_or(spark):
    model = ToxicityModel({"meh": 8.0, "bah": 7.0}, leak=0.1)
    p_meh, p_bah, p_both = (1 / (1 + np.exp(9 - weight)) for weight in (8, 7, 15))
    scored = model.score(
        make_documents_df(
            spark, ["fine", "meh meh", "meh. bah", "meh bah", "bah. meh. meh"]
        )
    ).collect()
    expected = [
        0.9,
        0.9 * (1 - p_meh),
        0.9 * (1 - p_meh) * (1 - p_bah),
        0.9 * (1 - p_both),
        0.9 * (1 - p_bah) * (1 - p_meh) ** 2,
    ]
    assert [1 - row.score for row in scored] == pytest.approx(expected)
    assert [[span.start for span in row.offending] for row in scored] == [
        [],
        [],
        [],
        [0],
        [5, 10],
    ]


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"score": lit("x"), "predicted": lit("y")}
    )
    scored = model.score(docs_df).select("score", "predicted", "offending").collect()
    assert scored == [(pytest.approx(model.leak), 0, [])] * 2 * len(EDGE_CASE_TEXTS)
    assert model.score(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("rows", "leak"), [([], 0), ([(0, 1)], 1), ([(0, 1), (1, 0), (2, 0), (3, 0)], 0.25)]
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, rows, leak):
    docs_df = make_documents_df(spark, ["a b", "c", None, "..."])
    model = train_toxicity_model(docs_df, make_labels_df(spark, rows))
    assert model.weights == {}
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [leak] * 4, abs=0.01
    )
