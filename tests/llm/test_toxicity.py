"""Tests for Kneser-Ney probabilities and toxicity scores on held-out texts with synthetic toxic words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from plumbline.llm import toxicity
from plumbline.llm.kneser_ney import Smoothing
from tests.llm import plain

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["zorkling", "zorkface", "blatherer", "фыркун"]


def text(seed: int, toxic_words: list[str]) -> str:
    rng = random.Random(seed)
    words = rng.choices(plain.generate_text(0, 300).split(), k=rng.randint(20, 150))
    words += rng.choices(toxic_words, k=2 + len(words) // 50) if toxic_words else []
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(table) -> toxicity.ToxicityModel:
    documents = [(n, text(n, TOXIC_WORDS * (n % 5 == 0))) for n in range(300)]
    documents += [
        documents[0],
        (300, None),
        (301, ""),
        (None, "no id"),
        (302, text(302, TOXIC_WORDS)),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [(0, 1), (0, 0), (300, 0), (301, 0), (302, None), (None, 1), (999, 1)]
    return toxicity.train(table(documents), table(labels, LABELS_SCHEMA))


def test_probabilities_sum_to_one_for_every_context_and_class():
    vocabulary = [
        stem + suffix for stem in ("aaaa", "bbbb", "cccc") for suffix in "wxyz"
    ]
    rng = random.Random(0)
    examples = [
        (" ".join(rng.choices(vocabulary[n % 2 : 6], k=30)), n % 2) for n in range(20)
    ]
    reference_model = plain.KneserNey(examples, pair_discount=0.75, unseen=4)
    vocabulary += [plain.BOUNDARY_TOKEN + suffix for suffix in ("", "x", "y", "z")]
    for context in vocabulary:
        probabilities = np.array(
            [reference_model.chances(context, word) for word in vocabulary]
        )
        assert np.allclose(probabilities.sum(axis=0), 1) and probabilities.min() > 0


def test_backoff_favours_words_seen_in_many_contexts(table):
    texts = [f"{n} one frequent" for n in range(20)] + [
        "one rare",
        "two rare",
        "three rare",
    ]
    model = toxicity.train(
        table(enumerate(texts)), table([(n, 0) for n in range(23)], LABELS_SCHEMA)
    )
    scored_df = model.score(
        table([(1, "new frequent one"), (2, "new rare one")])
    ).orderBy("doc_id")
    frequent_log_likelihood, rare_log_likelihood = (
        row.ordinary_log_likelihood for row in scored_df.collect()
    )
    assert rare_log_likelihood > frequent_log_likelihood


@pytest.mark.parametrize(
    ("discount", "broadcast_terms"), [(1.0, 10**6), (0.75, 0), (1.0, 500)]
)
def test_log_likelihoods_match_reference_model(
    table, monkeypatch, discount, broadcast_terms
):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_TERMS", broadcast_terms)
    examples = [
        (text(n, TOXIC_WORDS * (n % 5 == 0)), int(n % 5 == 0)) for n in range(200)
    ]
    examples += [(f"{plain.generate_text(n, 5)} you zorkface", 1) for n in range(1, 30)]
    train_df = table(
        [(n, *row[::-1]) for n, row in enumerate(examples)],
        f"{LABELS_SCHEMA}, text string",
    )
    model = toxicity.train(
        train_df, train_df, toxicity.TrainingSettings(smoothing=Smoothing(discount))
    )
    reference_model = plain.KneserNey(examples, discount, Smoothing.unseen_choices)
    texts = [None, "You, zorkface!", "фыркать фыдра", "twice", "twice", examples[0][0]]
    texts += [text(n, TOXIC_WORDS * (n % 2)) for n in range(500, 510)]
    for row in model.score(table(enumerate(texts))).collect():
        actual = [row[name] for name in toxicity.LIKELIHOOD_COLUMNS]
        assert actual == pytest.approx(
            reference_model.log_likelihoods(row.text), rel=1e-9
        )


def test_distinguishes_toxic_phrase_from_its_individual_words(table):
    def make_text(seed: int) -> str:
        rng = random.Random(seed)
        words = text(seed, []).split()
        for fragment in (
            ["go stub yourself"] if seed % 2 else ["go", "stub", "yourself"]
        ):
            words.insert(rng.randrange(len(words)), f"{fragment} {rng.choice(words)}")
        return " ".join(words)

    documents_df = table([(n, make_text(n)) for n in range(600)])
    model = toxicity.train(
        documents_df, table([(n, n % 2) for n in range(400)], LABELS_SCHEMA)
    )
    held_out_rows = model.score(documents_df.filter("doc_id >= 400")).collect()
    assert (
        np.mean([(row.score >= 0.7) == row.doc_id % 2 for row in held_out_rows]) >= 0.98
    )


def test_classifies_unseen_texts_and_word_forms(table, model):
    toxic_word_lists = [[], TOXIC_WORDS, ["ZORKISH!", "«Blathering»"]]
    scored_rows = model.score(
        table([(n, text(n, toxic_word_lists[n % 3])) for n in range(1000, 1150)])
    ).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 3 > 0) for row in scored_rows)


def test_handles_edge_case_rows_and_column_name_collisions(table, model):
    text_with_toxic_suffix = plain.generate_text(1, 200_000) + " zorkling" * 5000
    texts = [None, "", "?!", "same text", "same text", text_with_toxic_suffix]
    schema = "doc_id long, text string, fold int, Score string"
    documents_df = table(
        [(None, text, n, "old") for n, text in enumerate(texts)], schema
    )
    scores = [row.score for row in model.score(documents_df).orderBy("fold").collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5
    assert scores[3] == scores[4] < 0.5 and scores[5] >= 0.7


def test_handles_empty_training_and_scoring_input(table):
    model = toxicity.train(table([]), table([], LABELS_SCHEMA))
    assert model.score(table([])).collect() == []
    assert model.score(table([(1, "some text")])).first().score == 0.5


def test_trains_on_all_examples_in_large_class(spark):
    count = 12_000
    train_df = spark.range(count).selectExpr(
        "id as doc_id", "0 as toxic", "'word' || id as text"
    )
    model = toxicity.train(train_df, train_df)
    likelihoods_df = (
        model.score(train_df).selectExpr("round(ordinary_log_likelihood, 6)").distinct()
    )
    assert (
        likelihoods_df.count() == 1
        and model.language_models.models.terms.count() > count
    )


@pytest.mark.parametrize("count", [1, 2, 7, 300_000])
def test_exact_median_matches_numpy(spark, count):
    ratios_df = spark.range(count).selectExpr("double(hash(id) % 100000) as ratio")
    assert toxicity._exact_median(ratios_df, "ratio") == np.median(
        ratios_df.toArrow()["ratio"]
    )
