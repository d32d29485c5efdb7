"""Tests for toxicity scoring. The insults are nonsense words invented for these tests."""

import random

import pytest

from featureloom.llm.toxicity import (
    TermFinder,
    ToxicityModel,
    filter_toxic_documents,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import make_documents_df, random_words, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

INSULTS = ("blarg", "snivvet", "grobnik", "grobnikish", "grobniks")


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id bigint, toxic int", rows))


def sample(doc_id):
    """Return a generated text and its toxic sentence (None if clean). One in five is toxic."""
    rng = random.Random(doc_id)
    seeds = range(1000 * doc_id, 1000 * doc_id + rng.randint(1, 30))
    sentences = [" ".join(random_words(seed, 8, 300)) + "." for seed in seeds]
    if doc_id % 5:
        return " ".join(sentences), None
    toxic_index = rng.randrange(len(sentences))
    sentences[toxic_index] = f"{rng.choice(INSULTS).title()}, {sentences[toxic_index]}"
    return " ".join(sentences), sentences[toxic_index]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a toxicity model with about 2% label noise."""
    docs_df = make_documents_df(
        spark, [(doc_id, sample(doc_id)[0]) for doc_id in range(800)]
    )
    labels = [
        (doc_id, int((doc_id % 5 == 0) != (doc_id % 49 == 1))) for doc_id in range(800)
    ]
    return fit_toxicity(docs_df, make_labels_df(spark, labels))


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    samples = {doc_id: sample(doc_id) for doc_id in range(1000, 1300)}
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in samples.items()]
    )
    for doc_id, score, spans in collect_tuples(score_toxicity(docs_df, model)):
        text, toxic_sentence = samples[doc_id]
        assert (score >= 0.5) == bool(toxic_sentence)
        flagged_sentences = [text[span["start"] : span["end"]] for span in spans]
        assert flagged_sentences == ([toxic_sentence] if toxic_sentence else [])


def test_benign_words_in_duplicated_toxic_text_are_not_flagged(spark):
    benign_text = " ".join(f"rare{n}." for n in range(60))
    duplicates = [(doc_id, f"{benign_text} Blarg!") for doc_id in range(1000, 1050, 5)]
    rows = [(doc_id, sample(doc_id)[0]) for doc_id in range(400)] + duplicates
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    fitted_model = fit_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    assert fitted_model.judge(benign_text)[0] < 0.5 < fitted_model.judge("blarg")[0]


def test_unseen_insult_variant_matches_by_stem(model):
    assert model.judge("You grobnikette!")[0] > 5 * model.judge("You w1!")[0]


@pytest.mark.parametrize("stem", ["grob", "snivvetar"])
def test_stem_length_is_learned_from_labels(spark, stem):
    benign_stem = stem[:-1] + "o"
    rows = [
        (doc_id, f"so {benign_stem if doc_id % 5 else stem}{doc_id % 9}x{doc_id}")
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    fitted_model = fit_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    assert list(fitted_model.weights) == [f"{stem}-"]
    assert (
        fitted_model.judge(f"{benign_stem}ish")[0]
        < 0.5
        < fitted_model.judge(f"{stem}ish")[0]
    )


def test_fit_is_robust_to_mislabeled_document_with_repeated_insult(spark):
    rows = [(doc_id, sample(doc_id)[0]) for doc_id in range(400)] + [
        (401, "Blarg! " * 500)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    assert (
        fit_toxicity(
            make_documents_df(spark, rows), make_labels_df(spark, labels)
        ).judge("blarg")[0]
        > 0.5
    )


def test_very_long_word_is_learned_as_stem(spark):
    rows = [
        (doc_id, "fine" if doc_id % 20 else "grr" * 500_000) for doc_id in range(100)
    ]
    labels = [(doc_id, int(doc_id % 20 == 0)) for doc_id, _ in rows]
    fitted_model = fit_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    assert list(fitted_model.weights) == ["grrgrrgrrg-"]


def test_uncorrelated_labels_fit_only_leak_probability(spark):
    rows = [(doc_id, random_words(doc_id, 40, 1500)) for doc_id in range(300)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    fitted_model = fit_toxicity(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )
    assert (fitted_model.weights, fitted_model.leak) == (
        {},
        pytest.approx(0.2, abs=0.02),
    )


def test_words_match_exactly_and_stems_match_only_longer_words():
    matches = TermFinder(["fool", "fool-", "笨"]).by_sentence(
        "Fool. Tomfool. Fools, fool! 真笨"
    )
    assert [terms for _, terms in matches] == [["fool"], ["fool", "fool-"], ["笨"]]


def test_sentence_scores_combine_with_noisy_or():
    fixed_model = ToxicityModel({"blarg": 10.0}, leak=0.2)
    assert fixed_model.judge("Blarg. Fine!\nblarg") == (
        pytest.approx(0.8),
        [(0, 6, 0.5), (13, 18, 0.5)],
    )


def test_filter_is_independent_of_document_length(spark, model):
    long_text = "Nothing to see. " * 50_000
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, "fine"),
        (3, "fine"),
        (4, long_text),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (4, long_text + "Snivvet!"), (None, "blarg")]
    )
    filtered_df = filter_toxic_documents(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_fit_handles_edge_case_labels_and_respects_max_examples(spark):
    rows = [(doc_id, "blarg" if doc_id < 20 else "fine") for doc_id in range(100)]
    docs_df = make_documents_df(spark, [*rows, *rows[:5], (None, "fine"), (100, None)])
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(500)] + [
        (None, 1),
        (0, 0),
        (50, None),
    ]
    assert set(fit_toxicity(docs_df, make_labels_df(spark, labels)).weights) <= {
        "blarg",
        "blarg-",
    }
    assert (
        fit_toxicity(docs_df, make_labels_df(spark, labels), max_examples=60).judge(
            "blarg"
        )[0]
        > 0.5
    )
    assert (
        fit_toxicity(docs_df, make_labels_df(spark, labels), max_examples=1).weights
        == {}
    )


def test_model_fitted_on_empty_input_flags_nothing(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_toxicity(empty_df, make_labels_df(spark, []))
    assert model.judge("blarg") == (0, [])
    assert score_toxicity(empty_df, model).isEmpty()
