"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureloom.llm.pii import detect_pii, fit_span_model, redact_pii
from featureloom.llm.pii_labelers import find_strict_spans
from featureloom.llm.weak_supervision import fit_label_model
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, collect_tuples

FRAGMENTS = (
    "a @ . _ - + ( ) 0 25 256 007 1.2. x.y @b.c 4111111111111111 +1 5550123".split()
)


def extract_digits(found):
    return [int(char) for char in found if char.isdigit()]


def passes_luhn(found):
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(found)))
    ]
    return (
        16 <= len(weighted) <= 19 and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 8 <= len(extract_digits(found)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_span_model(make_documents_df(spark, []))


@settings(max_examples=2000)
@given(st.lists(st.sampled_from([" ", *FRAGMENTS]), max_size=25).map("".join))
def test_strict_spans_match_reference_rules(text):
    assert find_strict_spans(text) == [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    y_true = rng.random(60_000) < 0.3
    accuracies = np.array([0.97, 0.8, 0.6])
    votes = np.where(
        (rng.random((len(y_true), 3)) < accuracies) == y_true[:, None], 1, -1
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.share == pytest.approx(0.3, abs=0.03)
    assert label_model.vote_chances[:, 1, 2] == pytest.approx(accuracies, abs=0.04)
    assert np.mean((label_model.posterior(votes) > 0.5) == y_true) > 0.96
    assert np.mean((votes.sum(axis=1) > 0) == y_true) < 0.92


@pytest.mark.parametrize("size", [1, 1000, 10**7])
@pytest.mark.parametrize(
    "shares",
    [
        {(0, 1, 0): 11, (0, 0, 1): 9},
        {(0, 0, 1): 5, (0, 0, -1): 5},
        {
            (0, 1, 1): 2,
            (-1, 0, 0): 5000,
            (0, 0, 0): 300,
            (-1, -1, 0): 300,
            (0, -1, 0): 200,
        },
    ],
    ids=["labelers that never meet", "a lone labeler", "a rare truth"],
)
def test_posterior_follows_non_conflicting_votes_at_any_sample_size(shares, size):
    votes = np.array(list(shares))
    counts = size * np.array(list(shares.values()))
    posterior = fit_label_model(votes, counts).posterior(votes)
    assert ((posterior > 0.5) == (votes.sum(axis=1) > 0)).all()


def test_weakly_supervised_model_generalizes_to_held_out_documents(spark):
    rng = random.Random(0)

    def make_example():
        person = (
            f"{rng.choice(['Mary', 'Juan', 'Anna'])} {rng.choice(['Smith', 'Zorbel'])}"
        )
        hex_token = f"{rng.getrandbits(160):040x}"
        ssn = f"{rng.randint(201, 665)}-55-0123"
        return rng.choice(
            [
                ("we wrote to Dr. {} today", person, "name"),
                ("it was signed by {} then", person, "name"),
                ("they saw the {} there", "North Zorbel Bank", None),
                ("an odd {} heading", "Quiet Zorbel", None),
                ('the token = "{}" leaked', hex_token, "secret"),
                ("see commit {} for that", hex_token, None),
                ("their ssn is {} it says", ssn, "ssn"),
                ("the part {} is sold out", "000" + ssn[3:], None),
                ("please call {} soon", "(212) 555-0147", "telephone"),
                ("they live at {} now", "12 Zorbel Street", "address"),
                ("born on {} in town", "14.03.1984", "birthdate"),
                ("released on {} at last", "2021-03-14", None),
                ("pay to account {} please", "GB82 WEST 1234 5698 7654 32", "iban"),
            ]
        )

    training, held_out = ([make_example() for _ in range(size)] for size in (1500, 300))
    texts = [template.format(value) for template, value, _ in training]
    model = fit_span_model(make_documents_df(spark, enumerate(texts)))
    for template, value, pii_type in held_out:
        start = template.index("{")
        expected = [(pii_type, start, start + len(value))] if pii_type else []
        assert [span[:3] for span in model.find(template.format(value))] == expected


def test_detects_and_redacts_edge_case_rows_using_code_point_offsets(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "🙂 a@example.com, 192.0.2.1"),
        (3, "x"),
        (3, "x"),
    ]
    docs_df = make_documents_df(spark, rows)
    model = fit_span_model(docs_df)
    spans_by_doc = dict(collect_tuples(detect_pii(docs_df, model)))
    spans = [tuple(span.values())[:3] for span in spans_by_doc.pop(None)]
    assert spans == [("email", 2, 15), ("ip", 17, 26)]
    assert spans_by_doc == {1: [], 2: [], 3: []}
    redacted_df = redact_pii(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    expected = [(1, ""), (2, ""), (None, "🙂 [EMAIL], [IP]"), (3, "x"), (3, "x")]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1 ", "+1(", "Aa ", "a1-", "AB12"])
def test_finds_pii_after_long_repetitive_prefix(untrained, unit):
    text = unit * 100_000 + "\na@example.com"
    assert ("email", len(text) - 13, len(text), 1.0, True) in untrained.find(text)


def test_empty_input_returns_no_rows(spark, untrained):
    assert detect_pii(make_documents_df(spark, []), untrained).isEmpty()
