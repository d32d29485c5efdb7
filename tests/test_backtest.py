"""Tests for ROC AUC, checked against a brute-force pairwise comparison."""

import math
import random

from featureloom.operators.backtest import daily_auc
from tests.support import DAY, assert_same_rows, make_df


def test_auc_equals_fraction_of_concordant_pairs(spark, large_tables):
    rng = random.Random(0)
    feature_values = {
        "whole": [None, 1, 2**60, 2**60 + 1],
        "real": [math.nan, math.inf, -0.0, 0.0, 0.5, 1.0],
        "empty": [None],
    }
    rows = [
        (DAY, rng.random() < 0.3, *map(rng.choice, feature_values.values()))
        for _ in range(200)
    ]
    expected = []
    for index, feature in enumerate(feature_values, 2):
        finite_rows = [
            row for row in rows if row[index] is not None and math.isfinite(row[index])
        ]
        positives, negatives = (
            [row[index] for row in finite_rows if row[1] == label]
            for label in (True, False)
        )
        pair_scores = [
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        ]
        expected.append(
            (
                DAY,
                feature,
                len(positives),
                len(negatives),
                sum(pair_scores) / len(pair_scores) if pair_scores else None,
            )
        )
    schema = "event_date date, won boolean, whole long, real double, empty double"
    df = make_df(spark, schema, rows)
    assert_same_rows(daily_auc(df, list(feature_values), "won"), expected)
