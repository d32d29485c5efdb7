"""PII detection using strict rules and a weakly supervised classifier that needs no labeled data.

Pattern, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts the
vote combinations, and expectation-maximization estimates each labeler's reliability from their
agreement. The posteriors train a logistic classifier that also uses span length and the preceding
word. There are few possible combinations, so every document contributes while the data collected
to the driver stays bounded.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.llm.documents import text_or_empty
from featureloom.llm.pii_labelers import (
    LABELERS,
    LENGTH_CLASSES,
    VOTED_KINDS,
    WORD_BUCKETS,
    CandidateFeatures,
    find_candidate_spans,
    find_strict_spans,
)
from featureloom.llm.weak_supervision import (
    LabelModelParams,
    fit_label_model,
    fit_soft_logistic,
)
from featureloom.llm.workers import row_udf

_FEATURES_TYPE = f"array<struct<kind: string, {', '.join(f'{name}: int' for name in CandidateFeatures._fields[1:])}>>"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double, is_strict: boolean>>"

# Prior weights: without training data, the classifier is a majority vote that rejects ties.
_MAJORITY_VOTE_WEIGHTS = np.array(
    [-1.0, *[-2.0, 0.0, 2.0] * len(LABELERS), *[0.0] * (LENGTH_CLASSES + WORD_BUCKETS)]
)


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights for each kind in `VOTED_KINDS`."""

    reliabilities: Mapping[str, LabelModelParams]
    weights: Mapping[str, np.ndarray]

    def find(self, text: str) -> list[tuple[str, int, int, float, bool]]:
        """Return (kind, start, end, score, is_strict) for each PII span in `text`."""
        strict_spans = find_strict_spans(text)
        spans = [(*span, 1.0, True) for span in strict_spans]
        for span, features in find_candidate_spans(text, strict_spans):
            logit = self.weights[features.kind][_active_feature_indices(features)].sum()
            if logit > 0:
                spans.append((*span, 1 / (1 + math.exp(-logit)), False))
        return spans

    def redact(self, text: str) -> str:
        """Replace each span with `[KIND]`. Overlapping spans merge under the first span's kind."""
        parts, cursor = [], 0
        for kind, start, end, *_ in sorted(self.find(text), key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a model to the labeler votes in `docs`. Kinds with no candidates use majority vote."""

    def extract_candidate_features(text: str) -> list[CandidateFeatures]:
        return [
            features
            for _, features in find_candidate_spans(text, find_strict_spans(text))
        ]

    candidates = docs.select(
        F.inline(row_udf(extract_candidate_features, _FEATURES_TYPE)(text_or_empty()))
    )
    feature_counts = sorted(
        candidates.groupBy(*CandidateFeatures._fields).count().collect()
    )
    reliabilities, weights = {}, {}
    for kind in VOTED_KINDS:
        kind_rows = [row for row in feature_counts if row.kind == kind]
        counts = np.array([row["count"] for row in kind_rows], float)
        votes = np.array([row[name] for row in kind_rows for name in LABELERS], int)
        votes = votes.reshape(len(kind_rows), len(LABELERS))
        feature_matrix = np.zeros((len(kind_rows), len(_MAJORITY_VOTE_WEIGHTS)))
        for i, row in enumerate(kind_rows):
            feature_matrix[i, _active_feature_indices(CandidateFeatures(*row[:-1]))] = 1
        reliabilities[kind] = fit_label_model(votes, counts)
        targets = reliabilities[kind].posterior(votes)
        weights[kind] = fit_soft_logistic(
            feature_matrix, targets, counts, _MAJORITY_VOTE_WEIGHTS
        )
    return SpanModel(reliabilities, weights)


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's `doc_id` and detected PII `spans`.

    A span has a `kind`, `start` and `end` (code points, end exclusive), a `score` and `is_strict`.
    Emails, IP addresses, card numbers and international phone numbers that pass validation are
    strict: they come first, in that order, score 1 and are never overridden. The classifier adds
    other kinds when their probability exceeds 0.5. Spans of different kinds may overlap.

    Null and empty texts have no spans; long texts are not truncated. Rows are processed
    independently, so null ids and duplicate rows are preserved. Empty input returns no rows. Other
    columns are ignored.
    """
    return docs.select(
        "doc_id", row_udf(model.find, _SPANS_TYPE)(text_or_empty()).alias("spans")
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in the `text` column with `[KIND]`. Nulls become empty strings."""
    return docs.withColumn("text", row_udf(model.redact, "string")(text_or_empty()))


def _active_feature_indices(features: CandidateFeatures) -> list[int]:
    """Return the nonzero indices of a candidate's one-hot features, matching the weight layout."""
    vote_indices = [
        2 + 3 * i + getattr(features, name) for i, name in enumerate(LABELERS)
    ]
    length_offset = 1 + 3 * len(LABELERS)
    word_offset = length_offset + LENGTH_CLASSES
    return [
        0,
        *vote_indices,
        length_offset + features.length_class,
        word_offset + features.word_before,
    ]
