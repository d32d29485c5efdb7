import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureloom.errors import SettingsError
from featureloom.llm import documents as shared
from featureloom.llm import near_dedup
from featureloom.llm.bottom_k import SimilarityConfig, least_common
from featureloom.llm.near_dedup import find_near_duplicates
from tests.llm.corpus import make_documents_df, replace_random_words, random_words
from tests.support import assert_same_rows, collect_tuples


def shingles(text, width):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {" ".join(words[start : start + width]) for start in starts}


def brute_force_dedup(texts, width):
    shingle_sets = [shingles(" ".join(words), width) for words in texts]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            0
            < 80 * len(shingle_sets[i] | shingle_sets[j])
            <= 100 * len(shingle_sets[i] & shingle_sets[j])
        ):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_corpus(width):
    """Build clusters near the threshold, a transitive chain, and texts that share only a long passage."""
    rng, texts = random.Random(width), []
    for seed, length in enumerate((30, 90, 400, 1500)):
        base, max_edits = random_words(seed, length), length // (7 * width) + 1
        texts += [
            replace_random_words(base, 100 * seed + n, rng.randint(0, max_edits))
            for n in range(25)
        ]
    chain = random_words(10, 700)
    passage = random_words(11, 150)
    texts += [chain[start : start + 300] for start in range(0, 400, 25)]
    texts += [passage + random_words(20 + n, rng.randint(5, 60)) for n in range(30)]
    texts += [random_words(60 + n, rng.randint(1, 40), vocabulary=3) for n in range(30)]
    rng.shuffle(texts)
    return texts


def test_components_match_brute_force(spark):
    texts = make_near_duplicate_corpus(5)
    result_df = find_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(result_df.drop("doc_key"), brute_force_dedup(texts, 5))


def test_components_match_brute_force_without_broadcast_joins(
    spark, large_tables, monkeypatch
):
    monkeypatch.setattr(shared, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(near_dedup, "_MAX_FREQUENT_VALUES", 700)
    texts = make_near_duplicate_corpus(2)
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(shingle_words=2)
    )
    assert_same_rows(result_df.drop("doc_key"), brute_force_dedup(texts, 2))


def test_comparison_count_is_linear_for_loosely_connected_cluster(spark, monkeypatch):
    counts = []
    original_compared = near_dedup._LinkSearch._compared

    def spy_compared(search, candidates_df, *overlap):
        counts.append(candidates_df.distinct().count())
        return original_compared(search, candidates_df, *overlap)

    monkeypatch.setattr(near_dedup._LinkSearch, "_compared", spy_compared)
    near_duplicates = [
        replace_random_words(random_words(0, 150), n, n % 7) for n in range(400)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(near_duplicates))
    )
    assert_same_rows(result_df.drop("doc_key"), brute_force_dedup(near_duplicates, 5))
    assert sum(counts) < 10 * len(near_duplicates)


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_doc = random_words(0, 200_000, vocabulary=10**9)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b c d"),
        (4, "a b c d"),
        (None, "A b\tc d e"),
    ]
    rows += [
        (5, "a b c x"),
        (5, "É"),
        (6, "é"),
        (8, long_doc),
        (7, long_doc + ["more"]),
    ]
    n_shingles = len(set(long_doc))
    assert_same_rows(
        find_near_duplicates(
            make_documents_df(spark, rows), SimilarityConfig(shingle_words=1)
        ).drop("doc_key"),
        [
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 4, 4, True),
            (4, 4, 4, True),
        ]
        + [(None, 5, 4, False), (5, 4, 5, True), (5, 1, 5, True), (6, 1, 6, True)]
        + [(8, n_shingles, 7, False), (7, n_shingles + 1, 7, True)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


@settings(max_examples=200)
@given(st.lists(st.text("abAÉé \t\n\x1c ", max_size=20), min_size=1), st.integers(1, 5))
def test_hashed_shingle_counts_match_exact_counts(texts, width):
    sketches = SimilarityConfig(width).sketch(pa.array(["passed over", *texts])[1:])
    assert sketches.field("n_shingles").to_pylist() == [
        len(shingles(text, width)) for text in texts
    ]


@pytest.mark.parametrize("union", [5, 125, 130, 400, 50_000])
def test_sketch_filter_false_negative_rate_is_bounded_at_threshold(union):
    config = SimilarityConfig(miss_chance=1e-3)
    intersection = union * 4 // 5
    sample_size = min(union, config.sketch_size)
    overlaps = np.random.default_rng(0).hypergeometric(
        intersection, union - intersection, sample_size, 200_000
    )
    for size in (intersection, union):
        assert (overlaps < least_common(config, size)).mean() <= 1.2e-3


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(SettingsError):
        SimilarityConfig(**wrong)
