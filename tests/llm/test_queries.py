"""Tests for report queries on the sample tables, checked against SQL or the source data."""

import hashlib
import html
import re
from collections import Counter

import pytest

from featureloom.llm import queries
from tests.support import assert_same_rows, connect_duckdb, collect_tuples


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.near_copies, queries.NEAR_COPIES_SQL),
        (queries.license_labels, queries.LICENSE_NAMES_SQL),
    ],
    ids=["exact copies", "near copies", "licence names"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert_same_rows(query(spark, folder).select(expected.column_names), expected)


def test_extracted_text_matches_article_element(spark, folder):
    def extract_article_text(markup):
        inner_html = re.search("(?s)<article>(.*)</article>", markup)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = connect_duckdb(folder).sql("SELECT page_id, html FROM pages").fetchall()
    extracted_df = queries.extract_page_texts(spark, folder).select("page_id", "text")
    assert_same_rows(
        extracted_df,
        [(page_id, extract_article_text(markup)) for page_id, markup in pages],
    )


def test_tokenization_round_trips_all_documents(spark, folder):
    assert set(
        collect_tuples(queries.tokenize_documents(spark, folder), "round_trips")
    ) == {(True,)}


def test_pii_counts_and_hashes_match_spans(spark, folder):
    for row in queries.summarize_pii(spark, folder).collect():
        strict_spans = re.findall(r"\b(?:email|ip|card|phone):\d+:\d+", row.spans)
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(strict_spans)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        )


def test_toxicity_predictions_are_accurate_on_held_out_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    labels = dict(
        connect_duckdb(input_dir).sql("SELECT doc_id, toxic FROM labels").fetchall()
    )
    scores_df = queries.compute_toxicity_scores(spark, input_dir)
    held_out = collect_tuples(scores_df.filter("held_out"), "doc_id", "predicted")
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, predicted in held_out
        if doc_id in labels
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_reports_all_verbatim_benchmark_matches(spark, folder):
    verbatim_matches = connect_duckdb(folder).sql(
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    actual = collect_tuples(
        queries.find_benchmark_contamination(spark, folder), "doc_id", "item_id"
    )
    assert set() < set(verbatim_matches.fetchall()) <= set(actual)
