import hashlib
import re

import pytest

from featureloom.llm import documents as shared
from featureloom.llm.documents import filter_kept_documents
from featureloom.llm.exact_dedup import DigestIndex, text_digest
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, physical_plan, collect_tuples

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "it's an index"), buckets=3)


def test_deduplication_collapses_ascii_whitespace(spark, index):
    long_text = "word " * 400_000
    texts = [
        "a b",
        "a \t\r\n\v\fb",
        "a\nb",
        " a b",
        "A b",
        "a b",
        None,
        "",
        long_text,
        long_text + "x",
    ]
    result = index.deduplicate(make_documents_df(spark, enumerate(texts))).toArrow()
    groups = [(0, 3)] * 3 + [(3, 1), (4, 1), (5, 1), (6, 2), (6, 2), (8, 1), (9, 1)]
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, (keep_id, size) in enumerate(groups)
    ]
    assert_same_rows(result.select(RESULT_COLUMNS), expected)
    assert (
        dict(collect_tuples(result, "doc_id", "text_sha256"))[1]
        == hashlib.sha256(b"a b").hexdigest()
    )


def test_reopened_index_retains_prior_batches_and_is_idempotent(spark, index, tmp_path):
    index.deduplicate(make_documents_df(spark, [(5, "old"), (6, "other")]))
    index.close()
    reopened = DigestIndex(spark, str(tmp_path / "it's an index"), buckets=8)
    batch_df = make_documents_df(spark, [(1, "old"), (2, "new"), (3, "new")])
    for _ in range(2):
        result_df = reopened.deduplicate(batch_df).select(*RESULT_COLUMNS)
        assert_same_rows(
            result_df, [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
        )
    assert (reopened.buckets, reopened.read().count()) == (3, 3)


def test_anti_join_does_not_shuffle_bucketed_index(spark, index):
    batch_df = make_documents_df(spark, [(1, "a"), (2, "b")])
    index.deduplicate(batch_df)
    plan = physical_plan(index.unseen(batch_df.select(text_digest().alias("digest"))))
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_keeps_one_row_per_text_with_duplicate_or_null_ids(
    spark, index, large_tables, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(shared, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    rows = [(1, "a")] * 40 + [
        (None, "a"),
        (2, "a"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = filter_kept_documents(docs_df, index.deduplicate(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "a"), (2, "b"), (None, "c"), (3, None)],
    )


def test_empty_batch_returns_no_rows(spark, index):
    assert index.deduplicate(make_documents_df(spark, [])).isEmpty()
