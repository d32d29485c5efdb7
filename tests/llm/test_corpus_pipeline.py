"""Tests for the corpus pipeline. The corpus and its placeholder toxic word are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from featureloom.sources.scratch import get_checkpoint_dir, materialize
from tests.llm.corpus import make_documents_df, replace_random_words, random_words
from tests.support import make_arrow_table, assert_same_rows

BENCHMARK_ITEM = random_words(99, 30)
CLEAN_DOCUMENTS = [(doc_id, random_words(doc_id, 200)) for doc_id in range(40)] + [
    (None, random_words(40, 50_000)),
    (41, None),
]
FLAWED_DOCUMENTS_BY_STAGE = {
    "toxicity": [(100 + n, random_words(100 + n, 20) + ["blarg."]) for n in range(15)],
    "exact_dedup": [
        CLEAN_DOCUMENTS[0],
        (200, "\n".join(CLEAN_DOCUMENTS[1][1])),
        (201, ""),
        (None, CLEAN_DOCUMENTS[2][1]),
    ],
    "near_dedup": [
        (300, replace_random_words(CLEAN_DOCUMENTS[3][1], 0, 2)),
        (301, replace_random_words(CLEAN_DOCUMENTS[3][1], 1, 2)),
    ],
    "decontamination": [
        (400, random_words(400, 50) + replace_random_words(BENCHMARK_ITEM, 0, 3))
    ],
    "sentencepiece": [],
}


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows):
        label_rows = [
            (doc_id, int(100 <= doc_id < 200))
            for doc_id, _ in rows
            if doc_id is not None
        ]
        labels = make_arrow_table("doc_id bigint, toxic int", label_rows)
        benchmark = make_arrow_table(
            "item_id bigint, text string", [(0, " ".join(BENCHMARK_ITEM))]
        )
        pq.write_table(labels, tmp_path / "labels.parquet")
        pq.write_table(benchmark, tmp_path / "benchmark.parquet")
        pq.write_table(
            make_documents_df(spark, rows).toArrow(), tmp_path / "documents.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_only_expected_documents(spark, corpus):
    remaining = CLEAN_DOCUMENTS + [
        row for rows in reversed(FLAWED_DOCUMENTS_BY_STAGE.values()) for row in rows
    ]
    corpus_dir = corpus(remaining)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    for (name, stage), (expected_name, dropped) in zip(
        corpus_pipeline.STAGES, FLAWED_DOCUMENTS_BY_STAGE.items()
    ):
        assert (name, docs_df.dtypes) == (expected_name, input_dtypes)
        docs_df, remaining = (
            materialize(stage(spark, docs_df, corpus_dir)),
            remaining[: len(remaining) - len(dropped)],
        )
        assert_same_rows(
            docs_df.select("doc_id"), [(doc_id,) for doc_id, _ in remaining]
        )
    assert docs_df.filter("round_trips").count() == len(CLEAN_DOCUMENTS)


def test_run_keeps_clean_documents_and_removes_intermediate_checkpoints(spark, corpus):
    corpus_dir = corpus(CLEAN_DOCUMENTS + sum(FLAWED_DOCUMENTS_BY_STAGE.values(), []))
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert_same_rows(
        result_df.select("doc_id"), [(doc_id,) for doc_id, _ in CLEAN_DOCUMENTS]
    )


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).isEmpty()
