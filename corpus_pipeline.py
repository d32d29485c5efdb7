"""Corpus pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. All
stages except the last only filter rows, preserving the input schema and values. Texts are never
truncated, null text is treated as empty, and empty input produces empty output.
"""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from featureloom.llm.decontamination import drop_contaminated, find_contamination
from featureloom.llm.documents import filter_kept_documents
from featureloom.llm.exact_dedup import DigestIndex
from featureloom.llm.near_dedup import find_near_duplicates
from featureloom.llm.pieces import encode_documents
from featureloom.llm.tables import read_corpus_table
from featureloom.llm.toxicity import filter_toxic_documents, fit_toxicity, is_held_out
from featureloom.sources.scratch import create_scratch_folder, materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled data in `sf_dir` and drop documents scoring >= 0.5.

    Filtering depends only on the text. Empty texts are kept, as are non-toxic duplicates and
    non-toxic rows with null IDs.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_toxic_documents(
        docs, fit_toxicity(read_corpus_table(spark, sf_dir, "documents"), labels)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, including empty text, keeping the smallest ID (nulls last)."""
    with closing(DigestIndex(spark, create_scratch_folder(spark, "digests"))) as index:
        return filter_kept_documents(docs, index.deduplicate(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate cluster.

    Texts match when their five-word shingle similarity is at least 0.8. Texts with no words never
    match and are kept. Rows with the same ID and text are deduplicated.
    """
    return filter_kept_documents(docs, find_near_duplicates(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, keeping all other rows regardless of ID."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_contamination(docs, benchmark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, returning `doc_id`, `ids`, `n_tokens` and `round_trips`."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory. Its input and temporary
    tables are then released, so at most two copies of the corpus exist at a time.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
