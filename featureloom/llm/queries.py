"""Report queries that run the operators on corpus tables, some with DuckDB SQL for validation."""

from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.llm.bottom_k import SimilarityConfig
from featureloom.llm.decontamination import find_contamination
from featureloom.llm.exact_dedup import DigestIndex
from featureloom.llm.html_extraction import extract_main_text, infer_wrappers
from featureloom.llm.licenses import scan_licenses
from featureloom.llm.near_dedup import find_near_duplicates
from featureloom.llm.pieces import encode_documents
from featureloom.llm.pii import detect_pii, fit_span_model
from featureloom.llm.pii_labelers import STRICT_KINDS
from featureloom.llm.tables import read_corpus_table
from featureloom.llm.toxicity import fit_toxicity, is_held_out, score_toxicity
from featureloom.sources.scratch import create_scratch_folder


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, using a new digest index."""
    with closing(DigestIndex(spark, create_scratch_folder(spark, "digests"))) as index:
        return index.deduplicate(read_corpus_table(spark, folder, "documents")).drop(
            "doc_key"
        )


EXACT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM (
    SELECT doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW same AS (PARTITION BY text_sha256)
"""


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages, infer_wrappers(pages))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to its text."""
    return encode_documents(read_corpus_table(spark, folder, "documents"))


def summarize_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's strict PII span counts and digest, plus all spans as a string."""
    docs = read_corpus_table(spark, folder, "documents")
    strict_spans = F.filter("spans", lambda span: span["is_strict"])

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        fields = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(fields, ",")

    return detect_pii(docs, fit_span_model(docs)).select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def compute_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout labels."""
    docs = read_corpus_table(spark, folder, "documents")
    model = fit_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    )
    spans = F.transform(
        "sentences", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(spans, ",").alias("offending_sentences"),
    )


def find_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each document with the benchmark items it contains, allowing for minor edits."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("doc_key")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates, using 2-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=2)).drop("doc_key")


NEAR_COPIES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 1], ' ') FOR n IN range(1, greatest(len(words), 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS node FROM split
    UNION SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, n_shingles, min(node) AS component_id, doc_id = min(node) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license name positions and the labels of all names and notices."""
    name_matches = F.filter("matches", lambda match: match["is_name"])

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scan_licenses(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


LICENSE_NAMES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), passages AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
), places AS (
    SELECT doc_id, place, label
    FROM passages
    JOIN (VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
        ('cc by ', 'cc-by'), ('mit license ', 'mit')) AS phrases(phrase, label)
    ON starts_with(passage, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""
