"""Shared helpers for document operators: word tokenization, document keys, joins and filtering."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.operators.skew import lookup_join
from featureloom.session import is_broadcastable
from featureloom.sources.scratch import materialize

# Kana and Chinese characters are written without spaces, so each counts as a word.
_UNSPACED = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")
_BEYOND_LATIN = re.compile(r"[^\x00-\x7f\xc0-\xd6\xd8-\xf6\xf8-\u024f]")
_BLANK_ASCII_SIGNS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

# Keys are fixed-width, so this limit corresponds to a hash table of about 64 MB.
MAX_BROADCAST_KEYS = 500_000


def split_words(text: str) -> list[str]:
    """Split `text` into case-folded alphanumeric tokens."""
    casefolded = text.casefold()
    if _BEYOND_LATIN.search(casefolded):
        return _WORD.findall(casefolded)
    # Fast path: all separators are ASCII, so byte translation gives the same words in half the time.
    return casefolded.encode().translate(_BLANK_ASCII_SIGNS).decode().split()


def join_words_padded(words: Iterable[str]) -> str:
    """Join `words` with spaces and pad both ends, so substring searches match whole words."""
    return f" {' '.join(words)} "


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key() -> Column:
    """Build a compact join key from `doc_id` and `text`, so results need not carry the text.

    Keys sort by id, nulls last. Rows with the same id but different text get different keys, so a
    keep/drop decision for one never affects the other.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def join_narrow(rows: DataFrame, records: DataFrame, key: str, how: str) -> DataFrame:
    """Join `rows` to materialized `records` with a few fixed-width columns and one row per `key`.

    Up to `MAX_BROADCAST_KEYS` records are broadcast to avoid shuffling `rows`. Larger tables fall
    back to a shuffle join.
    """
    if is_broadcastable(records) or records.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(records), key, how)
    return lookup_join(rows, records, [key], how)


def join_by_doc_key(docs: DataFrame, records: DataFrame, how: str) -> DataFrame:
    """Join `docs` to `records` on `doc_key` using `join_narrow`, preserving all document columns."""
    keyed_docs = docs.select(
        document_key().alias("doc_key"), F.struct("*").alias("row")
    )
    joined = join_narrow(keyed_docs, records, "doc_key", how)
    return joined.select("row.*", *joined.columns[2:])


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter `docs` using `decisions`, which has a `doc_key` and `kept` flag for each input row.

    Rows with the same id and text are deduplicated. All columns are preserved.
    """
    any_kept = F.bool_or("kept").alias("kept")
    row_count = F.count("*").alias("n")
    affected_keys = materialize(
        decisions.groupBy("doc_key")
        .agg(any_kept, row_count)
        .filter("NOT kept OR n > 1")
    )
    unaffected_docs = join_by_doc_key(
        docs, affected_keys.select("doc_key"), "left_anti"
    )
    duplicate_keys = affected_keys.filter("kept").select("doc_key")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_groups = join_by_doc_key(docs, duplicate_keys, "left_semi").groupBy(
        document_key().alias("doc_key")
    )
    return unaffected_docs.union(
        duplicate_groups.agg(F.first(F.struct("*")).alias("row")).select("row.*")
    )
