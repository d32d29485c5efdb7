"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """_key _shard blocked component_id count digest doc_key end found host ids instant
    item_id keep_id keeper kept matches n n_turns node place row rule score spans toxic value
    verdict words wrapper""".split()
)


def random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate `length` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(words: list[str], seed: int, n_replacements: int) -> list[str]:
    """Return a copy of `words` with `n_replacements` random positions replaced by unique words."""
    positions = set(random.Random(seed).sample(range(len(words)), n_replacements))
    return [
        f"edit{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (ID, text or word list) rows, plus columns operators must ignore."""
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, text_rows))
