"""Incremental exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is aggregated to one row per
digest, and a sort-merge anti-join against the index finds the new digests to append. The index is
never shuffled, regardless of its size. Texts are read once and are not shuffled either.
"""

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.llm.documents import document_key, text_or_empty
from featureloom.operators.skew import lookup_join
from featureloom.session import shuffle_partitions
from featureloom.sources import files
from featureloom.sources.scratch import materialize

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_BUCKET_FOLDER = re.compile(r"buckets-(\d+)")


def text_digest() -> Column:
    """Return the SHA-256 of `text`, collapsing ASCII whitespace and treating null as empty."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " "), 256)
    )


class DigestIndex:
    """Persistent index mapping each distinct text digest to its canonical document.

    All state is stored under `path`, so a later session can reopen it. `buckets` applies only to a
    new index and defaults to the number of shuffle partitions; choose it for the expected final
    size of the index. Assumes a single writer at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self.spark = spark
        folder_matches = filter(
            None, map(_BUCKET_FOLDER.fullmatch, files.list_names(spark, path))
        )
        self.buckets = next(
            (int(match[1]) for match in folder_matches),
            buckets or shuffle_partitions(spark),
        )
        folder = files.make_folder(
            spark, files.join_path(path, f"buckets-{self.buckets}")
        )
        # Spark reads bucketing metadata only from the catalog, so register the folder as a table.
        self.table = f"digest_index_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.table} (
                digest BINARY, keeper STRUCT<unnamed: BOOLEAN, doc_id: BIGINT, text_hash: BIGINT>
            ) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION :folder
            """,
            args={"folder": folder},
        )

    def close(self) -> None:
        """Drop the index table from the session catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def read(self) -> DataFrame:
        """Return the current index, with one `digest` and `keeper` per distinct text."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose `digest` is not in the index."""
        return df.join(self.read().hint("merge"), "digest", "left_anti")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add a batch to the index and return a keep/drop decision for each row.

        The output columns are `doc_id`, `keep_id`, `group_size` (rows with that digest in this
        batch), `kept`, `text_sha256` and `doc_key`. The canonical document for a text is the one
        kept by an earlier batch, or else the one with the smallest id. This is idempotent: rerunning
        a batch, even after a crash, gives the same decisions and adds no duplicate entries.

        Null text is treated as empty, and texts of any length are hashed in full. Null ids sort
        last. Duplicate rows count toward `group_size` and get the same decision;
        `filter_kept_documents` keeps one of them. An empty batch returns no rows. Other columns are
        ignored.
        """
        digests = materialize(
            docs.select(document_key(), text_digest()).toDF("doc_key", "digest")
        )
        groups = materialize(
            digests.groupBy("digest").agg(
                F.min("doc_key").alias("keeper"), F.count("*").alias("group_size")
            )
        )
        new_entries = self.unseen(groups.select("digest", "keeper"))
        new_entries.repartition(self.buckets, "digest").write.insertInto(self.table)
        resolved = materialize(
            groups.drop("keeper").join(self.read().hint("merge"), "digest")
        )
        return lookup_join(digests, resolved, ["digest"], "inner").select(
            "doc_key.doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("doc_key") == F.col("keeper")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "doc_key",
        )
