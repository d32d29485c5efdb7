"""Extract the main text of web pages using per-host wrapper induction.

Each task aligns its pages into one partial wrapper per host. Partial wrappers are merged in two
stages, so no single task has to process all of a host's pages. Text checksums are stored separately
from the wrappers, and Spark counts the distinct values for each slot of the merged wrapper. A second
pass matches every page against its host's wrapper.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.articles import extract_article_text
from featureloom.llm.documents import text_or_empty
from featureloom.llm.html_blocks import parse_blocks
from featureloom.llm.urls import url_host
from featureloom.llm.workers import map_partitions, row_udf
from featureloom.llm.wrappers import Wrapper
from featureloom.operators.skew import find_hot_keys, lookup_join, build_shard_table
from featureloom.sources.scratch import materialize

_PARTIAL_WRAPPERS_SCHEMA = """host string, wrapper string,
    checksums array<struct<texts: array<bigint>, articles: array<bigint>>>"""
_WRAPPERS_SCHEMA = "host string, wrapper string, is_large boolean"
_TERMS_AND_TEXTS_IN_MEMORY = 100_000
_TASKS_PER_MERGE = 512


def infer_wrappers(pages: DataFrame, max_terms: int = 1000) -> DataFrame:
    """Infer one serialized `wrapper` per `host` from all of its `pages` (`url`, `html`).

    Wrappers are never truncated. `max_terms` only sets the `is_large` threshold: above it, a task
    flushes its partial wrapper and starts a new one, and the final wrapper is sent once per shard
    instead of once per page.
    """

    def infer_partial_wrappers(rows: Iterator[tuple[str, str]]) -> Iterator[tuple]:
        wrappers, buffer_size = defaultdict(Wrapper), 0
        for host, markup in rows:
            buffer_size -= wrappers[host].size if host in wrappers else 0
            page = parse_blocks(markup)
            wrappers[host].add_page(page)
            buffer_size += sum(1 for _ in page.texts())
            if wrappers[host].size > max_terms:
                yield _serialize_partial_wrapper(host, wrappers.pop(host))
            else:
                buffer_size += wrappers[host].size
            if buffer_size > _TERMS_AND_TEXTS_IN_MEMORY:
                yield from (
                    _serialize_partial_wrapper(host, wrappers.pop(host))
                    for host in list(wrappers)
                )
                buffer_size = 0
        yield from (
            _serialize_partial_wrapper(host, wrapper)
            for host, wrapper in wrappers.items()
        )

    def merge_partition(
        rows: Iterator[tuple[str, str]],
    ) -> Iterator[tuple[str, str, bool]]:
        for host, host_rows in groupby(rows, lambda row: row[0]):
            merged = Wrapper.from_parts(
                Wrapper.from_json(partial_json) for _, partial_json in host_rows
            )
            yield host, merged.to_json(), merged.size > max_terms

    def merge_by_keys(partials: DataFrame, *keys: str) -> DataFrame:
        sorted_partials = partials.repartition(*keys).sortWithinPartitions(
            "host", "wrapper"
        )
        return map_partitions(
            sorted_partials.select("host", "wrapper"), merge_partition, _WRAPPERS_SCHEMA
        )

    pages_with_host = pages.select(
        url_host(F.col("url")).alias("host"), text_or_empty("html").alias("html")
    )
    raw_partials = map_partitions(
        pages_with_host, infer_partial_wrappers, _PARTIAL_WRAPPERS_SCHEMA
    )
    partials = materialize(
        raw_partials.withColumn(
            "batch", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
        )
    )
    batch_wrappers = merge_by_keys(partials.drop("checksums"), "host", "batch")
    merged = materialize(merge_by_keys(batch_wrappers, "host"))
    wrapper_with_counts = row_udf(_with_counts, "string")("wrapper", "counts")
    joined = merged.join(_aggregate_slot_counts(partials, merged), "host", "left")
    return materialize(
        joined.select("host", wrapper_with_counts.alias("wrapper"), "is_large")
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract each page's article, returning `page_id`, `url`, `text` and `n_chars`.

    The article is the wrapper region that varies most across the host's pages. It excludes text
    repeated across the host, link lists, and elements marked up as menus, headers, footers,
    sidebars, notices, ads, forms, scripts or comments. Character references are decoded, whitespace
    is collapsed, and blocks are joined with a single space.

    Null and empty pages produce empty text; long and malformed ones are parsed in full. Pages
    without a URL are grouped as one host, and a host without a wrapper is processed page by page. If
    two regions are equally likely, both are kept. Null ids and duplicate rows are preserved, and
    duplicate pages do not cause their article to be treated as template text. Empty input returns no
    rows. Other columns are ignored.
    """
    pages_with_host = pages.select(
        "page_id",
        "url",
        url_host(F.col("url")).alias("host"),
        text_or_empty("html").alias("html"),
    )
    extracted = _apply_wrappers(
        pages_with_host, wrappers, "html", _extract_page_text, "string"
    )
    texts = extracted.select("page_id", "url", F.col("result").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _serialize_partial_wrapper(host: str, wrapper: Wrapper) -> tuple:
    slot_checksums = wrapper.take_checksums()
    checksum_arrays = [
        tuple(np.fromiter(values, np.int64) for values in slot)
        for slot in slot_checksums
    ]
    return host, wrapper.to_json(), checksum_arrays


def _aggregate_slot_counts(partials: DataFrame, merged: DataFrame) -> DataFrame:
    """Return `counts` per `host`: each slot's index and its distinct text and article counts."""

    def get_slot_indices(wrapper: Wrapper, partial_json: str) -> list[int]:
        return wrapper.slot_numbers(Wrapper.from_json(partial_json))

    renamed = partials.select("host", "checksums", F.col("wrapper").alias("part"))
    with_slot_indices = _apply_wrappers(
        renamed, merged, "part", get_slot_indices, "array<bigint>"
    )
    slots = with_slot_indices.select(
        "host", F.inline(F.arrays_zip("result", "checksums"))
    )
    checksums_by_type = F.create_map(
        F.lit(True), "checksums.texts", F.lit(False), "checksums.articles"
    )
    exploded = slots.select(
        "host", "result", F.explode(checksums_by_type).alias("is_text", "some")
    )
    distinct_checksums = exploded.select(
        "host", "result", "is_text", F.explode("some")
    ).distinct()
    count_expr = F.array("result", F.count_if("is_text"), F.count_if(~F.col("is_text")))
    slot_counts = distinct_checksums.groupBy("host", "result").agg(
        count_expr.alias("count")
    )
    return slot_counts.groupBy("host").agg(F.collect_list("count").alias("counts"))


def _with_counts(stored: str, counts: list[list[int]] | None) -> str:
    wrapper = Wrapper.from_json(stored)
    slots = list(wrapper.root.slots())
    for slot_idx, n_texts, n_articles in counts or ():
        slots[slot_idx].n_texts, slots[slot_idx].n_articles = n_texts, n_articles
    return wrapper.to_json()


def _extract_page_text(wrapper: Wrapper, markup: str) -> str:
    return extract_article_text(wrapper, parse_blocks(markup))


def _apply_wrappers(
    df: DataFrame, wrappers: DataFrame, input_col: str, func: Callable, return_type: str
) -> DataFrame:
    """Replace `input_col` with `result`, computed as `func(host_wrapper, value)` for each row."""
    passthrough_cols = [name for name in df.columns if name != input_col]
    apply_udf = row_udf(
        lambda wrapper_json, value: func(_parse_wrapper(wrapper_json), value),
        return_type,
    )

    def apply_via_join(input_df: DataFrame) -> DataFrame:
        joined = lookup_join(input_df, wrappers.filter("NOT is_large"), ["host"])
        return joined.select(
            *passthrough_cols, apply_udf("wrapper", input_col).alias("result")
        )

    def apply_to_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        wrapper = None
        for wrapper_json, value, *passthrough_values in sorted_rows:
            if wrapper_json:
                wrapper = Wrapper.from_json(wrapper_json)
            else:
                yield *passthrough_values, func(wrapper, value)

    large_wrappers = wrappers.filter("is_large").select("host", "wrapper")
    if large_wrappers.isEmpty():
        return apply_via_join(df)
    join_results = apply_via_join(
        lookup_join(df, large_wrappers.select("host"), ["host"], "left_anti")
    )
    sharded = _shard_with_wrappers(
        large_wrappers,
        lookup_join(df, large_wrappers.select("host"), ["host"], "left_semi"),
    )
    schema = join_results.schema.simpleString()
    return join_results.union(
        map_partitions(
            sharded.select("wrapper", input_col, *passthrough_cols),
            apply_to_partition,
            schema,
        )
    )


def _shard_with_wrappers(wrappers: DataFrame, df: DataFrame) -> DataFrame:
    """Shard `df` by host, salting hot hosts, with the host's `wrapper` row first in each shard."""
    shard_counts = build_shard_table(df.sparkSession, find_hot_keys(df, ["host"]))

    def add_shard_column(input_df: DataFrame, shard_expr: Column) -> DataFrame:
        joined = input_df.join(
            shard_counts, F.xxhash64("host") == F.col("_key_hash"), "left"
        )
        return joined.select(*input_df.columns, shard_expr.alias("shard"))

    n_shards = F.coalesce("_shards", F.lit(1))
    salt = F.hash(*df.columns).cast("long") + F.spark_partition_id()
    replicated_wrappers = add_shard_column(
        wrappers, F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    combined = add_shard_column(df, F.pmod(salt, n_shards)).unionByName(
        replicated_wrappers, allowMissingColumns=True
    )
    keys = "host", "shard"
    return combined.repartition(*keys).sortWithinPartitions(*keys, F.isnull("wrapper"))


@lru_cache(maxsize=128)
def _parse_wrapper(stored: str | None) -> Wrapper:
    return Wrapper.from_json(stored) if stored else Wrapper()
