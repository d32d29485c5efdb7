"""Near-duplicate detection using bottom-k MinHash sketches with a single hash function.

1. Documents with identical shingle sets collapse into one node and are never compared.
2. An inverted index maps sketch hashes to nodes. Near-duplicates overlap enough to share one of
   their rarest hashes, so only those are indexed (prefix filtering) and common phrases do not
   create long posting lists.
3. The members of each posting list are compared with its most central member, the anchor. This
   connects a cluster of near-duplicates in a linear rather than quadratic number of comparisons.
4. To avoid missing an edge that could change a component, two more kinds of pairs are checked:
   a node that narrowly failed to match an anchor against that anchor's other neighbors, and
   members of the same posting list that are neighbors of different anchors.

Checks run from cheapest to exact: set sizes and parity bitmaps within the join, then the estimate
from the union sketch, then the Jaccard similarity of the full sets. Only texts that belong to a
candidate pair are shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.llm.bottom_k import COMPARISON_TYPE, SKETCH_TYPE, SimilarityConfig
from featureloom.llm.documents import (
    document_key,
    join_by_doc_key,
    join_narrow,
    text_or_empty,
)
from featureloom.llm.workers import row_udf, arrow_slice_udf
from featureloom.operators.components import find_connected_components
from featureloom.operators.skew import find_hot_keys, lookup_join, salted_join
from featureloom.sources.scratch import materialize

# A hash is frequent if it accounts for more than 1/N of the postings, so at most N are frequent.
_MAX_FREQUENT_VALUES = 100_000
# Fraction of an edge's required sketch overlap that qualifies a node as an anchor's neighbor. A
# rejected near miss would remain a candidate for every member of the anchor's cluster.
_NEIGHBOUR_OVERLAP = 0.75


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id`, `kept` and `doc_key`.

    Documents are grouped into connected components of the similarity graph. Each component is
    identified by its smallest document id, and that document is kept.

    Null, empty and blank texts match nothing; long texts are not truncated. The similarity
    threshold is inclusive. Null ids sort last. Duplicate rows get the same result, and
    `filter_kept_documents` keeps one of them. Empty input returns no rows. Other columns are
    ignored.
    """
    sketch = arrow_slice_udf(similarity.sketch, SKETCH_TYPE)(text_or_empty())
    sketched = materialize(
        docs.select(document_key().alias("doc_key"), sketch.alias("found")).select(
            F.monotonically_increasing_id().alias("node"), "doc_key", "found.*"
        )
    )
    distinct_sets = materialize(
        sketched.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min(F.struct("doc_key", "node")).alias("first"))
        .select("set_digest", "first.*")
    )
    nodes = join_narrow(sketched, distinct_sets.select("node"), "node", "left_semi")
    edges = _LinkSearch(docs, sketched, similarity).links_within(
        _build_inverted_index(nodes, sketched)
    )
    doc_digests = sketched.select("set_digest", "doc_key", "n_shingles")
    canonical_key = F.coalesce("keeper", "doc_key")
    return lookup_join(
        doc_digests,
        _select_canonical_documents(distinct_sets, find_connected_components(edges)),
        ["set_digest"],
    ).select(
        "doc_key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("doc_key")).alias("kept"),
        "doc_key",
    )


def _build_inverted_index(nodes: DataFrame, sketched: DataFrame) -> DataFrame:
    """Build (`value`, `member`) postings from each node's rarest hashes.

    If two sketches share `least_common` hashes, the rarest has at least that rank in both when
    ordered by descending frequency. Hashes unique to one node add no overlap and are not indexed.
    Edits introduce rare hashes, so the node with the fewest is the most central in its cluster.
    """
    postings = nodes.select("node", "least_common", F.explode("sketch").alias("value"))
    rank_window = Window.partitionBy("node").orderBy(F.desc("frequency"), "value")
    sketch_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = _with_frequency(postings).select(
        "node",
        "value",
        (F.row_number().over(rank_window) >= F.col("least_common")).alias("is_rare"),
        F.sum(1 - 1 / F.col("frequency")).over(sketch_window).alias("commonness"),
    )
    node_stats = sketched.select(
        "node",
        F.size("sketch").alias("n_values"),
        "n_shingles",
        "least_common",
        "parity",
    )
    centrality = (F.col("commonness") / F.col("n_values")).alias("centrality")
    member = F.struct(centrality, "node", "n_shingles", "least_common", "parity").alias(
        "member"
    )
    return materialize(
        ranked.filter("is_rare").join(node_stats, "node").select("value", member)
    )


def _with_frequency(postings: DataFrame) -> DataFrame:
    """Keep postings whose hash occurs in multiple nodes, adding the node count as `frequency`."""
    counts = postings.groupBy("value").agg(F.count("*").alias("frequency"))
    shared = materialize(
        counts.filter("frequency > 1").withColumn("salt", F.lit(-1).cast("long"))
    )
    total = shared.agg(F.sum("frequency")).scalar()
    frequent = shared.filter(F.col("frequency") > total / _MAX_FREQUENT_VALUES)
    frequent_counts = F.broadcast(
        frequent.select("value", F.col("frequency").alias("known"))
    )
    # Frequent hashes get their count from the broadcast join. Salt them by node to avoid skew in
    # the second join, where they match nothing.
    salt = F.when(F.isnotnull("known"), F.col("node")).otherwise(-1)
    return (
        postings.join(frequent_counts, "value", "left")
        .withColumn("salt", salt)
        .join(shared, ["value", "salt"], "left")
        .withColumn("frequency", F.coalesce("known", "frequency"))
        .filter(F.isnotnull("frequency"))
    )


class _LinkSearch:
    """Finds enough edges between posting list members to connect every component."""

    def __init__(
        self, docs: DataFrame, sketched: DataFrame, similarity: SimilarityConfig
    ) -> None:
        self.texts = docs.select("doc_id", text_or_empty().alias("text"))
        self.sketched = sketched
        self.similarity = similarity

    def links_within(self, index: DataFrame) -> DataFrame:
        """Return verified edges as (`one`, `other`) node pairs."""
        hot_keys = find_hot_keys(index, ["value"])
        anchored = self._with_anchors(index, hot_keys)
        candidates = anchored.filter("may_link").select("one", "other", "centrality")
        anchor_comparisons = self._compared(candidates, _NEIGHBOUR_OVERLAP)
        # Assign each node as a neighbor of the most central anchor it was compared with.
        best_anchor = F.max(
            F.struct("centrality", "other", "is_link", "n_shingles", "difference")
        )
        neighbors = anchor_comparisons.groupBy("one").agg(best_anchor.alias("closest"))
        neighbors = materialize(neighbors.select("one", "closest.*"))
        remaining = self._among(neighbors).union(
            self._across(neighbors, anchored, hot_keys)
        )
        comparisons = anchor_comparisons.drop("centrality").unionByName(
            self._compared(remaining)
        )
        return comparisons.filter("is_link").select("one", "other")

    def _with_anchors(self, index: DataFrame, hot_keys: Mapping[int, int]) -> DataFrame:
        """Pair each non-anchor `member` (`one`) with its posting list's anchor (`other`)."""
        anchor = F.max("member").alias("anchor")
        size = F.count("*").alias("size")
        anchors = index.groupBy("value").agg(anchor, size).filter("size > 1")
        return materialize(
            salted_join(index, anchors, ["value"], "inner", hot_keys)
            .filter(F.col("member.node") != F.col("anchor.node"))
            .select(
                "value",
                "member",
                F.col("member.node").alias("one"),
                F.col("anchor.node").alias("other"),
                "anchor.centrality",
                self._may_link(F.col("member"), F.col("anchor")).alias("may_link"),
            )
        )

    def _among(self, neighbors: DataFrame) -> DataFrame:
        """Return candidate pairs that share an anchor, where at least one has no edge to it."""
        near_misses = neighbors.filter("NOT is_link").select(
            "other", F.struct("one", "n_shingles", "difference").alias("missed")
        )
        distances = F.zip_with("difference", "missed.difference", _hamming_distance)
        min_symmetric_diff = F.aggregate(
            distances, F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        total_size = F.col("n_shingles") + F.col("missed.n_shingles")
        max_diff_ratio = (1 - self.similarity.ratio) / (1 + self.similarity.ratio)
        endpoints = F.col("one"), F.col("missed.one")
        return (
            lookup_join(neighbors, near_misses, ["other"], "inner")
            .filter(F.col("is_link") | (endpoints[0] < endpoints[1]))
            .filter(
                min_symmetric_diff * max_diff_ratio.denominator
                <= total_size * max_diff_ratio.numerator
            )
            .select(*_order_pair(*endpoints))
        )

    def _across(
        self, neighbors: DataFrame, anchored: DataFrame, hot_keys: Mapping[int, int]
    ) -> DataFrame:
        """Return candidate pairs that share a posting list but not an assigned anchor."""
        assignments = neighbors.select("one", "other")
        postings = join_narrow(
            anchored, assignments.toDF("other", "anchor_home"), "other", "left"
        )
        cluster_id = F.coalesce("home", "one")
        is_cross_cluster = cluster_id != F.coalesce("anchor_home", "other")
        members = join_narrow(
            postings, assignments.toDF("one", "home"), "one", "left"
        ).select(
            "value",
            "member",
            cluster_id.alias("home"),
            is_cross_cluster.alias("is_stray"),
        )
        cross_cluster_members = (
            members.filter("is_stray")
            .drop("is_stray")
            .toDF("value", "stray", "stray_home")
        )
        endpoints = F.col("member.node"), F.col("stray.node")
        return (
            salted_join(members, cross_cluster_members, ["value"], "inner", hot_keys)
            .filter(F.col("home") != F.col("stray_home"))
            .filter(~F.col("is_stray") | (endpoints[0] < endpoints[1]))
            .filter(self._may_link(F.col("member"), F.col("stray")))
            .select(*_order_pair(*endpoints))
        )

    def _may_link(self, one: Column, other: Column) -> Column:
        """Check whether two members pass the set size and parity bitmap prefilters."""
        ratio = self.similarity.ratio
        sketch_size = F.lit(self.similarity.sketch_size)
        sizes = one["n_shingles"], other["n_shingles"]
        min_overlap = F.greatest(one["least_common"], other["least_common"])
        max_distance = (
            F.least(sizes[0], sketch_size)
            + F.least(sizes[1], sketch_size)
            - 2 * min_overlap
        )
        distance = sum(
            _hamming_distance(one["parity"][word], other["parity"][word])
            for word in range(self.similarity.parity_words)
        )
        passes_size_filter = (
            F.least(*sizes) * ratio.denominator >= F.greatest(*sizes) * ratio.numerator
        )
        return passes_size_filter & (distance <= max_distance)

    def _compared(
        self, candidates: DataFrame, overlap_fraction: float = 1
    ) -> DataFrame:
        """Run the exact comparison on distinct `candidates` that pass the sketch estimate."""
        pairs = materialize(candidates.distinct())
        if pairs.isEmpty():
            return pairs.select(
                "*", F.inline(F.array().cast(f"array<{COMPARISON_TYPE}>"))
            )
        endpoints = pairs.select(F.explode(F.array("one", "other")).alias("node"))
        details = self._details(endpoints)
        hot_keys = find_hot_keys(endpoints, ["node"])

        def with_detail(df: DataFrame, detail: Column, name: str) -> DataFrame:
            for side in ("one", "other"):
                lookup = details.select("node", detail.alias(name)).toDF(
                    side, f"{side}_{name}"
                )
                df = salted_join(df, lookup, [side], "inner", hot_keys)
            return df

        sketches = with_detail(pairs, F.struct("sketch", "least_common"), "summary")
        one = F.col("one_summary")
        other = F.col("other_summary")
        min_overlap = overlap_fraction * F.greatest(
            one["least_common"], other["least_common"]
        )
        likely_pairs = sketches.filter(
            self._common_in_union(one["sketch"], other["sketch"]) >= min_overlap
        )
        texts = with_detail(likely_pairs.select(pairs.columns), F.col("text"), "text")
        outcome = row_udf(self.similarity.compare, COMPARISON_TYPE)(
            "one_text", "other_text"
        )
        return materialize(
            texts.withColumn("outcome", outcome).select(*pairs.columns, "outcome.*")
        )

    def _details(self, nodes: DataFrame) -> DataFrame:
        """Look up the sketch and text for each distinct node in `nodes`."""
        sketches = join_narrow(
            self.sketched, materialize(nodes.distinct()), "node", "left_semi"
        )
        sketches = materialize(
            sketches.select("node", "doc_key", "sketch", "least_common")
        )
        texts = join_by_doc_key(self.texts, sketches.select("doc_key", "node"), "inner")
        deduplicated_texts = texts.groupBy("node").agg(F.first("text").alias("text"))
        return materialize(sketches.drop("doc_key").join(deduplicated_texts, "node"))

    def _common_in_union(self, one: Column, other: Column) -> Column:
        """Count shared hashes in the union sketch. Their fraction estimates Jaccard similarity."""
        union = F.slice(
            F.sort_array(F.array_union(one, other)), 1, self.similarity.sketch_size
        )
        return F.size(F.array_intersect(F.array_intersect(one, other), union))


def _hamming_distance(one: Column, other: Column) -> Column:
    return F.bit_count(one.bitwiseXOR(other))


def _order_pair(one: Column, other: Column) -> tuple[Column, Column]:
    return F.least(one, other).alias("one"), F.greatest(one, other).alias("other")


def _select_canonical_documents(
    distinct_sets: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each `set_digest` to the key of its component's canonical document."""
    with_root = join_narrow(distinct_sets, components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    by_root = with_root.groupBy("root").agg(
        F.min("doc_key").alias("keeper"), F.count("*").alias("n")
    )
    with_canonical = join_narrow(
        with_root, materialize(by_root.filter("n > 1").drop("n")), "root", "left"
    )
    return with_canonical.select(
        "set_digest", F.coalesce("keeper", "doc_key").alias("keeper")
    )
