"""Point-in-time URL filtering against blocklists and allowlists.

Timestamped list entries become validity intervals, and each capture is classified by the intervals
active at its fetch time, so a domain that changed owners is blocked only while it was listed.
The as-of join is a single pass over each rule's intervals and captures in time order. It never
joins a capture to a rule's full history, and a hot rule's timeline is split to mitigate skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.llm.urls import url_host, url_segments
from featureloom.operators.running import CumulativeWindow
from featureloom.operators.skew import lookup_join
from featureloom.sources.scratch import materialize

# In ascending order of precedence for entries with the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries (`pattern`, `action`, `category`, `listed_at`) to validity intervals.

    A pattern is a domain with an optional path, and also matches subdomains and subpaths. An entry
    is valid from `listed_at` until the next entry for its `rule`; `remove` only closes the previous
    interval. The result has `rule`, `action`, `category`, `valid_from` (inclusive, null for an
    undated entry, meaning no lower bound) and `valid_to` (exclusive, null if open-ended).

    Timestamp ties are broken by action (`block` > `allow` > `remove`), then by greatest category.
    Entries are deduplicated, and those without a host or a known action are ignored.
    """
    host = url_host(F.col("pattern"))
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action").cast("string"))
    valid = entries.filter((host != "") & (precedence > 0)).select(
        F.concat_ws("/", host, url_segments(F.col("pattern"))).alias("rule"),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.struct(precedence.alias("precedence"), "action", "category").alias("entry"),
    )
    changes = materialize(
        valid.groupBy("rule", "valid_from").agg(F.max("entry").alias("entry"))
    )
    # In reverse time order, each change appears twice: as an interval start, then as an end marker
    # for earlier intervals.
    boundaries = changes.withColumn(
        "is_end", F.explode(F.lit([False, True]))
    ).withColumn("negated_end", F.when(F.col("is_end"), -F.unix_micros("valid_from")))
    reverse_window = CumulativeWindow(["rule"], [F.desc("valid_from"), "is_end"])
    with_end_times = reverse_window.with_maxima(
        boundaries, {"nearest_end": "negated_end"}
    )
    return with_end_times.filter("NOT is_end AND entry.action != 'remove'").select(
        "rule",
        "entry.action",
        "entry.category",
        "valid_from",
        F.timestamp_micros(-F.col("nearest_end")).alias("valid_to"),
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture (`page_id`, `url`, `fetched_at`) using the list as of its fetch time.

    Adds `blocked` and the matching interval's `rule`, `action`, `category`, `valid_from` and
    `valid_to`, which are null if none matches. The most specific rule wins: the longest domain,
    then the longest path. Scheme, user, port, query, fragment and host case are ignored.

    A capture with no timestamp uses the latest list state; one with no host is not blocked. Each
    input row produces one output row, including duplicates and rows with null ids. An empty list
    blocks nothing, and empty `captures` returns no rows. Other columns are ignored.
    """
    intervals = materialize(build_validity_intervals(entries))
    fetched_at = F.col("fetched_at").cast("timestamp")
    labels, segments = _truncated_url_parts(intervals)
    keyed_captures = captures.select(
        "page_id",
        "url",
        fetched_at.alias("fetched_at"),
        F.concat_ws("/", F.array_join(labels, "."), segments).alias("place"),
        F.coalesce(F.unix_micros(fetched_at), F.lit(2**63 - 1)).alias("instant"),
    )
    join_keys = keyed_captures.select("place", "instant").distinct()
    probes = materialize(
        join_keys.withColumn("rule", F.explode(_candidate_rules(F.col("place"))))
    )
    matched = lookup_join(
        probes, intervals.select("rule").distinct(), ["rule"], "left_semi"
    )
    specificity = F.struct(
        F.length(F.substring_index("rule", "/", 1)), F.length("rule")
    )
    best_rules = _join_active_intervals(materialize(matched), intervals).groupBy(
        "place", "instant"
    )
    best_rules = materialize(
        best_rules.agg(F.max_by("active", specificity).alias("active"))
    )
    return lookup_join(keyed_captures, best_rules, ["place", "instant"]).select(
        "page_id",
        "url",
        "fetched_at",
        F.col("active.action").eqNullSafe("block").alias("blocked"),
        *(f"active.{name}" for name in intervals.columns),
    )


def _truncated_url_parts(intervals: DataFrame) -> tuple[Column, Column]:
    """Return the host labels and path segments of `url`, truncated to the maximum rule depth."""
    rule = F.col("rule")
    depths = F.size(F.split(url_host(rule), r"\.")), F.size(url_segments(rule))
    max_labels, max_segments = intervals.agg(*map(F.max, depths)).first()
    labels = F.split(
        F.substring_index(url_host(F.col("url")), ".", -(max_labels or 1)), r"\."
    )
    return labels, F.slice(url_segments(F.col("url")), 1, max_segments or 0)


def _candidate_rules(url_key: Column) -> Column:
    """Return all rules that could match `url_key`: each domain suffix with each path prefix."""
    host = F.substring_index(url_key, "/", 1)
    segments = url_segments(url_key)

    def build_rules(n_labels: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -n_labels)
        depths = F.sequence(F.lit(0), F.size(segments))
        return F.transform(
            depths, lambda n: F.concat_ws("/", domain, F.slice(segments, 1, n))
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(1), F.size(F.split(host, r"\."))), build_rules)
    )


def _join_active_intervals(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each probe to its rule's `active` interval, dropping unmatched probes."""
    interval_starts = intervals.select(
        "rule",
        F.unix_micros("valid_from").alias("instant"),
        F.struct("valid_from", "valid_to", "rule", "action", "category").alias(
            "opened"
        ),
    )
    timeline = interval_starts.unionByName(probes, allowMissingColumns=True)
    # Interval starts have a null `place`, so they sort before probes with the same timestamp.
    filled = CumulativeWindow(["rule"], ["instant", "place"]).with_maxima(
        timeline, {"active": "opened"}
    )
    is_expired = F.coalesce(
        F.unix_micros("active.valid_to") <= F.col("instant"), F.lit(False)
    )
    return filled.filter(F.isnotnull("place") & F.isnotnull("active") & ~is_expired)
