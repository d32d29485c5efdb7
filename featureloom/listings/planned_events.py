"""Generate synthetic event logs with known counts, and therefore known feature values.

A plan has an event `kind` and a list of entries (`property_id`, `c`). Each entry expands to events
n = 1..c. Timestamps, ranks and users cycle with n, so the generated logs are deterministic.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureloom.functions.dates import days_before
from featureloom.operators.expansion import repeat_rows
from featureloom.plans.listings import ACTIONS, FAVORITE_LOG, PV_LOG, SEARCH_LOG

# Event kinds that populate each log.
EVENT_KINDS_BY_LOG = {
    SEARCH_LOG: ("impression",),
    PV_LOG: ("view",),
    FAVORITE_LOG: ACTIONS,
}
KNOWN_KINDS = [kind for kinds in EVENT_KINDS_BY_LOG.values() for kind in kinds]

# Search query for generated impressions, and cycle lengths for ranks, days and users.
QUERY = "tokyo chintai"
NUM_RANKS = 10
NUM_DAYS = 14
NUM_USERS = 50


def explode_plan_entries(plans: DataFrame) -> DataFrame:
    """Return one row per plan entry, with `plan_id`, `kind`, `property_id` and `c`."""
    return plans.select("plan_id", "kind", F.inline("counts"))


def explode_plan_events(plans: DataFrame) -> DataFrame:
    """Return one row per planned event, with its sequence number `n` within the entry."""
    return repeat_rows(
        explode_plan_entries(plans).filter(F.isnotnull("property_id")), "c", "n"
    )


def build_event_columns(now: datetime) -> dict[str, Column]:
    """Build the log column expressions for event `n`, with timestamps relative to `now`."""
    event_number = F.col("n")
    return {
        "search_id": F.concat_ws(
            "-", F.lit("s"), "property_id", event_number.cast("string")
        ),
        "query": F.lit(QUERY),
        "rank": event_number % NUM_RANKS,
        "user_id": F.concat(F.lit("u"), (event_number % NUM_USERS).cast("string")),
        "action": F.col("kind"),
        "timestamp": days_before(F.lit(now), event_number % NUM_DAYS),
    }


def generate_events(plans: DataFrame, now: datetime) -> DataFrame:
    """Generate numbered events of known kinds. Columns that belong only to other logs are null."""
    columns = {}
    for name, value in build_event_columns(now).items():
        kinds = [
            kind
            for table, log_kinds in EVENT_KINDS_BY_LOG.items()
            if name in table.columns
            for kind in log_kinds
        ]
        columns[name] = F.when(F.col("kind").isin(kinds), value)
    return explode_plan_events(
        plans.filter(F.col("kind").isin(KNOWN_KINDS))
    ).withColumns(columns)


def build_planned_logs(plans: DataFrame, now: datetime) -> dict[str, DataFrame]:
    """Build the three event logs from `plans`, keyed by table name."""
    return {
        table.name: generate_events(plans.filter(F.col("kind").isin(*kinds)), now)[
            table.columns
        ]
        for table, kinds in EVENT_KINDS_BY_LOG.items()
    }


def find_skipped_entries(plans: DataFrame) -> DataFrame:
    """Return empty plans and entries that generate no events, each with a `reason`."""
    entries = plans.select(
        "plan_id", "kind", F.posexplode_outer("counts").alias("entry_pos", "_entry")
    ).select("plan_id", "kind", "entry_pos", "_entry.*")
    reason = (
        F.when(F.isnull("kind") | ~F.col("kind").isin(KNOWN_KINDS), "unknown kind")
        .when(F.isnull("entry_pos"), "no entries")
        .when(F.isnull("property_id"), "no property_id")
        .when(F.isnull("c") | (F.col("c") < 1), "no positive count")
    )
    return entries.withColumn("reason", reason).filter(F.isnotnull("reason"))
