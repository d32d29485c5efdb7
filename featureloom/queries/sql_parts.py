"""DuckDB SQL fragments shared across queries."""

ATTRIBUTE_NAMES = ["rent", "walk_min", "age_years", "area_m2"]
FEATURE_NAMES = [*ATTRIBUTE_NAMES, "ctr", "fav_rate", "inquiry_rate"]
INTEGER_NAMES = FEATURE_NAMES[:3]

ATTRIBUTES = ", ".join(ATTRIBUTE_NAMES)
FEATURES = ", ".join(FEATURE_NAMES)
SCORE = "0.4 * coalesce(ctr, 0) + 0.2 * coalesce(fav_rate, 0) + 0.2 * coalesce(inquiry_rate, 0)"
RATES = """pv_count / nullif(impression_count, 0) AS ctr,
    favorite_count / nullif(impression_count, 0) AS fav_rate,
    inquiry_count / nullif(impression_count, 0) AS inquiry_rate"""

TODAY = "DATE '2024-01-30'"
NOW = "TIMESTAMPTZ '2024-01-29 21:00:00+00'"
MIDNIGHT = "TIMESTAMPTZ '2024-01-30 00:00:00+00'"
WINDOW_START = "TIMESTAMPTZ '2024-01-02 00:00:00+00'"
LOG_NAMES = "('search_log', 'pv_log', 'favorite_log')"


def format_per_feature(template: str, separator: str = ", ") -> str:
    """Format `template` with each feature name as `{0}` and join the results with `separator`."""
    return separator.join(template.format(name) for name in FEATURE_NAMES)


def utc_date(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::DATE"


def tokyo_date(timestamp: str) -> str:
    return f"timezone('Asia/Tokyo', {timestamp})::DATE"


def midnight(day: str) -> str:
    return f"timezone('UTC', ({day})::TIMESTAMP)"


def date_spine(start_date: str, end_date: str) -> str:
    """Build a subquery with one `event_date` row per day in the inclusive date range."""
    days = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"(SELECT unnest({days})::DATE AS event_date)"


def same_features(left: str, right: str) -> str:
    return format_per_feature(
        f"{left}.{{0}} IS NOT DISTINCT FROM {right}.{{0}}", " AND "
    )


def differing_features(left: str, right: str) -> str:
    names = format_per_feature(
        f"CASE WHEN {left}.{{0}} IS DISTINCT FROM {right}.{{0}} THEN '{{0}}' END"
    )
    return f"concat_ws(',', {names})"


DEDUP_ORDER = format_per_feature("{0} DESC NULLS LAST")

# Feature history deduplicated to the latest row per date and listing.
DEDUPED_HISTORY = f"""(
    SELECT * FROM property_features_daily
    QUALIFY row_number() OVER (
        PARTITION BY event_date, property_id
        ORDER BY feature_timestamp DESC NULLS LAST, {DEDUP_ORDER}) = 1)"""

SERVED_TODAY = f"(SELECT property_id, {FEATURES} FROM {DEDUPED_HISTORY} WHERE event_date = {TODAY})"

# Each history row unpivoted to one row per feature; non-finite values become null.
FEATURE_VALUES = "({})".format(
    format_per_feature(
        """SELECT event_date, '{0}' AS feature_name,
            CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END AS value
        FROM property_features_daily""",
        " UNION ALL ",
    )
)

MASTER_IDS = "(SELECT DISTINCT property_id FROM property_master)"

EVENTS = """(
    SELECT 'search_log' AS log_name, * FROM search_log
    UNION ALL BY NAME SELECT 'pv_log' AS log_name, * FROM pv_log
    UNION ALL BY NAME SELECT 'favorite_log' AS log_name, * FROM favorite_log)"""

# Aggregates over EVENTS. A count is null if its log has no row in the group.
COUNTS = """
    sum(CASE WHEN log_name = 'search_log' THEN 1 END)::BIGINT AS impression_count,
    sum(CASE WHEN log_name = 'pv_log' THEN 1 END)::BIGINT AS pv_count,
    sum((action = 'favorite')::INT)::BIGINT AS favorite_count,
    sum((action = 'inquiry')::INT)::BIGINT AS inquiry_count"""

# Counts and rates per listing in today's lookback window.
ACTIVITY = f"""(
    SELECT *, {RATES} FROM (
        SELECT property_id, {COUNTS}, max(timestamp) AS last_event_at
        FROM {EVENTS} WHERE timestamp >= {WINDOW_START} GROUP BY property_id))"""

# Event plans exploded to one row per event.
PLANNED_EVENTS = """(
    SELECT plan_id, kind, entry.property_id, unnest(generate_series(1, entry.c)) AS n
    FROM (SELECT plan_id, kind, unnest(counts) AS entry FROM event_plans)
    WHERE entry.property_id IS NOT NULL AND entry.c >= 1)"""

# Planned events whose `kind` maps to a log table.
GENERATED_EVENTS = f"""(
    SELECT * FROM {PLANNED_EVENTS} WHERE kind IN ('impression', 'view', 'favorite', 'inquiry'))"""


def backfill_sql(dates_sql: str) -> str:
    """Build SQL that backfills history for each `event_date` in `dates_sql` from prior events."""
    return f"""
    WITH days AS {dates_sql},
    counts AS (
        SELECT event_date, property_id, {COUNTS}
        FROM {EVENTS} JOIN days ON timestamp >= {midnight("event_date - 28")}
            AND timestamp < {midnight("event_date")}
        GROUP BY event_date, property_id)
    SELECT event_date, {midnight("event_date")} AS feature_timestamp, property_id,
        {ATTRIBUTES}, {RATES}, {SCORE} AS popularity_score
    FROM (SELECT * FROM property_master, days) LEFT JOIN counts USING (event_date, property_id)"""


def _is_present(name: str) -> str:
    return f"coalesce(json_type(doc, '$.{name}'), 'NULL') <> 'NULL'"


def _has_valid_type(name: str, sql_type: str) -> str:
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }[sql_type]
    return f"""(NOT {_is_present(name)} OR (json_type(doc, '$.{name}') IN ({json_types})
        AND TRY_CAST(doc ->> '$.{name}' AS {sql_type}) IS NOT NULL))"""


_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)

# Deduplicated landed records with `is_valid` and `doc` (the payload, if it is a JSON object).
LANDED = f"""(
    SELECT *, coalesce(json_type(doc, '$.property_id') = 'VARCHAR' AND CASE target_table
        WHEN 'search_log' THEN timestamp IS NOT NULL AND {_has_valid_type("rank", "BIGINT")}
            AND {_has_valid_type("search_id", "VARCHAR")} AND {_has_valid_type("query", "VARCHAR")}
        WHEN 'pv_log' THEN timestamp IS NOT NULL AND {_has_valid_type("user_id", "VARCHAR")}
        WHEN 'favorite_log' THEN timestamp IS NOT NULL AND {_has_valid_type("user_id", "VARCHAR")}
            AND json_type(doc, '$.action') = 'VARCHAR'
        WHEN 'property_master' THEN {_has_valid_type("area_m2", "DOUBLE")}
            AND {" AND ".join(_has_valid_type(name, "BIGINT") for name in INTEGER_NAMES)}
            AND {" AND ".join(_has_valid_type(name, "VARCHAR") for name in ("layout", "city", "ward"))}
        END, false) AS is_valid
    FROM (
        SELECT *, doc ->> '$.property_id' AS property_id,
            CASE WHEN regexp_full_match(doc ->> '$.timestamp', '{_ISO_TIMESTAMP_PATTERN}')
                THEN TRY_CAST(doc ->> '$.timestamp' AS TIMESTAMPTZ) END AS timestamp
        FROM (
            SELECT DISTINCT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
                THEN payload END AS doc
            FROM landed_records)))"""

# Valid landed events parsed into typed columns.
LANDED_EVENTS = f"""(
    SELECT record_id, target_table AS log_name, property_id, timestamp,
        CASE WHEN log_name = 'search_log' THEN doc ->> '$.search_id' END AS search_id,
        CASE WHEN log_name = 'search_log' THEN doc ->> '$.query' END AS query,
        CASE WHEN log_name = 'search_log' THEN TRY_CAST(doc ->> '$.rank' AS BIGINT) END AS rank,
        CASE WHEN log_name <> 'search_log' THEN doc ->> '$.user_id' END AS user_id,
        CASE WHEN log_name = 'favorite_log' THEN doc ->> '$.action' END AS action,
        received_at
    FROM {LANDED} WHERE is_valid AND target_table IN {LOG_NAMES})"""

_SUCCESSFUL_RESPONSES = """(
    SELECT *, TRY_CAST(coalesce(nullif(body, ''), '{}') AS JSON) AS doc
    FROM lookup_responses WHERE http_status = 200)"""

# One row per name-value pair in each HTTP 200 response; an `is_bad` pair invalidates the body.
RESPONSE_PAIRS = rf"""(
    SELECT response_id, pair_pos, property_id,
        CASE WHEN json_type(pair, '$.name') = 'VARCHAR' THEN pair ->> '$.name' END AS feature_name,
        json_keys(pair, '$.value')[1] AS tag,
        CASE WHEN regexp_full_match((pair -> '$.value.int64Value')::VARCHAR, '"-?\d+"')
            THEN TRY_CAST(pair ->> '$.value.int64Value' AS BIGINT) END AS long_value,
        CASE WHEN json_type(pair, '$.value.doubleValue') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(pair ->> '$.value.doubleValue' AS DOUBLE) END AS double_value,
        CASE WHEN json_type(pair, '$.value.stringValue') = 'VARCHAR'
            THEN pair ->> '$.value.stringValue' END AS string_value,
        CASE WHEN json_type(pair, '$.value.boolValue') = 'BOOLEAN'
            THEN TRY_CAST(pair ->> '$.value.boolValue' AS BOOLEAN) END AS bool_value,
        feature_name IS NULL
            OR json_type(pair, '$.value') NOT IN ('OBJECT', 'NULL')
            OR len(json_keys(pair, '$.value')) > 1
            OR (tag IS NOT NULL AND long_value IS NULL AND double_value IS NULL
                AND string_value IS NULL AND bool_value IS NULL) AS is_bad
    FROM (
        SELECT response_id, property_id, unnest(pairs) AS pair,
            generate_subscripts(pairs, 1) - 1 AS pair_pos
        FROM (SELECT *, doc -> '$.keyValues.features[*]' AS pairs FROM {_SUCCESSFUL_RESPONSES})))"""

_LAST_PAIR_VALUES = ", ".join(f"""CASE WHEN decoded THEN
        arg_max_null({"long_value" if name in INTEGER_NAMES else "double_value"}, pair_pos)
        FILTER (feature_name = '{name}') END AS {name}""" for name in FEATURE_NAMES)

# One row per HTTP 200 response, with a `decoded` flag and the seven feature columns.
DECODED_RESPONSES = f"""(
    SELECT response_id, r.run_id, r.property_id, r.fetched_at,
        coalesce(bool_and(json_type(doc) = 'OBJECT' AND NOT coalesce(is_bad, false)
            AND coalesce(json_type(doc, '$.keyValues'), 'NULL') IN ('OBJECT', 'NULL')
            AND coalesce(json_type(doc, '$.keyValues.features'), 'NULL') IN ('ARRAY', 'NULL')),
            false) AS decoded,
        {_LAST_PAIR_VALUES}
    FROM {_SUCCESSFUL_RESPONSES} r LEFT JOIN {RESPONSE_PAIRS} USING (response_id)
    GROUP BY response_id, r.run_id, r.property_id, r.fetched_at)"""
