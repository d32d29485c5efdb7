"""Table schemas and features for a rental-listing site, the default spec for all commands."""

from featureloom.plans.schema import Field, Table
from featureloom.plans.spec import Count, EventLog, FeatureSpec, Ratio, Score

_ID = Field("property_id", "string", required=True)
_TIME = Field("timestamp", "timestamp", required=True)
_USER = Field("user_id", "string")
_KEYS = (_ID.name,)

MASTER = Table(
    "property_master",
    (
        _ID,
        Field("rent", "bigint", description="Rent in yen a month"),
        Field("walk_min", "bigint", description="Minutes on foot to a station"),
        Field(
            "age_years", "bigint", description="Years since the building was finished"
        ),
        Field("area_m2", "double", description="Size of the flat in square metres"),
        Field("layout", "string"),
        Field("city", "string"),
        Field("ward", "string"),
    ),
)
SEARCH_LOG = Table(
    "search_log",
    (
        Field("search_id", "string"),
        _ID,
        Field("query", "string"),
        Field("rank", "bigint"),
        _TIME,
    ),
)
PV_LOG = Table("pv_log", (_ID, _USER, _TIME))
FAVORITE_LOG = Table(
    "favorite_log", (_ID, _USER, Field("action", "string", required=True), _TIME)
)

# Recognised values of favorite_log.action. They are matched exactly.
FAVORITE = "favorite"
INQUIRY = "inquiry"
ACTIONS = (FAVORITE, INQUIRY)

LISTINGS = FeatureSpec(
    name="property_features",
    master=MASTER,
    keys=_KEYS,
    attributes=("rent", "walk_min", "age_years", "area_m2"),
    logs=(
        EventLog(SEARCH_LOG, _KEYS, (Count("impression_count"),)),
        EventLog(PV_LOG, _KEYS, (Count("pv_count"),)),
        EventLog(
            FAVORITE_LOG,
            _KEYS,
            (
                Count("favorite_count", where=f"action = '{FAVORITE}'"),
                Count("inquiry_count", where=f"action = '{INQUIRY}'"),
            ),
        ),
    ),
    ratios=(
        Ratio("ctr", "pv_count", "impression_count", "Page views per impression"),
        Ratio(
            "fav_rate", "favorite_count", "impression_count", "Favorites per impression"
        ),
        Ratio(
            "inquiry_rate",
            "inquiry_count",
            "impression_count",
            "Inquiries per impression",
        ),
    ),
    # Fallback ranking score. It is stored in the feature history, but no view serves it.
    scores=(
        Score("popularity_score", {"ctr": 0.4, "fav_rate": 0.2, "inquiry_rate": 0.2}),
    ),
    views={
        "property_features": (
            "rent",
            "walk_min",
            "age_years",
            "area_m2",
            "ctr",
            "fav_rate",
            "inquiry_rate",
        )
    },
    lookback_days=28,
    zone="Asia/Tokyo",
)

HISTORY = LISTINGS.history
LISTING_VIEW = LISTINGS.view()
ONLINE_STORE = Table("online_store", LISTING_VIEW.table.fields)
PRECOMPUTED = LISTINGS.delivery

# Event generation plans: each per-listing count `c` is expanded into log rows.
EVENT_PLANS = Table(
    "event_plans",
    (
        Field("plan_id", "bigint", required=True),
        Field("kind", "string"),
        Field("counts", "array<struct<property_id: string, c: bigint>>"),
    ),
)

# Online store lookup requests, each with a comma-separated list of entity keys.
LOOKUP_REQUESTS = Table(
    "lookup_requests",
    (
        Field("request_id", "bigint", required=True),
        Field("requested_at", "timestamp", required=True),
        Field("entity_keys", "string"),
    ),
)

# Raw responses from the key-value service, one per key requested by an export run.
LOOKUP_RESPONSES = Table(
    "lookup_responses",
    (
        Field("response_id", "bigint", required=True),
        Field("run_id", "bigint", required=True),
        _ID,
        Field("fetched_at", "timestamp", required=True),
        Field("http_status", "int", required=True),
        Field("body", "string"),
    ),
)
