"""Feature spec applying the listing ratios and score to shop customers, with one event table."""

from featureloom.plans.listings import LISTINGS
from featureloom.plans.schema import Field, Table
from featureloom.plans.spec import Count, EventLog, FeatureSpec

CUSTOMER = Table("customer", (Field("c_custkey", "bigint", required=True),))

# The source files store `ts` without a time zone. Declaring it as a timestamp reads it as UTC.
EVENTS = Table(
    "events",
    (
        Field("user_id", "bigint"),
        Field("ts", "timestamp", required=True),
        Field("event_type", "string"),
    ),
)

_IS_ACTION = "event_type IN ('signup', 'purchase', 'error')"

CUSTOMERS = FeatureSpec(
    name="customer_features",
    master=CUSTOMER,
    keys=("c_custkey",),
    logs=(
        EventLog(
            EVENTS,
            keys=("user_id",),
            time_column="ts",
            counts=(
                Count("impression_count", among="event_type = 'view'"),
                Count("pv_count", among="event_type = 'click'"),
                Count(
                    "favorite_count", where="event_type = 'signup'", among=_IS_ACTION
                ),
                Count(
                    "inquiry_count", where="event_type = 'purchase'", among=_IS_ACTION
                ),
            ),
        ),
    ),
    ratios=LISTINGS.ratios,
    scores=LISTINGS.scores,
    views={"customer_features": ("ctr", "fav_rate", "inquiry_rate")},
    lookback_days=28,
)
