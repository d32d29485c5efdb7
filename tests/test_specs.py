"""Check that specs are validated at construction time, before any job runs."""

import tomllib
from dataclasses import replace
from datetime import date, datetime

import pytest

from featureloom.days import business_day, day_range
from featureloom.errors import SettingsError
from featureloom.plans.declaration import EXAMPLE_DECLARATION, load_spec, parse_spec
from featureloom.plans.listings import (
    HISTORY,
    LISTING_VIEW,
    LISTINGS,
    PV_LOG,
    SEARCH_LOG,
)
from featureloom.plans.schema import Field, Table
from featureloom.plans.spec import Count, EventLog, Ratio, Score
from tests.support import at


def test_history_schema_is_derived_from_spec():
    assert HISTORY.columns == [
        "event_date",
        "feature_timestamp",
        "property_id",
        *LISTING_VIEW.features,
        "popularity_score",
    ]
    assert HISTORY.required == ["event_date", "property_id"]


def test_every_served_feature_has_description():
    assert all(field.description for field in LISTING_VIEW.feature_fields)


@pytest.mark.parametrize(
    "change",
    [
        {"lookback_days": 0},
        {"zone": "Asia/Atlantis"},
        {"keys": ()},
        {"keys": ("listing_id",)},
        {"attributes": ("floor",)},
        {"ratios": (Ratio("ctr", "clicks", "impression_count"),)},
        {"ratios": (Ratio("RENT", "pv_count", "impression_count"),)},
        {"scores": (Score("popularity_score", {"dwell": 1.0}),)},
        {"scores": (Score("popularity_score", {}),)},
        {"views": {"counts": ("pv_count",)}},
        {"views": {"empty": ()}},
        {"views": {"../elsewhere": ("rent",)}},
        {"logs": (*LISTINGS.logs, LISTINGS.logs[0])},
        {"logs": (EventLog(SEARCH_LOG, ("rank",), (Count("impression_count"),)),)},
    ],
    ids=str,
)
def test_invalid_spec_is_rejected(change):
    with pytest.raises(SettingsError):
        replace(LISTINGS, **change)


def test_event_log_time_column_must_be_required_timestamp():
    with pytest.raises(SettingsError, match="required timestamp"):
        EventLog(PV_LOG, ("property_id",), (), time_column="user_id")


@pytest.mark.parametrize("names", [("a", "A"), ("_hidden",), ("two words",)])
def test_table_rejects_invalid_or_duplicate_column_names(names):
    with pytest.raises(SettingsError):
        Table("things", tuple(Field(name, "string") for name in names))


def test_example_declaration_loads():
    spec = load_spec(EXAMPLE_DECLARATION)
    assert list(spec.views) == ["listing_ranking", "listing_pricing"]
    assert spec.view().name == "listing_ranking"
    assert "impressions" in spec.history.columns
    assert "page_views" not in spec.history.columns


def test_declaration_errors_identify_cause(tmp_path):
    config = tomllib.loads(EXAMPLE_DECLARATION.read_text(encoding="utf-8"))
    with pytest.raises(SettingsError, match="lookback_dayz"):
        parse_spec({**config, "lookback_dayz": 3})
    with pytest.raises(SettingsError, match="master"):
        parse_spec({name: value for name, value in config.items() if name != "master"})
    with pytest.raises(SettingsError, match="cannot read"):
        load_spec(tmp_path / "absent.toml")


def test_business_day_changes_at_local_midnight():
    assert business_day(at("2024-01-29 14:59:59.999999"), "Asia/Tokyo") == date(
        2024, 1, 29
    )
    assert business_day(at("2024-01-29 15:00"), "Asia/Tokyo") == date(2024, 1, 30)


@pytest.mark.parametrize("instant", [None, datetime(2024, 1, 30), date(2024, 1, 30)])
def test_business_day_requires_timezone_aware_datetime(instant):
    with pytest.raises(SettingsError):
        business_day(instant, "Asia/Tokyo")


def test_day_range_is_inclusive_and_rejects_reversed_bounds():
    assert len(day_range(date(2024, 2, 28), date(2024, 3, 1))) == 3
    with pytest.raises(SettingsError):
        day_range(date(2024, 3, 1), date(2024, 2, 28))
