"""Maintain daily viewer sketches per ward, which can be merged to estimate reach over any window."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from featureloom.days import day_range
from featureloom.jobs.store import FeatureStore, JobResult
from featureloom.listings.areas import (
    WARD_COLUMNS,
    build_daily_viewer_sketches,
    estimate_trailing_reach,
)
from featureloom.operators.features import filter_time_range
from featureloom.plans.listings import LISTINGS, MASTER
from featureloom.plans.schema import Field, Table
from featureloom.plans.spec import LOG_DATE
from featureloom.sources.day_tables import DatePartitionedTable

_SKETCHES = Table(
    "ward_viewers",
    (Field(LOG_DATE, "date"), *MASTER.pick(WARD_COLUMNS), Field("sketch", "binary")),
)


def summarize_viewers(
    store: FeatureStore,
    views: DataFrame,
    master: DataFrame,
    start_date: date,
    end_date: date,
) -> JobResult:
    """Overwrite the stored sketches for the UTC dates `start_date` through `end_date`."""
    days = day_range(start_date, end_date)
    sketches = build_daily_viewer_sketches(
        filter_time_range(views, start_date, end_date + timedelta(days=1)), master
    )
    written = {_SKETCHES.name: _get_sketch_table(store).replace_days(sketches, days)}
    return JobResult("summarize-viewers", written)


def read_reach(store: FeatureStore, start_date: date, end_date: date) -> DataFrame:
    """Estimate trailing reach per ward and day in the inclusive range, using only stored sketches."""
    return estimate_trailing_reach(
        _get_sketch_table(store).read(LISTINGS.window_start(start_date), end_date),
        start_date,
        end_date,
    )


def _get_sketch_table(store: FeatureStore) -> DatePartitionedTable:
    return DatePartitionedTable(
        store.spark, store.state_path(_SKETCHES.name), _SKETCHES, LOG_DATE, WARD_COLUMNS
    )
