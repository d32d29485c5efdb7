"""Default dates and shared setup helpers for the queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from featureloom.jobs.raw import reload_tables
from featureloom.jobs.store import FeatureStore
from featureloom.plans.listings import LISTING_VIEW, LISTINGS, ONLINE_STORE
from featureloom.plans.schema import Table
from featureloom.plans.spec import FeatureSpec
from featureloom.sources.parquet import read_tables
from featureloom.sources.scratch import create_scratch_folder

DEFAULT_DAY = date(2024, 1, 30)
# The morning run: 06:00 Tokyo time on DEFAULT_DAY.
DEFAULT_NOW = datetime(2024, 1, 29, 21, tzinfo=UTC)


def read_logs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the three listing event logs, keyed by table name."""
    return read_tables(spark, folder, LISTINGS.log_tables)


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the listing master table and the three event logs, keyed by table name."""
    return read_tables(spark, folder, LISTINGS.raw_tables)


def create_empty_store(
    spark: SparkSession, spec: FeatureSpec = LISTINGS
) -> FeatureStore:
    """Create an empty feature store in a scratch directory."""
    return FeatureStore(spark, create_scratch_folder(spark, "store"), spec)


def create_seeded_store(
    spark: SparkSession, folder: str, *tables: Table
) -> FeatureStore:
    """Create a temporary listings store seeded with copies of the given source tables."""
    seed_data = read_tables(spark, folder, tables)
    if ONLINE_STORE.name in seed_data:
        seed_data[LISTING_VIEW.name] = seed_data.pop(ONLINE_STORE.name)
    store = create_empty_store(spark)
    reload_tables(store, seed_data)
    return store
