"""End-to-end example on three sample listings: events, features, online store and CSV export.

python -m examples.quickstart FOLDER
"""

import argparse
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from featureloom.jobs.export import ExportSettings
from featureloom.jobs.flows import rehearse
from featureloom.jobs.store import FeatureStore
from featureloom.plans.listings import EVENT_PLANS, LISTINGS, MASTER
from featureloom.session import SHUFFLE_PARTITIONS, build_session

FLATS = [
    ("studio", 72_000, 4, 18, 21.5, "1K", "Rivertown", "North"),
    ("family", 158_000, 11, 3, 64.0, "3LDK", "Rivertown", "South"),
    ("just-listed", 99_000, 7, 9, 38.0, "1LDK", "Rivertown", "North"),
]
PLANS = [
    (1, "impression", [("studio", 200), ("family", 50)]),
    (2, "view", [("studio", 30), ("family", 10)]),
    (3, "favorite", [("studio", 6), ("family", 4)]),
    (4, "inquiry", [("family", 1)]),
]


def build_sample_store(spark: SparkSession, output_dir: str) -> DataFrame:
    """Build a feature store in `output_dir` from the sample data and return its online records."""
    store = FeatureStore(spark, output_dir, LISTINGS)
    master = spark.createDataFrame(FLATS, MASTER.ddl)
    plans = spark.createDataFrame(PLANS, EVENT_PLANS.ddl)
    rehearse(
        store, plans, master, ExportSettings(destination=output_dir), datetime.now(UTC)
    )
    return store.online().read()


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="a new folder for the store and the export")
    target = parser.parse_args().folder
    build_sample_store(
        build_session("quickstart", {SHUFFLE_PARTITIONS: "2"}), target
    ).show()
