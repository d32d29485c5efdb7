"""Shared fixtures: the Spark session, test data directories and feature stores."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase
from hypothesis import settings as hypothesis_settings

from featureloom.jobs.store import FeatureStore
from featureloom.plans.listings import LISTINGS
from tests.hostile_tables import write_corrupted_tables
from tests.support import NO_BROADCASTS, create_local_session, settings

# Each Hypothesis example runs a Spark job, so limit the example count and disable shrinking.
hypothesis_settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(data_dir, tmp_path_factory) -> Path:
    """Return a directory with a skewed, corrupted copy of the smallest sample tables."""
    output_dir = tmp_path_factory.mktemp("hostile")
    write_corrupted_tables(data_dir / "sf0.001", output_dir)
    return output_dir


@pytest.fixture
def store(spark, tmp_path) -> FeatureStore:
    """Return an empty feature store for the listing features."""
    return FeatureStore(spark, str(tmp_path / "store"), LISTINGS)


@pytest.fixture
def large_tables(spark):
    """Make Spark treat every table as too large to broadcast, as it would be on a cluster."""
    with settings(spark, NO_BROADCASTS):
        yield
