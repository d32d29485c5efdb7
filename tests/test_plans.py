"""Check the physical plans of queries whose performance matters at scale."""

import re
from datetime import timedelta

import pytest

from featureloom.operators import point_in_time
from featureloom.operators.features import (
    compute_backfill_features,
    compute_daily_features,
)
from featureloom.plans.listings import LISTINGS, MASTER
from featureloom.queries import audits, building, marketplace, serving, training
from featureloom.queries.common import read_logs
from featureloom.sources.parquet import read_table
from tests.support import DAY, physical_plan


@pytest.fixture
def folder(data_dir, large_tables):
    return str(data_dir / "sf0.01")


def count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_build_scans_each_log_once_and_shuffles_only_counts_and_master(spark, folder):
    master_df = read_table(spark, folder, MASTER)
    plan = physical_plan(
        compute_daily_features(LISTINGS, master_df, read_logs(spark, folder), DAY)
    )
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (4, 2)
    assert plan.count("GreaterThanOrEqual(timestamp,2024-01-0") == 3
    assert "partial_sum" in plan
    assert not re.search(r"ReadSchema:.*(query|user_id|layout)", plan)


def test_mixed_event_table_is_scanned_once_for_all_counts(spark, folder):
    assert (
        count_operators(
            physical_plan(building.customer_event_features(spark, folder)), "Scan"
        )
        == 2
    )


def test_top_n_limit_is_applied_before_shuffle(spark, folder):
    plan = physical_plan(marketplace.top_listings_per_ward(spark, folder))
    assert re.search(r"row_number\(\), 10, Partial", plan)


@pytest.mark.parametrize(
    "query", [training.latest_per_entity, audits.reconcile_offline_online]
)
def test_latest_records_use_aggregation_instead_of_window(spark, folder, query):
    plan = physical_plan(query(spark, folder))
    assert "partial_max" in plan
    assert count_operators(plan, "Window") == 0


def test_responses_are_parsed_once_without_shuffle(spark, folder):
    plan = physical_plan(serving.widen_features(spark, folder))
    assert (plan.count("from_json("), count_operators(plan, "Exchange")) == (1, 0)


def test_backfill_explodes_dates_after_last_shuffle(spark, folder):
    master_df = read_table(spark, folder, MASTER)
    days = [DAY - timedelta(days=1), DAY]
    plan = physical_plan(
        compute_backfill_features(LISTINGS, master_df, read_logs(spark, folder), days)
    )
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (4, 3)
    assert plan.rindex(") Exchange") < plan.index(") Generate")


def test_trailing_counts_use_preaggregated_timeline(spark, folder, monkeypatch):
    timelines = []

    def capture_timeline(df):
        timelines.append(df)
        return df

    monkeypatch.setattr(point_in_time, "staged_if_large", capture_timeline)
    training.rates_at_inquiry_time(spark, folder)
    (timeline_df,) = timelines
    assert "partial_sum" in physical_plan(timeline_df)
    assert timeline_df.count() < 0.6 * sum(
        log_df.count() for log_df in read_logs(spark, folder).values()
    )


def test_search_query_is_normalized_once_after_aggregation(spark, folder):
    plan = physical_plan(marketplace.search_query_features(spark, folder))
    assert plan.count("toRootLowerCase") == 1
    assert plan.index(") HashAggregate") < plan.index("toRootLowerCase")


def test_rents_are_ranked_once(spark, folder):
    plan = physical_plan(marketplace.ward_relative_rent(spark, folder))
    assert (count_operators(plan, "Scan parquet"), count_operators(plan, "Window")) == (
        3,
        0,
    )
    assert count_operators(plan, "Exchange") <= 4
