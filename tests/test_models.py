"""Check that the models beat simple baselines on held-out data and handle edge-case rows."""

import math
import random
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featureloom.errors import SettingsError
from featureloom.models.attributes import with_estimated_rent, with_predicted_ctr
from featureloom.models.inquiries import predict_inquiry_propensity
from featureloom.models.recommendations import recommend
from featureloom.models.segments import segment_records
from featureloom.plans.listings import (
    FAVORITE_LOG,
    HISTORY,
    LISTING_VIEW,
    MASTER,
    ONLINE_STORE,
    PV_LOG,
)
from featureloom.queries import models
from featureloom.sources.parquet import read_table
from tests.support import assert_same_rows, at, make_df, connect_duckdb, collect_tuples

COUNTS_SCHEMA = "property_id string, impression_count long, pv_count long"
EDGE_CASE_LISTINGS = [
    ("plain", 80_000, 5, 10, 25.0, "1K", "city", "ward"),
    ("twin", 80_000, 5, 10, 25.0, "1K", "city", "ward"),
    ("blank",),
    ("absurd", 2**63 - 1, -1, 999, math.inf, "", "?", None),
    ("broken", -5, 2**62, 0, math.nan, "１ｋ ", None, "ward"),
    ("vast", 1, 0, 0, 1.7e308, None, "city", "ward"),
]


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.1")


def test_inquiry_propensity_out_of_time_auc_and_calibration(spark, folder):
    scored = models.inquiry_propensity_model(spark, folder).toArrow().to_pandas()
    positives = scored.label.sum()
    negatives = (1 - scored.label).sum()
    rank_sum = scored.probability.rank()[scored.label == 1].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) > 0.65
    assert 1 / 1.5 < scored.probability.mean() / scored.label.mean() < 1.5


def test_inquiry_labels_cover_exactly_next_seven_days(spark, caplog):
    training_date = date(2024, 1, 14)
    scoring_date = date(2024, 1, 22)
    rows = [
        (day, None, *row[:5])
        for row in EDGE_CASE_LISTINGS
        for day in (training_date, scoring_date, scoring_date)
    ]
    times = ["2024-01-22 23:59:59", "2024-01-23", "2024-01-29 23:59:59", "2024-01-30"]
    inquiries = [
        (row[0], None, "inquiry", at(time))
        for row, time in zip(EDGE_CASE_LISTINGS, times)
    ]
    history_df = make_df(spark, HISTORY, rows)
    actions_df = make_df(spark, FAVORITE_LOG, inquiries)
    scored = collect_tuples(
        predict_inquiry_propensity(history_df, actions_df, training_date, scoring_date)
    )
    assert sorted(key for key, label, _ in scored if label) == ["blank", "twin"]
    assert [0 <= probability <= 1 for *_, probability in scored] == [True] * len(
        EDGE_CASE_LISTINGS
    )
    with pytest.raises(SettingsError):
        predict_inquiry_propensity(
            history_df, actions_df, date(2024, 1, 15), scoring_date
        )

    fallback_df = predict_inquiry_propensity(
        history_df, actions_df, date(2024, 1, 1), scoring_date
    )
    assert set(collect_tuples(fallback_df, "probability")) == {(0.5,)}
    assert "no examples" in caplog.text


def test_cold_start_ctr_correlates_with_observed_ctr(spark, folder):
    scored = models.cold_start_ctr_model(spark, folder).toArrow().to_pandas()
    eligible = scored[scored.later_impressions >= 30]
    observed_ctr = eligible.later_views / eligible.later_impressions
    assert len(eligible) >= 500
    assert eligible.predicted_ctr.rank().corr(observed_ctr.rank()) > 0.4


def test_rent_model_beats_median_baseline_on_holdout(spark, folder):
    master_df = read_table(spark, folder, MASTER).withColumn("true_rent", F.col("rent"))
    masked_rent = F.when(F.pmod(F.hash("property_id"), F.lit(4)) > 0, F.col("rent"))
    estimated_df = with_estimated_rent(master_df.withColumn("rent", masked_rent))
    holdout = estimated_df.where("rent IS NULL AND true_rent > 0").toArrow().to_pandas()

    def median_relative_error(prediction):
        return ((prediction - holdout.true_rent).abs() / holdout.true_rent).median()

    assert (
        median_relative_error(holdout.estimated_rent)
        < median_relative_error(holdout.true_rent.median()) / 3
    )


def test_models_recover_synthetic_effects_on_holdout_despite_outliers(
    spark, large_tables
):
    rng = random.Random(2)
    listings = []
    counts = []
    expected = {}
    for n in range(400):
        walk_min = rng.randint(1, 20)
        area = rng.uniform(20, 80)
        ward = rng.choice("ab")
        rent = area * (3_000 if ward == "a" else 1_500)
        ctr = 0.3 * 0.93**walk_min
        if n % 4:
            counts.append((str(n), 1_000, int(1_000 * ctr)))
        else:
            expected[str(n)] = (rent, ctr)
        listings.append(
            (
                str(n),
                int(rent) if n % 4 else None,
                walk_min,
                10,
                area,
                "1K",
                "city",
                ward,
            )
        )
    master_df = make_df(spark, MASTER, listings + EDGE_CASE_LISTINGS * 100)
    estimated_df = with_predicted_ctr(
        with_estimated_rent(master_df), make_df(spark, COUNTS_SCHEMA, counts)
    )
    rows = collect_tuples(
        estimated_df, "property_id", "estimated_rent", "predicted_ctr"
    )
    errors = [
        np.divide(predicted, expected[key]) - 1
        for key, *predicted in rows
        if key in expected
    ]
    assert (np.median(np.abs(errors), axis=0) < 0.1).all()


@pytest.mark.parametrize("views", [0, 3])
def test_estimates_are_finite_for_edge_cases_and_equal_for_identical_attributes(
    spark, views
):
    master_df = make_df(spark, MASTER, EDGE_CASE_LISTINGS)
    counts = [
        ("plain", 10, views),
        ("absurd", 10**9, None),
        ("blank", None, 4),
        ("vast", 1, views),
    ]
    counts_df = make_df(spark, COUNTS_SCHEMA, counts)
    estimated_df = with_predicted_ctr(with_estimated_rent(master_df), counts_df)
    rows = collect_tuples(
        estimated_df, "property_id", "estimated_rent", "predicted_ctr"
    )
    estimates = {key: values for key, *values in rows}
    assert len(estimates) == len(EDGE_CASE_LISTINGS)
    assert all(
        0 < rent < math.inf and 0 <= ctr < math.inf for rent, ctr in estimates.values()
    )
    assert estimates["plain"] == estimates["twin"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact(spark, data_dir, scale):
    segments = (
        models.listing_segments(spark, str(data_dir / scale)).toArrow().to_pandas()
    )
    records = (
        pq.read_table(data_dir / scale / "online_store.parquet")
        .to_pandas()
        .merge(segments)
    )
    features = records[LISTING_VIEW.features]
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = points.groupby(records.segment).mean()
    distances = centroids.apply(
        lambda centroid: ((points - centroid) ** 2).sum(axis=1), axis=1
    ).T
    assert list(centroids.index) == list(range(8))
    assert (distances.idxmin(axis=1) == records.segment).mean() > 0.97
    within_cluster_distances = distances.to_numpy()[
        np.arange(len(records)), records.segment
    ]
    assert within_cluster_distances.sum() < 0.55 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("listings", [[], EDGE_CASE_LISTINGS[:1], EDGE_CASE_LISTINGS])
def test_assigns_all_records_when_fewer_records_than_segments(spark, listings):
    records_df = make_df(spark, ONLINE_STORE, [row[:5] for row in listings])
    segments = dict(collect_tuples(segment_records(LISTING_VIEW, records_df, 8)))
    assert list(segments) == [row[0] for row in listings]
    assert all(0 <= segment < 8 for segment in segments.values())


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    conn = connect_duckdb(folder)
    conn.register("suggested", models.listing_recommendations(spark, folder).toArrow())
    conn.execute("""
        CREATE TABLE seen AS SELECT DISTINCT user_id, property_id
        FROM pv_log SEMI JOIN property_master USING (property_id)
        WHERE user_id <> '' AND timestamp < '2024-01-23';
        CREATE TABLE popular AS SELECT * FROM (SELECT DISTINCT user_id FROM seen)
        CROSS JOIN (SELECT property_id, count(*) AS viewers FROM seen GROUP BY ALL)
        ANTI JOIN seen USING (user_id, property_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY viewers DESC, property_id) <= 10;
        CREATE TABLE later AS SELECT * FROM pv_log WHERE timestamp >= '2024-01-23'""")

    def count_common_pairs(left, right):
        query = " INTERSECT ".join(
            f"SELECT user_id, property_id FROM {table}" for table in (left, right)
        )
        return len(conn.sql(query).fetchall())

    assert count_common_pairs("suggested", "suggested") == count_common_pairs(
        "popular", "popular"
    )
    assert count_common_pairs("suggested", "seen") == 0
    assert count_common_pairs("suggested", "later") > 1.3 * count_common_pairs(
        "popular", "later"
    )


def test_recommend_ranks_user_ward_first_and_returns_all_candidates_below_limit(
    spark, large_tables
):
    wards = {
        "hit": "east",
        "e": "east",
        "w1": "west",
        "w2": "west",
        "nowhere": None,
        "new": "west",
    }
    master_rows = [
        {"property_id": key, "city": "c", "ward": ward} for key, ward in wards.items()
    ]
    viewed_by_user = {
        "crawler": ["hit", "e", "w1", "w2", "nowhere"],
        "westerner": ["w1", "w1", "retired"],
        "easterner": ["hit"],
        "": ["e"],
    }
    views = [
        (key, user, at("2024-01-01"))
        for user, keys in viewed_by_user.items()
        for key in keys
    ]
    expected = {
        "westerner": ["w2", "hit", "e", "nowhere"],
        "easterner": ["e", "w1", "nowhere", "w2"],
    }
    assert_same_rows(
        recommend(
            make_df(spark, PV_LOG, views),
            make_df(spark, MASTER, master_rows * 2),
            places=10,
        ),
        [
            (user, rank, key)
            for user, keys in expected.items()
            for rank, key in enumerate(keys, 1)
        ],
    )


def test_models_learn_per_ward_effects_at_high_cardinality(spark, large_tables):
    rng = random.Random(5)
    ward_effects = np.exp([rng.gauss(0, 0.5) for _ in range(6_000)]).tolist() * 4
    listings = [
        (
            str(n),
            round(80_000 * effect),
            5,
            n % 30,
            25.0,
            "1K",
            f"city{n % 3}",
            f"ward{n % 6_000}",
        )
        for n, effect in enumerate(ward_effects)
    ]
    master_df = make_df(spark, MASTER, listings)
    rents = with_estimated_rent(master_df).toArrow().to_pandas()
    predictions = (rents.estimated_rent, rents.rent.median())
    model_error, baseline_error = (
        (abs(pred - rents.rent) / rents.rent).median() for pred in predictions
    )
    assert model_error < 0.3 * baseline_error

    counts = [
        (str(n), 200, round(20 * effect))
        for n, effect in enumerate(ward_effects[:18_000])
    ]
    predicted_df = with_predicted_ctr(master_df, make_df(spark, COUNTS_SCHEMA, counts))
    holdout = predicted_df.where("int(property_id) >= 18000").toArrow().to_pandas()
    assert holdout.predicted_ctr.rank().corr(holdout.rent.rank()) > 0.95
