"""Tests for rolling out a new feature to a populated feature store."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from featureloom.errors import SettingsError
from featureloom.jobs.build import restate_day, clear_day
from featureloom.jobs.rollout import roll_out_feature
from featureloom.operators.history import select_features
from featureloom.plans.listings import HISTORY, LISTINGS, PRECOMPUTED, PV_LOG
from featureloom.plans.spec import DistinctCount
from featureloom.sources import files
from tests.support import DAY, NOW, assert_same_rows, make_df, collect_tuples

VIEWERS = DistinctCount("viewers", "pv_log", "user_id", 2, "Viewers in two days")
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def used_store(spark, store):
    start = NOW - timedelta(days=2)
    views = [
        ("early", start - MICROSECOND),
        ("edge", start),
        ("twice", start),
        ("twice", NOW - MICROSECOND),
    ]
    views += [("now", NOW), ("", start), (None, start)]
    store.log("pv_log").reload(make_df(spark, PV_LOG, [("a", *view) for view in views]))
    timestamps = [NOW, NOW, NOW - MICROSECOND, NOW + timedelta(days=2), None]
    store.history.reload(
        make_df(spark, HISTORY, [(DAY, ts, "a", 1) for ts in timestamps])
    )
    return store


def test_interrupted_rollout_is_retryable_and_later_writes_populate_feature(
    spark, used_store, monkeypatch
):
    original_move = files._move

    def interrupt_between_moves(session, source, target):
        if target == used_store.history.path:
            raise KeyboardInterrupt
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "_move", interrupt_between_moves)
        roll_out_feature(used_store, VIEWERS, NOW)
    for _ in range(2):
        roll_out_feature(used_store, VIEWERS, NOW)

    store = used_store.reopened()
    features_df = select_features(store.spec.view(), store.history.read(), ["viewers"])
    assert sorted(collect_tuples(features_df, "viewers")) == [
        (1,),
        (2,),
        (2,),
        (2,),
        (3,),
    ]
    assert features_df.schema["viewers"].metadata["comment"] == VIEWERS.description
    assert collect_tuples(store.online().read(), "rent", "viewers") == [(1, 1)]
    assert (
        "viewers"
        not in used_store.online().read().columns + used_store.history.read().columns
    )

    restate_day(
        store, make_df(spark, PRECOMPUTED, [("a",), ("unseen",)]), date(2024, 1, 28)
    )
    clear_day(store, DAY)
    history_df = store.history.read().select("property_id", "viewers")
    assert_same_rows(history_df, [("a", 3), ("unseen", 0)])


@pytest.mark.parametrize(
    "wrong", [{"name": "ctr"}, {"log": "x"}, {"column": "x"}, {"days": 0}]
)
def test_spec_rejects_invalid_feature(wrong):
    with pytest.raises(SettingsError):
        LISTINGS.with_feature(replace(VIEWERS, **wrong))
