"""Tests for table guarantees under repeated, empty, invalid and interrupted writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from featureloom.errors import MissingTableError, RejectedRowsError, SettingsError
from featureloom.jobs.store import FeatureStore
from featureloom.operators.features import filter_time_range
from featureloom.plans.listings import HISTORY, LISTINGS, ONLINE_STORE, PV_LOG
from featureloom.session import cached, run_concurrently
from featureloom.sources.scratch import (
    create_scratch_folder,
    get_checkpoint_dir,
    materialize,
    materialize_with_cleanup,
)
from tests.support import (
    DAY,
    assert_same_rows,
    at,
    list_data_files,
    with_failing_column,
    make_df,
    physical_plan,
    collect_tuples,
)

YESTERDAY = date(2024, 1, 29)


def make_history_df(spark, *rows):
    return make_df(spark, HISTORY, [(day, None, key, 1) for day, key in rows])


def read_history_keys(history):
    return sorted(collect_tuples(history.read(), "event_date", "property_id"))


@pytest.fixture
def history(spark, store):
    store.history.reload(make_history_df(spark, (YESTERDAY, "a"), (DAY, "old")))
    return store.history


def test_replace_days_is_idempotent_and_preserves_other_partitions(spark, history):
    yesterday_files = list_data_files(f"{history.path}/event_date={YESTERDAY}")
    for _ in range(2):
        assert (
            history.replace_days(make_history_df(spark, (DAY, "b"), (DAY, "b")), [DAY])
            == 2
        )
    assert read_history_keys(history) == [(YESTERDAY, "a"), (DAY, "b"), (DAY, "b")]
    assert yesterday_files and yesterday_files < list_data_files(history.path)


def test_replace_days_with_empty_input_clears_partition(spark, history):
    history.replace_days(make_history_df(spark), [DAY])
    assert read_history_keys(history) == [(YESTERDAY, "a")]
    assert history.read_day(DAY).dtypes == HISTORY.empty(spark).dtypes


@pytest.mark.parametrize("row", [(YESTERDAY, "b"), (None, "b"), (DAY, None)])
def test_replace_days_rejects_wrong_partition_or_null_required_value(
    spark, history, row
):
    with pytest.raises(RejectedRowsError):
        history.replace_days(make_history_df(spark, (DAY, "fine"), row), [DAY])
    assert read_history_keys(history) == [(YESTERDAY, "a"), (DAY, "old")]


def test_replace_days_failure_preserves_existing_partition(spark, history):
    with pytest.raises(Exception, match="made-up failure"):
        history.replace_days(
            with_failing_column(make_history_df(spark, (DAY, "b")), "rent"), [DAY]
        )
    assert read_history_keys(history) == [(YESTERDAY, "a"), (DAY, "old")]


def test_replace_days_enforces_declared_schema(spark, history):
    mismatched_df = make_history_df(spark, (DAY, "b")).selectExpr(
        "'x' AS extra", "* EXCEPT (ctr)", "1 AS ctr"
    )
    history.replace_days(mismatched_df, [DAY])
    assert (
        spark.read.parquet(history.path).select(HISTORY.columns).dtypes
        == history.read().dtypes
    )
    assert collect_tuples(history.read_day(DAY), "ctr") == [(1.0,)]
    with pytest.raises(SettingsError, match="ctr"):
        history.replace_days(mismatched_df.drop("ctr"), [DAY])


def test_reading_missing_table_raises(store):
    for table in (store.history, store.online(), store.log("pv_log")):
        with pytest.raises(MissingTableError):
            table.read()


def test_log_reload_overwrites_table_partitioned_by_utc_day_and_sorted_by_key(
    spark, store
):
    log = store.log("pv_log")
    log.reload(make_df(spark, PV_LOG, [("gone", None, at("2023-01-01"))]))
    views = [(key, None, at("2024-01-29 23:59:59.999999")) for key in "cab"]
    log.reload(make_df(spark, PV_LOG, views + [("z", None, at("2024-01-30"))]))
    assert log.days() == ["2024-01-29", "2024-01-30"]
    (file,) = list_data_files(f"{log.path}/log_date={YESTERDAY}")
    assert pq.read_table(file)["property_id"].to_pylist() == ["a", "b", "c"]

    assert len(log.read(first=DAY).inputFiles()) == 1
    plan = physical_plan(filter_time_range(log.read(), DAY))
    assert "2024-01-30" in plan.partition("PartitionFilters")[2].splitlines()[0]
    assert "GreaterThanOrEqual(timestamp" in plan


def test_reload_with_null_required_value_preserves_existing_log(spark, store):
    log = store.log("pv_log")
    log.reload(make_df(spark, PV_LOG, [("kept", None, at("2024-01-29"))]))
    with pytest.raises(RejectedRowsError, match="'timestamp': 1"):
        log.reload(make_df(spark, PV_LOG, [("timeless", None, None)]))
    assert collect_tuples(log.read(), "property_id") == [("kept",)]


def test_reload_write_failure_preserves_existing_log(spark, store):
    log = store.log("pv_log")
    log.reload(make_df(spark, PV_LOG, [("kept", None, at("2024-01-29"))]))
    with pytest.raises(Exception, match="made-up failure"):
        log.reload(
            with_failing_column(
                make_df(spark, PV_LOG, [("new", "u", at("2024-01-29"))]), "user_id"
            )
        )
    assert collect_tuples(log.read(), "property_id") == [("kept",)]


def test_reads_are_snapshot_isolated_and_ignore_uncommitted_snapshots(spark, store):
    online = store.online()
    online.publish(make_df(spark, ONLINE_STORE, [("first", 1)]))
    first_snapshot_df = online.read()
    with pytest.raises(Exception, match="made-up failure"):
        online.publish(
            with_failing_column(make_df(spark, ONLINE_STORE, [("failed", 1)]), "rent")
        )
    uncommitted_dir = Path(online.path, "v0000000007")
    make_df(spark, ONLINE_STORE, [("cut off", 1)]).write.parquet(str(uncommitted_dir))
    (uncommitted_dir / "_SUCCESS").unlink()
    assert collect_tuples(online.read(), "property_id") == [("first",)]

    online.publish(make_df(spark, ONLINE_STORE, [("second", 1)]))
    assert collect_tuples(online.read(), "property_id") == [("second",)]
    assert collect_tuples(first_snapshot_df, "property_id") == [("first",)]
    assert online.publish(ONLINE_STORE.empty(spark)) == 0
    assert_same_rows(online.read(), [])


@pytest.mark.parametrize("root", [None, "", " "])
def test_store_requires_root_path(spark, root):
    with pytest.raises(SettingsError):
        FeatureStore(spark, root, LISTINGS)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "work")
    second = create_scratch_folder(spark, "work")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_with_cleanup_deletes_only_its_own_intermediate_tables(spark):
    source_df = materialize(spark.range(5))
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    before = set(checkpoint_dir.iterdir())

    def materialize_doubled_ids():
        return materialize(source_df.selectExpr("2 * id AS id"))

    result_df = materialize_with_cleanup(
        lambda: materialize_with_cleanup(materialize_doubled_ids).filter("id > 4")
    )
    after = set(checkpoint_dir.iterdir())
    assert before < after and len(after - before) == 1
    assert (sorted(collect_tuples(result_df)), source_df.count()) == ([(6,), (8,)], 5)


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_cached_preserves_session_config_and_unpersists_on_exit(spark):
    original_conf = spark.conf.getAll
    with cached(spark.range(1)) as df:
        assert (df.count(), df.is_cached) == (1, True)
        assert spark.conf.getAll == original_conf
    assert not df.is_cached


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
