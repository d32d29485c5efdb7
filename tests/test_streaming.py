"""Tests for streaming jobs, covering restarts after each file, late events and replayed batches."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from featureloom.jobs.build import build_day
from featureloom.plans.deliveries import LANDED_RECORDS
from featureloom.plans.listings import (
    FAVORITE_LOG,
    HISTORY,
    LISTINGS,
    LOOKUP_RESPONSES,
    MASTER,
    ONLINE_STORE,
    PV_LOG,
    SEARCH_LOG,
)
from featureloom.plans.schema import Field, Table
from featureloom.session import SHUFFLE_PARTITIONS, session_with, shuffle_partitions
from featureloom.sources.landing import replay, read_landing_stream
from featureloom.sources.parquet import read_tables, table_path
from featureloom.streaming import attribution, counts, serving, sessions
from featureloom.streaming.ingest import start_ingest
from featureloom.streaming.runner import DEFAULT_STREAM_SETTINGS, StreamSettings
from featureloom.streaming.sinks import (
    INITIAL_BATCH_ID,
    DatePartitionedArchive,
    UpsertTable,
)
from tests.support import (
    DAY,
    NOW,
    assert_same_rows,
    at,
    make_df,
    append_source_file,
    make_landed_record,
    collect_tuples,
)

NOON = at("2024-01-20 12:00")
MICROSECOND = timedelta(microseconds=1)


def minutes(offset):
    return NOON + timedelta(minutes=offset)


@pytest.fixture
def watch(spark, tmp_path):
    def read_stream(table):
        Path(table_path(str(tmp_path), table)).mkdir(exist_ok=True)
        return read_landing_stream(spark, table_path(str(tmp_path), table), table)

    return read_stream


def crash_before_last_commit(store):
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    (commits_dir,) = Path(store.root).rglob("commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize(("files", "batches"), [(1, 3), (4, 4), (9, 3)])
def test_replay_delivers_all_rows_across_multiple_batches(
    spark, tmp_path, files, batches
):
    for n in range(files):
        path = append_source_file(tmp_path, PV_LOG, [(f"p{n}", None, NOON)] * 9)
    sizes = []
    stream_df = replay(spark, path, PV_LOG, batches=3)
    checkpoint = str(tmp_path / "checkpoint")
    DEFAULT_STREAM_SETTINGS.start(
        stream_df, lambda df, _: sizes.append(df.count()), checkpoint
    ).awaitTermination()
    assert (len(sizes), sum(sizes)) == (batches, 9 * files)


def test_scheduled_stream_stays_active_with_isolated_shuffle_partitions(
    spark, store, tmp_path
):
    path = append_source_file(tmp_path, LOOKUP_RESPONSES, [])
    responses_df = read_landing_stream(
        session_with(spark, {SHUFFLE_PARTITIONS: "1"}), path, LOOKUP_RESPONSES
    )
    query = serving.start_lookup_health(
        store, responses_df, StreamSettings(every="100 milliseconds")
    )
    try:
        assert shuffle_partitions(spark) > 1
        for key in "ab":
            append_source_file(tmp_path, LOOKUP_RESPONSES, [(0, 0, key, NOON, 404)])
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert (
        collect_tuples(serving.lookup_health_table(store).read(), "responses")
        == [(2,)] * 4
    )
    assert len(list(Path(store.root).rglob("_checkpoint/state/0/[0-9]*"))) == 1


def test_upsert_table_with_fixed_keys_ignores_new_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "FULL_COPY_EVERY", 2)
    schema = Table("pairs", (Field("key", "string"), Field("value", "int")))
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], fixed_keys=True)
    table.upsert(
        make_df(spark, schema, [("a", None), ("idle", None)]), INITIAL_BATCH_ID
    )
    for batch_id in range(3):
        table.upsert(make_df(spark, schema, [("a", batch_id), ("orphan", 1)]), batch_id)
        assert_same_rows(table.read(), [("a", batch_id), ("idle", None)])


@pytest.mark.parametrize("job", ["attribution", "sessions"])
def test_batch_reads_only_affected_date_partitions(
    store, tmp_path, watch, monkeypatch, job
):
    scanned_partitions = set()
    original_read = DatePartitionedArchive.read

    def read_and_record_partitions(archive, days, before):
        df = original_read(archive, days, before)
        scanned_partitions.update(
            Path(file).parents[1].name for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(DatePartitionedArchive, "read", read_and_record_partitions)
    for day_offsets in (range(-3, 4), [0]):
        append_source_file(
            tmp_path,
            PV_LOG,
            [("a", "u", NOON + timedelta(days=n)) for n in day_offsets],
        )
        if job == "sessions":
            query = sessions.start_sessions(store, watch(PV_LOG))
        else:
            query = attribution.start_attribution(
                store, watch(FAVORITE_LOG), watch(PV_LOG)
            )
        query.awaitTermination()
    assert scanned_partitions == {"day=2024-01-20"}
    assert not list(Path(store.root).rglob("_checkpoint/state"))


def test_upsert_table_reads_only_latest_snapshot_and_later_deltas(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "FULL_COPY_EVERY", 3)
    schema = Table("pairs", (Field("key", "string"), Field("value", "int")))
    table = UpsertTable(spark, str(tmp_path), schema, ["key"])
    assert_same_rows(table.read(), [])
    batches = [
        ({"a": 9, "b": 1}, ""),
        ({"a": None, "c": 1}, "b"),
        ({"c": 0}, "c"),
        ({"d": 1}, "c"),
    ]
    for batch_id, (upserts, deletes) in enumerate(batches):
        table.upsert(
            make_df(spark, schema, upserts.items()),
            batch_id,
            make_df(spark, schema, deletes),
        )
    Path(table.path, "batch_4").mkdir()
    assert_same_rows(table.read(), [("a", None), ("d", 1)])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch_2",
        "batch_3",
    }


def test_late_event_updates_counts_for_its_business_day(store, tmp_path, watch):
    def run_stream():
        logs = {table.name: watch(table) for table in LISTINGS.log_tables}
        counts.start_daily_counts(store, logs).awaitTermination()

    local_midnight = at("2024-01-20 15:00")
    append_source_file(
        tmp_path,
        PV_LOG,
        [("a", None, local_midnight - MICROSECOND), ("a", None, at("2030-01-01"))],
    )
    run_stream()
    crash_before_last_commit(store)
    append_source_file(tmp_path, PV_LOG, [("a", None, NOON)])
    append_source_file(tmp_path, FAVORITE_LOG, [("a", None, "share", local_midnight)])
    run_stream()
    assert_same_rows(
        counts.daily_counts_table(store).read(),
        [
            (date(2024, 1, 20), "a", 0, 2, 0, 0),
            (date(2024, 1, 21), "a", 0, 0, 0, 0),
            (date(2030, 1, 1), "a", 0, 1, 0, 0),
        ],
    )


def test_live_features_match_batch_build(spark, store, tmp_path, watch):
    master_df = make_df(spark, MASTER, [("a",), ("a",), ("idle",)])
    columns = ["property_id", *LISTINGS.derived_names]

    def run_stream():
        logs = {table.name: watch(table) for table in LISTINGS.log_tables}
        counts.start_live_features(store, master_df, logs, NOW).awaitTermination()
        return counts.live_features_table(store, DAY).read().select(columns)

    assert_same_rows(
        run_stream(), [("a", None, None, None, 0.0), ("idle", None, None, None, 0.0)]
    )
    append_source_file(tmp_path, PV_LOG, [("a", None, NOON), ("orphan", None, NOON)])
    run_stream()
    crash_before_last_commit(store)
    append_source_file(
        tmp_path,
        SEARCH_LOG,
        [(None, "a", None, 0, ts) for ts in (NOON, NOON, at("2024-01-01"))],
    )
    live_df = run_stream()
    logs = read_tables(spark, str(tmp_path), LISTINGS.log_tables)
    build_day(store, NOW, {MASTER.name: master_df, **logs})
    assert_same_rows(live_df, store.history.read().select(columns).distinct())


def test_ingest_deduplicates_redelivered_records(store, tmp_path, watch):
    event = {"property_id": "a", "timestamp": "2023-11-01T00:00:00Z"}
    records = [
        make_landed_record(1, "pv_log", event),
        make_landed_record(2, "pv_log", None),
    ]
    for batch in (records, [*records, make_landed_record(3, "pv_log", event)]):
        append_source_file(tmp_path, LANDED_RECORDS, batch)
        start_ingest(store, watch(LANDED_RECORDS)).awaitTermination()
        crash_before_last_commit(store)
    assert_same_rows(
        store.landed_log("pv_log").read().select("record_id"), [(1,), (3,)]
    )
    assert collect_tuples(store.quarantine.read(), "record_id") == [(2,)]


def test_streaming_sync_ignores_stale_rows_and_other_days(store, tmp_path, watch):
    def process_rows(*rows):
        append_source_file(tmp_path, HISTORY, rows)
        serving.start_sync(store, watch(HISTORY), NOW).awaitTermination()
        return sorted(collect_tuples(store.online().read(), "property_id", "rent"))

    assert process_rows((DAY, NOW, "a", 1)) == [("a", 1)]
    crash_before_last_commit(store)
    stale_row = (DAY, NOON, "a", 9)
    other_day_row = (date(2024, 1, 31), NOW, "c", 3)
    assert process_rows(stale_row, (DAY, None, "b", 2), other_day_row) == [
        ("a", 1),
        ("b", 2),
    ]
    assert store.sync_log().serving().event_date == str(DAY)
    assert not list(Path(store.root).rglob("_checkpoint/state"))


def test_impressions_are_logged_once_with_features_at_processing_time(
    spark, store, tmp_path, watch
):
    for rent in (1, 2):
        store.online().publish(make_df(spark, ONLINE_STORE, [("a", rent)]))
        append_source_file(
            tmp_path,
            SEARCH_LOG,
            [(None, "a", None, 0, NOON), (None, "b", None, 1, NOON)],
        )
        serving.start_impression_logging(store, watch(SEARCH_LOG)).awaitTermination()
        crash_before_last_commit(store)
    assert_same_rows(
        serving.served_impressions_table(store)
        .read()
        .select("property_id", "in_store", "rent"),
        [("a", True, 1), ("a", True, 2), ("b", False, None), ("b", False, None)],
    )


def test_action_is_attributed_to_late_arriving_views(store, tmp_path, watch):
    def run_stream():
        attribution.start_attribution(
            store, watch(FAVORITE_LOG), watch(PV_LOG)
        ).awaitTermination()

    action = ("a", "u", "inquiry", minutes(10))
    append_source_file(
        tmp_path,
        FAVORITE_LOG,
        [action, ("a", "u", "share", NOON), ("a", "", "inquiry", NOON)],
    )
    append_source_file(
        tmp_path,
        PV_LOG,
        [("a", "u", minutes(10)), ("a", "", NOON), ("a", "other", NOON)],
    )
    run_stream()
    crash_before_last_commit(store)
    timestamps = [
        minutes(-50) - MICROSECOND,
        minutes(-50),
        minutes(10),
        minutes(10) + MICROSECOND,
    ]
    append_source_file(tmp_path, FAVORITE_LOG, [action])
    append_source_file(tmp_path, PV_LOG, [("a", "u", ts) for ts in timestamps])
    run_stream()
    attributed_df = attribution.attributions_table(store).read().select("viewed_at")
    assert_same_rows(attributed_df, [(minutes(-50),), (minutes(10),)])


def test_late_view_merges_sessions_and_removes_superseded_rows(store, tmp_path, watch):
    def process_views(*views):
        append_source_file(tmp_path, PV_LOG, views)
        sessions.start_sessions(store, watch(PV_LOG)).awaitTermination()
        return sorted(collect_tuples(sessions.sessions_table(store).read()))

    separate_session = ("u", minutes(90) + MICROSECOND, minutes(90) + MICROSECOND, 1, 1)
    assert process_views(
        ("a", "u", NOON), ("b", "u", minutes(60)), ("a", "u", separate_session[1])
    ) == [
        ("u", NOON, NOON, 1, 1),
        ("u", minutes(60), minutes(60), 1, 1),
        separate_session,
    ]
    crash_before_last_commit(store)
    expected = [("u", minutes(-1), minutes(60), 4, 2), separate_session]
    assert process_views(("a", "u", minutes(30)), ("a", "u", minutes(-1))) == expected
    assert process_views(("a", None, NOON)) == expected


def test_streaming_sessions_match_batch_sessionization(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "FULL_COPY_EVERY", 3)
    rng = random.Random(3)
    for base_offset in (560, 880, 4_000, 720, 200):
        timestamps = [minutes(base_offset + rng.randint(-150, 150)) for _ in range(60)]
        views = [
            (rng.choice("abcd"), rng.choice("uuuuvvwxyz"), ts) for ts in timestamps
        ]
        path = append_source_file(tmp_path, PV_LOG, views)
    sessions.start_sessions(
        store, read_landing_stream(spark, path, PV_LOG, 1)
    ).awaitTermination()
    expected_df = sessions.sessionize_visits(
        sessions.aggregate_visits(spark.read.parquet(path))
    )
    assert_same_rows(sessions.sessions_table(store).read(), expected_df)


def test_sessions_are_merged_across_midnight(spark, store, tmp_path):
    for timestamps in (
        ["2024-01-10 23:45", "2024-01-21"],
        ["2024-01-11 00:15", "2024-01-20 23:30"],
    ):
        path = append_source_file(
            tmp_path, PV_LOG, [("a", "u", at(ts)) for ts in timestamps]
        )
    sessions.start_sessions(
        store, read_landing_stream(spark, path, PV_LOG, 1)
    ).awaitTermination()
    assert collect_tuples(sessions.sessions_table(store).read(), "pv_count") == [
        (2,),
        (2,),
    ]


@pytest.mark.parametrize(("max_lateness", "responses"), [(None, 2), ("1 hour", 1)])
def test_late_events_are_dropped_only_when_watermark_is_set(
    store, tmp_path, watch, max_lateness, responses
):
    stream_settings = StreamSettings(max_lateness=max_lateness)
    for timestamps in ([NOON, minutes(600)], [NOON]):
        append_source_file(
            tmp_path, LOOKUP_RESPONSES, [(0, 0, "a", ts, 404) for ts in timestamps]
        )
        serving.start_lookup_health(
            store, watch(LOOKUP_RESPONSES), stream_settings
        ).awaitTermination()
    windows = sorted(collect_tuples(serving.lookup_health_table(store).read()))[:4]
    assert windows == [
        (minutes(n), responses, responses, 0, 1.0) for n in (-45, -30, -15, 0)
    ]
