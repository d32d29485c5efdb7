"""Tests for writing CSV exports and reading the files delivered to consumers."""

import csv
import io
import math
from datetime import date, timedelta
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from featureloom.errors import EmptyExportError, MissingTableError, SettingsError
from featureloom.jobs import flows
from featureloom.jobs.export import (
    ExportSettings,
    verify_latest_export,
    export_responses,
    export_view,
)
from featureloom.jobs.intake import read_delivered_exports, read_delivered_files
from featureloom.jobs.store import JobResult
from featureloom.plans.deliveries import EXPORT_FILES
from featureloom.plans.listings import (
    HISTORY,
    LISTING_VIEW,
    LISTINGS,
    LOOKUP_RESPONSES,
    MASTER,
    ONLINE_STORE,
)
from featureloom.sources.csv_exports import read_export, write_export
from featureloom.sources.scratch import create_scratch_folder
from tests.support import (
    DAY,
    NO_COALESCING,
    NOW,
    assert_same_rows,
    with_failing_column,
    make_df,
    settings,
    collect_tuples,
)

HEADER = ",".join(ONLINE_STORE.columns)


def read_part_files(result) -> list[str]:
    return [
        part.read_bytes().decode()
        for part in sorted(Path(result.details["path"]).glob("p*"))
    ]


def read_first_column(result) -> list[str]:
    tables = [
        list(csv.reader(io.StringIO(text, newline="")))
        for text in read_part_files(result)
    ]
    return [record[0] for _, *records in tables for record in records]


def make_history_df(spark, keys, day=DAY):
    return make_df(spark, HISTORY, [(day, None, key) for key in keys])


def test_export_writes_standard_csv_to_dated_path(spark, store):
    rows = [
        (DAY, None, 'b "別", x', 120000, 5, None, 35.0, 0.1, 0.08, 0.02, 0.5),
        (DAY, None, " a"),
    ]
    config = ExportSettings(store.root, prefix="/for/sales/", source="OFFLINE")
    result = export_view(store, config, NOW, make_df(spark, HISTORY, rows))
    assert (
        result.details["path"]
        == f"{store.root}/for/sales/property_features_20240130.csv"
    )
    records = ' a,,,,,,,\r\n"b ""別"", x",120000,5,,35.0,0.1,0.08,0.02\r\n'
    assert read_part_files(result) == [f"{HEADER}\r\n{records}"]


def test_records_are_sorted_across_part_files(spark, store):
    keys = [f"p{n * 37 % 100:02}" for n in range(100)]
    with settings(spark, NO_COALESCING):
        result = export_view(
            store, ExportSettings(store.root), NOW, make_history_df(spark, keys)
        )
    assert len(read_part_files(result)) > 1
    assert read_first_column(result) == sorted(keys)
    assert result.written == {"property_features": 100}
    assert [row["property_id"] for row in result.details["first_records"]] == sorted(
        keys
    )[:3]


KEYS = st.text(alphabet=" ,\"'\\#\t\r\na別\N{HOUSE BUILDING}", max_size=6)


@given(
    st.lists(
        st.tuples(KEYS, st.integers(-(2**63), 2**63 - 1), st.floats()), min_size=60
    )
)
@example([("", None, math.nan), ('""', 2**53 + 1, -math.inf)])
@example([("a\r\nb", 0, 5e-324), ("\r", 1, 0.1)])
def test_export_round_trips_keys_and_numbers(spark, values):
    rows = [
        (key, rent, None, None, area, None, None, None) for key, rent, area in values
    ]
    path = create_scratch_folder(spark, "export")
    write_export(
        make_df(spark, ONLINE_STORE, rows), path, ONLINE_STORE, ["property_id"]
    )
    actual = collect_tuples(read_export(spark, path, ONLINE_STORE))
    assert sorted(map(repr, actual)) == sorted(map(repr, rows))
    result = JobResult("export", {}, details={"path": path})
    assert sorted(read_first_column(result)) == sorted(key for key, *_ in values)


def test_failed_export_preserves_previous_export(spark, store):
    config = ExportSettings(store.root)
    previous_result = export_view(store, config, NOW, make_history_df(spark, ["e\nf"]))
    failing_df = with_failing_column(make_df(spark, ONLINE_STORE, [("new", 1)]), "rent")
    with pytest.raises(Exception, match="made-up failure"):
        write_export(
            failing_df, previous_result.details["path"], ONLINE_STORE, ["property_id"]
        )
    assert read_first_column(previous_result) == ["e\nf"]


def test_empty_export_includes_header(spark, tmp_path):
    write_export(
        ONLINE_STORE.empty(spark), str(tmp_path / "x"), ONLINE_STORE, ["property_id"]
    )
    result = JobResult("export", {}, details={"path": tmp_path / "x"})
    assert "".join(read_part_files(result)) == HEADER + "\r\n"


def test_delivered_files_are_validated_across_splits_and_allow_nan(
    spark, store, tmp_path
):
    rows = [(DAY, None, f"p{n:03}", 1, 1, 1, math.nan, -math.inf) for n in range(100)]
    config = ExportSettings(str(tmp_path / "out"))
    for _ in range(2):
        export_view(store, config, NOW, make_df(spark, HISTORY, rows))
    csv_lines = [HEADER, *["a,,,,,,,"] * 200, "cut off", "z,,,,,,,"]
    Path(config.path(LISTING_VIEW.name, date(2024, 1, 1))).write_text(
        "\n".join(csv_lines)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records_df, report = read_delivered_files(store, config.destination, NOW)
    assert records_df.count() == 301
    assert collect_tuples(report.rows, "line_no", "line") == [(202, "cut off")]


def test_read_export_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        HEADER.replace("rent,walk_min", "walk_min,rent") + "\n"
    )
    with pytest.raises(Exception, match="swapped.csv"):
        read_export(spark, str(tmp_path), ONLINE_STORE).collect()


def test_rerun_overwrites_only_its_date_and_empty_rerun_writes_nothing(spark, store):
    config = ExportSettings(store.root)
    one_day = timedelta(days=1)
    with pytest.raises(MissingTableError):
        verify_latest_export(store, config)
    export_view(store, config, NOW, make_history_df(spark, ["first"]))
    today_result = export_view(store, config, NOW, make_history_df(spark, ["second"]))
    yesterday_result = export_view(
        store, config, NOW - one_day, make_history_df(spark, ["earlier"], DAY - one_day)
    )
    with pytest.raises(EmptyExportError):
        export_view(
            store, config, NOW, make_history_df(spark, ["earlier"], DAY - one_day)
        )
    assert (read_first_column(yesterday_result), read_first_column(today_result)) == (
        ["earlier"],
        ["second"],
    )

    Path(config.path(LISTING_VIEW.name, DAY + one_day)).mkdir()
    assert verify_latest_export(store, config).details == today_result.details


@pytest.mark.parametrize(
    ("keys", "exported", "skipped"),
    [(" c,\tx, ,a,c", ["c", "a", "c"], ["x"]), (" \t", ["a", "b"], ["new"])],
)
def test_online_export_follows_key_list(spark, store, keys, exported, skipped):
    online_df = make_df(spark, ONLINE_STORE, [("a",), ("b",), ("c",)])
    config = ExportSettings(store.root, source="online", keys=keys)
    result = export_view(
        store, config, NOW, make_history_df(spark, ["new", "b", "a", "b"]), online_df
    )
    assert read_first_column(result) == exported
    assert collect_tuples(result.report("skipped_keys").rows, "property_id") == [
        tuple(skipped)
    ]


@pytest.mark.parametrize("keys", [",", "unknown"])
def test_empty_online_export_writes_nothing(spark, store, keys):
    config = ExportSettings(store.root, source="online", keys=keys)
    with pytest.raises(EmptyExportError):
        export_view(store, config, NOW, online=make_df(spark, ONLINE_STORE, [("a",)]))
    assert not Path(store.root).exists()


@pytest.mark.parametrize(
    "options", [{"destination": ""}, {"destination": "x", "source": "cache"}]
)
def test_export_settings_are_validated_on_init(options):
    with pytest.raises(SettingsError):
        ExportSettings(**options)


def test_run_with_error_other_than_not_found_exports_no_rows(spark, store):
    # Synthetic responses: run 1 succeeds, 2 gets a 503, 3 has a truncated body, and 4 gets only a 404.
    responses = [
        (1, 200, "{}"),
        (1, 404, "?"),
        (2, 200, "{}"),
        (2, 503, None),
        (3, 200, "{"),
    ]
    responses += [(3, 200, "{}"), (4, 404, None), (1, 200, None)]
    rows = [
        (n, run_id, f"k{n}", NOW, status, body)
        for n, (run_id, status, body) in enumerate(responses)
    ]
    responses_df = make_df(spark, LOOKUP_RESPONSES, rows[::-1])
    result = export_responses(store, ExportSettings(store.root), responses_df, NOW)
    assert read_first_column(result) == ["0", "7"]
    assert_same_rows(
        result.report("skipped_keys").rows.select("property_id"), [("k1",), ("k6",)]
    )
    runs_df = result.report("runs_without_rows").rows.select("run_id", "outcome")
    assert_same_rows(runs_df, [(2, "failed"), (3, "failed"), (4, "empty")])


def test_flow_stops_on_stage_failure_and_completes_on_rerun(spark, store, monkeypatch):
    raw = {table.name: table.empty(spark) for table in LISTINGS.log_tables}
    raw[MASTER.name] = make_df(spark, MASTER, [("a",)])
    config = ExportSettings(store.root, source="online")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(flows, "sync_view", lambda *_: 1 / 0)
        flows.refresh(store, config, NOW, raw)
    assert not Path(config.folder).exists()

    *_, export_result = flows.refresh(store, config, NOW, raw)
    assert read_first_column(export_result) == ["a"]
    assert store.history.read().count() == 1


def test_quarantines_invalid_objects_and_lines_and_keeps_valid_records(spark, store):
    # Synthetic export, deliberately corrupted for this test.
    reason_by_line = {
        '"cut, off': "not 8 CSV fields",
        f'" {"x," * 20_000}""b""",1,"2",,1e-05,.5,5.,-0': None,
        "": None,
        "a,1,,,,,,,checked": "not 8 CSV fields",
        '"",1,,,,,,': "property_id is empty",
        "a,1.0,,,,,,": "rent is not a bigint",
        f"a,{2**63},,,,,,": "rent is not a bigint",
        "a,,,,NaN,,,": "area_m2 is not a double",
        "a,,,,,,, 1": "inquiry_rate is not a double",
        "last,,,,,,,": None,
    }
    name = "a/b/property_features_20240229.csv"
    invalid_names = [
        name + ".tmp",
        name.replace("2024", "2023"),
        name.removeprefix("a/b/"),
    ]
    objects = [
        (name, NOW, HEADER + "\r\n" + "\n".join(reason_by_line)),
        ("x/" + name, NOW, HEADER + ",z"),
    ]
    objects += [(invalid_name, NOW, HEADER) for invalid_name in invalid_names]
    records_df, report = read_delivered_exports(
        store, make_df(spark, EXPORT_FILES, objects), NOW
    )

    long_key = f' {"x," * 20_000}"b"'
    assert_same_rows(
        records_df.drop("object_name"),
        [
            ("a/b", date(2024, 2, 29), 3, long_key, 1, 2, None, 1e-5, 0.5, 5.0, 0.0),
            ("a/b", date(2024, 2, 29), 11, "last", *[None] * 7),
        ],
    )
    assert_same_rows(
        report.rows.select("object_name", "line", "reason"),
        [(name, line, reason) for line, reason in reason_by_line.items() if reason]
        + [
            (invalid_name, None, "not the name of an export")
            for invalid_name in invalid_names
        ]
        + [("x/" + name, None, "unexpected header")],
    )
