"""Tests for the CLI, run against the smallest sample tables."""

import json

import pytest

from featureloom.cli import main
from featureloom.commands import COMMANDS
from featureloom.plans.declaration import EXAMPLE_DECLARATION
from featureloom.plans.deliveries import LANDED_RECORDS
from featureloom.plans.listings import HISTORY, LISTINGS, LOOKUP_RESPONSES, ONLINE_STORE
from tests.support import NOW, append_source_file


@pytest.fixture
def run(spark, data_dir, tmp_path, capsys):
    """Return a command runner that supplies defaults for required options and parses the JSON output."""
    defaults = {
        "root": tmp_path / "store",
        "input": data_dir / "sf0.001",
        "destination": tmp_path / "out",
    }

    def run_command(name, /, status=0, **overrides):
        command = COMMANDS[name]
        options = {
            key: value for key, value in defaults.items() if key in command.required
        }
        if "now" in command.optional:
            options["now"] = NOW.isoformat()
        arguments = [
            f"--{key}={value}" for key, value in {**options, **overrides}.items()
        ]
        assert main([name, *arguments]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["bogus"],
        ["sync"],
        ["export", "--root=x", "--destination=y", "--source=cache"],
    ],
)
def test_usage_error_exits_with_2(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_rejected_job_exits_with_1_and_writes_nothing(run, tmp_path):
    run("load-features", status=1, now="2024-01-30T06:00")
    run("load-and-serve", status=1, view="bogus")
    run("rehearse", status=1, destination="")
    run("reload", status=1, input=tmp_path / "nowhere")
    assert not list(tmp_path.iterdir())


def test_failed_sync_writes_only_its_run_record(run, tmp_path):
    run("sync", status=1)
    (result,) = run("syncs")
    assert (result["serving"], [sync_run["status"] for sync_run in result["runs"]]) == (
        None,
        ["failed"],
    )
    assert [path.name for path in (tmp_path / "store").iterdir()] == ["state"]


def test_individual_stages_match_full_pipeline(run):
    stages = ["generate-logs", "build", "sync", "export", "verify-export"]
    stage_results = [result for stage in stages for result in run(stage)]
    assert [result["job"] for result in stage_results] == stages
    assert run("rehearse") == stage_results


def test_loads_backfills_and_serves_feature_store(run):
    run("reload")
    run("reload", tables="property_features_daily")
    assert run("ingest")[0]["written"]["pv_log"] > 0
    listing_count = run("merge-master")[0]["written"]["property_master"]
    backfill_results = run("backfill", first="2024-01-26", last="2024-01-27")
    assert backfill_results[0]["written"] == {
        "property_features_daily": 2 * listing_count
    }
    run("restate", day="2024-01-28")
    run("summarize-viewers", first="2024-01-28", last="2024-01-29")

    _, sync_result, _ = run("load-and-serve")
    for command in ("upsert", "bulk-load"):
        assert run(command)[0]["written"] == sync_result["written"]
    (export_result,) = run("export", source="Online")
    assert export_result["written"] == sync_result["written"]
    record = export_result["first_records"][0]
    unknown, known = run("lookup", keys=f"unknown, {record['property_id']}")[0][
        "records"
    ]
    assert (unknown["in_store"], known) == (False, {**record, "in_store": True})

    run("withdraw", day="2024-01-30")
    assert (
        run("verify")[0]["unverified_keys"]
        == sync_result["written"]["property_features"]
    )
    run("export", status=1)
    gaps = [
        run("fill-gaps", first="2024-01-26", last="2024-01-30")[0]["days"]
        for _ in range(2)
    ]
    assert gaps == [["2024-01-30"], []]

    view = run("describe")[0]["views"]["property_features"]
    assert (len(view["features"]), len(view["superseded"])) == (7, 1)


def test_custom_spec_replaces_default_listing_features(run, data_dir, tmp_path):
    run(
        "refresh",
        spec=EXAMPLE_DECLARATION,
        input=data_dir / "sf0.001",
        view="listing_pricing",
    )
    exports = [path.name for path in (tmp_path / "out" / "exports").iterdir()]
    assert exports == ["listing_pricing_20240130.csv"]


def test_misspelled_column_fails_instead_of_reading_nulls(run, tmp_path):
    invalid_spec = tmp_path / "misspelt.toml"
    invalid_spec.write_text(EXAMPLE_DECLARATION.read_text().replace("area_m2", "area"))
    run("reload", status=1, spec=invalid_spec)


def test_validates_delivered_files_in_place(run, tmp_path):
    (tmp_path / "out" / "desk").mkdir(parents=True)
    # Synthetic export with one deliberately corrupted line.
    content = ",".join(ONLINE_STORE.columns).encode() + b"\r\na,,,,,,,\r\n\xff\r\n"
    (tmp_path / "out" / "desk" / "property_features_20240129.csv").write_bytes(content)
    run("load-features")
    exported_count = run("export")[0]["written"]["property_features"]
    (result,) = run("check-deliveries")
    assert (result["records"], result["reports"]["quarantined_exports"]["rows"]) == (
        exported_count + 1,
        1,
    )


def test_updates_counts_incrementally_from_landed_records(run):
    listing_count = run("reload")[0]["written"]["property_master"]
    run("start-counts", now="2024-01-29T06:00+09:00")
    assert (
        run("advance-counts")[0]["written"]["property_features_daily"] == listing_count
    )


def test_exports_fetched_responses(run):
    (result,) = run("export-replies", prefix="audit")
    assert result["path"].endswith("out/audit/property_features_replies_20240130.csv")


def test_all_streams_process_available_data_and_stop(run, tmp_path):
    landing_dir = tmp_path / "landing"
    append_source_file(landing_dir, LOOKUP_RESPONSES, [(1, 1, "a", NOW, 404)])
    for table in (*LISTINGS.log_tables, HISTORY, LANDED_RECORDS):
        (landing_dir / f"{table.name}.parquet").mkdir()
    run("reload", tables="property_master")
    streams = [name for name in COMMANDS if name.startswith("stream-")]
    row_counts = {
        name: run(name, input=landing_dir)[0]["rows_in_last_batch"] for name in streams
    }
    assert row_counts == {**dict.fromkeys(streams, 0), "stream-health": 1}


def test_runs_query_by_name(run, tmp_path):
    (result,) = run("query", name="feature_day_coverage", output=tmp_path / "coverage")
    assert result["written"] == {"feature_day_coverage": 21}
