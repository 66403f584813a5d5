"""End-to-end tests for the CLI commands, invoked as a scheduler would run them."""

import uuid
from dataclasses import replace
from datetime import date

import pytest

from fibrescout.cli import main
from fibrescout.streaming.inventory import LineTracker
from tests.support import collect_multiset


def run(command: str) -> int:
    return main(command.split())


@pytest.fixture(scope="module")
def sources(spark, example_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("sources")
    assert run(f"land --tables {example_dir} --sources {root}") == 0
    return root


def test_missing_load_is_logged_and_returns_exit_code_one(sources, tmp_path, caplog):
    assert run(f"daily --date 2024-07-01 --sources {sources} --history {tmp_path}") == 1
    assert "No load of rival_coverage for 2024-07-01" in caplog.text


def test_backfill_from_tables(spark, example_dir, tmp_path, caplog):
    assert (
        run(
            f"backfill 2024-06-01 2024-06-12 --tables {example_dir} --history {tmp_path}"
        )
        == 0
    )
    assert "Days written: 1, kept: 0, skipped: 1" in caplog.text
    assert collect_multiset(spark.read.parquet(str(tmp_path)), "day") == {(12,): 6}


def test_changes_between_two_published_days(spark, sources, tmp_path):
    history_arg = f"--history {tmp_path}/history"
    run(f"daily --date 2024-06-14 --sources {sources} {history_arg} --segment PEQUEÑA")
    run(
        f"daily --date 2024-06-15 --sources {sources} {history_arg} --reserved-products"
    )
    assert (
        run(f"changes 2024-06-14 2024-06-15 {history_arg} --output {tmp_path}/changes")
        == 0
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/changes"), "rut change_type"
    ) == {("076123456K", "added"): 2}


def test_manifest_shows_present_and_missing_loads(sources, capsys):
    assert run(f"manifest --date 2024-07-01 --sources {sources}") == 0
    output = capsys.readouterr().out.replace(" ", "")
    assert "|fibre_inventory|20240610|10|21|" in output
    assert "|rival_coverage|NULL|0|NULL|" in output


def test_streams_process_available_orc_feeds(spark, sources, tmp_path):
    assert (
        run(f"stream lines --feeds {sources} --format orc --root {tmp_path}/lines") == 0
    )
    assert LineTracker(spark, f"{tmp_path}/lines").result().count() == 4
    assert (
        run(
            f"announce --date 2024-06-15 --sources {sources} --feeds {sources} --format orc --root {tmp_path}"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/prospects").count() == 8


def test_query_writes_its_result(spark, example_dir, tmp_path):
    assert (
        run(
            f"query project_status --tables {example_dir} --date 2024-06-22 --output {tmp_path}/out"
        )
        == 0
    )
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/out"), "semanas_liberacion"
    ) == {(3,): 1, (1,): 1, (0,): 1}


def test_list_describes_each_query(capsys):
    assert run("list") == 0
    assert "One true state for each fibre site." in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "daily --history out",
        "daily --tables in --history out --jdbc-url url",
        "query address_keys --tables in --date 2024-06-15",
        "query no_such_query --tables in",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit, match="2"):
        run(command)


@pytest.fixture(scope="module")
def messy_sources(spark, messy_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("messy-sources")
    assert run(f"land --tables {messy_dir} --sources {root}") == 0
    return root


@pytest.mark.parametrize(
    "name", ["free_month_campaign", "line_reconciliation", "subscription_churn"]
)
def test_report_results_match_for_table_and_folder_sources(
    spark, messy_dir, messy_sources, tmp_path, name
):
    assert run(f"query {name} --tables {messy_dir} --output {tmp_path}/tables") == 0
    assert (
        run(f"query {name} --sources {messy_sources} --output {tmp_path}/folders") == 0
    )
    from_tables, from_folders = (
        collect_multiset(spark.read.parquet(f"{tmp_path}/{source_type}"))
        for source_type in ("tables", "folders")
    )
    assert from_tables and from_tables == from_folders
