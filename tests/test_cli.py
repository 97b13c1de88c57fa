"""Test the CLI in the test session and in separate processes that share a metastore."""

import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

import turnstile
from tests.odd_tables import VALID_LINE
from tests.support import (
    FAST_STARTUP_JVM_OPTIONS,
    simulate_new_process,
    row_multiset,
    run_cases_concurrently,
)
from turnstile.cli import STREAMS, build_parser, execute
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import GOLD_TABLES, raw, refined
from turnstile.maintenance.drift import audit_gold
from turnstile.maintenance.erasure import find_closed_accounts
from turnstile.operators.changes import apply_changes, get_latest_changes
from turnstile.plans.publish import REPORTS
from turnstile.quality.sales import rejection_reason
from turnstile.sources.extracts import read_extract, read_extracts


def run_cli(lake: Lake, *args: str) -> int:
    lake_args = ["--lake-root", lake.root, "--database", lake.database]
    return execute(lake.spark, build_parser().parse_args([*lake_args, *args]))


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    lake = Lake.scratch(spark)
    assert run_cli(lake, "run", "--extracts", odd_dir) == 0
    return lake


@pytest.fixture(scope="module")
def exit_statuses(request, built, odd_dir):
    cutoff = ["--cutoff", "2024-07-01"]
    options = {
        "gold_one_month_report": ["--year", "2024", "--month", "NOV"],
        "monthly_totals_restatement": ["--log", f"{odd_dir}/sale_changes.parquet"],
        "sales_buyer_state_as_of": ["--log", f"{odd_dir}/user_changes.parquet"],
        "listing_sale_prediction": cutoff,
        "ticket_price_prediction": cutoff,
        "show_recommendations": cutoff,
        "daily_orders_forecast": cutoff,
    }

    def run_report(name):
        return run_cli(built, "report", name, *options.get(name, []))

    return run_cases_concurrently(
        request, test_every_report_runs_on_a_built_lake, run_report
    )


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_a_built_lake(built, exit_statuses, name):
    assert exit_statuses[name].result() == 0
    assert not built.read(f"result_{name}").isEmpty()


def test_builds_and_maintains_lake_step_by_step(spark, lake, odd_dir, tmp_path):
    (tmp_path / "upload.txt").write_text(VALID_LINE)
    sales_df = read_extract(spark, odd_dir, "ticket_sales")
    sales_df.write.parquet(str(tmp_path / "inbox"))
    entities = ("users", "listing", "event", "category", "date")
    steps = [
        ["check-declarations", odd_dir],
        ["register", "--extracts", odd_dir],
        [
            "load",
            *[
                f"{layer}_{entity}"
                for layer in ("bronze", "silver")
                for entity in entities
            ],
        ],
        ["load-new-sales"],
        ["refine-valid-sales"],
        ["gold"],
        ["ingest-listings", str(tmp_path / "upload.txt")],
        ["merge-sale-changes", f"{odd_dir}/sale_changes.parquet"],
        ["merge-events", f"{odd_dir}/event_extract.parquet"],
        ["deduplicate-users"],
        ["merge-user-changes", f"{odd_dir}/user_changes.parquet"],
        ["deduplicate-sales"],
        ["address-history", f"{odd_dir}/user_changes.parquet"],
        ["erase-closed-accounts", f"{odd_dir}/user_changes.parquet"],
        ["stream", "bronze_sales", str(tmp_path / "inbox")],
        ["compact", "raw_sales"],
        ["compact", "refined_sales", "--sort-by", "saletime"],
        ["repair-gold"],
        ["release"],
        ["recover"],
        ["sql", "SELECT catgroup FROM agg_sales_by_date", "--save-as", "groups"],
        ["storage"],
        ["tables", "agg_*"],
    ]
    assert [run_cli(lake, *step) for step in steps] == [0] * len(steps)
    assert lake.read(raw("sales")).count() == 2 * sales_df.count()
    sale_changes_df, user_changes_df = read_extracts(
        spark, odd_dir, "sale_changes", "user_changes"
    )
    valid_df = sales_df.where(rejection_reason().isNull())
    merged_df = apply_changes(
        valid_df, get_latest_changes(sale_changes_df, "salesid"), "salesid"
    )
    assert row_multiset(lake.read(refined("sales")).drop("load_run")) == row_multiset(
        merged_df
    )
    assert (
        lake.read(refined("users"))
        .join(find_closed_accounts(user_changes_df), "userid")
        .isEmpty()
    )
    assert all(
        audit_gold(lake, gold_table).where("NOT is_current").isEmpty()
        for gold_table in GOLD_TABLES
    )
    assert (run_cli(lake, "reset"), lake.table_names()) == (0, [])


def test_commands_report_directories_they_are_not_allowed_to_delete(
    lake, odd_dir, monkeypatch, capsys, caplog
):
    assert run_cli(lake, "run", "--extracts", odd_dir) == 0
    original_users_location = lake.describe(raw("users")).location
    simulate_new_process(monkeypatch)
    for args in (
        ["erase-closed-accounts", f"{odd_dir}/user_changes.parquet"],
        ["reset"],
    ):
        assert run_cli(lake, *args) == 1
        assert original_users_location in capsys.readouterr().out.splitlines()
    assert run_cli(lake, "run", "--extracts", odd_dir) == 0
    assert original_users_location in caplog.text


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (["run"], "at least one of --extracts and --source"),
        (["run", "--extracts", "/no/such/folder"], "no folder of extracts"),
        (["report", "show_recommendations"], "missing a required argument: 'cutoff'"),
        (["sql", "SELECT * FROM nothing"], "`nothing` cannot be found"),
        (["storage", "nothing"], "no table like nothing"),
        (["stream", "quick_sales", "only-one"], "one inbox for each of"),
    ],
)
def test_user_errors_are_reported_without_traceback(built, capsys, words, message):
    assert run_cli(built, *words) == 1
    assert message in capsys.readouterr().err


def test_docs_cover_every_command_report_and_stream():
    guide = (Path(turnstile.__file__).parents[1] / "docs" / "jobs.md").read_text()
    commands = re.findall(r"^    ([a-z-]+)", build_parser().format_help(), re.MULTILINE)
    documented = re.findall(r"^\| `([a-z_-]+)", guide, re.MULTILINE)
    assert sorted(documented) == sorted([*commands, *REPORTS, *STREAMS])


def test_new_process_resumes_from_metastore(odd_dir, tmp_path):
    environment = {
        **os.environ,
        "PYTHONPATH": str(Path(turnstile.__file__).parents[1]),
        "SPARK_SUBMIT_OPTS": f"{FAST_STARTUP_JVM_OPTIONS} -Dspark.sql.shuffle.partitions=4",
    }

    def run_in_subprocess(*args: str) -> str:
        command = [sys.executable, "-m", "turnstile", "--lake-root", "my lake", *args]
        result = subprocess.run(
            command,
            cwd=tmp_path,
            env=environment,
            capture_output=True,
            text=True,
            timeout=600,
        )
        assert result.returncode == 0, result.stderr
        return result.stdout

    assert "order_volume" in run_in_subprocess("run", "--extracts", odd_dir)
    run_in_subprocess("merge-sale-changes", f"{odd_dir}/sale_changes.parquet")
    assert "order_volume" in run_in_subprocess("update")
    assert "my lake/silver/sales/" in run_in_subprocess("stale")
