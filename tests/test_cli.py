"""Tests for the command-line interface."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from payloom import cli
from payloom.catalog import get_jobs
from tests.support import assert_rows_equal, feed, write_feeds


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark.newSession())
    return write_feeds(tmp_path, payment_reports=[{}])


def test_passes_options_to_job_and_writes_result(spark, folder):
    cli.main(
        [
            "processing_date",
            folder,
            "--day",
            "2025-01-02",
            "--result",
            f"{folder}/result",
        ]
    )
    assert_rows_equal(spark.read.parquet(f"{folder}/result"), [(1, date(2025, 1, 2))])


def test_day_defaults_to_today_in_cli_and_fixed_date_in_api(spark, folder):
    start_date = datetime.now(UTC).date()
    cli.main(["processing_date", folder, "--result", f"{folder}/result"])
    assert (
        start_date
        <= spark.read.parquet(f"{folder}/result").first()[1]
        <= datetime.now(UTC).date()
    )
    assert_rows_equal(
        get_jobs()["processing_date"](spark, folder), [(1, date(2024, 7, 1))]
    )


def test_reads_feeds_from_catalog_tables(spark, folder, capsys):
    feed(spark, "payment_reports", [{"src_txn_id": "listed"}]).write.saveAsTable(
        "listed_reports"
    )
    cli.main(["txn_id_rule", "--table", "payment_reports=default.listed_reports"])
    assert "listed" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["txn_id_rule", "--table", "no_such_feed=default.listed_reports"])


def test_prints_rows_when_result_path_is_omitted(folder, capsys):
    cli.main(["txn_id_rule", folder])
    assert "p1" in capsys.readouterr().out


def test_parses_naive_timestamps_as_utc():
    argv = ["fraud_action_model", "feeds", "--training-end", "2024-05-01T05:00"]
    args = cli.build_parser().parse_args(argv)
    assert args.training_end == datetime(2024, 5, 1, 5, tzinfo=UTC)


def test_help_and_readme_list_every_job():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in get_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
