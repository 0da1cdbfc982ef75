"""Tests for the command-line interface."""

from unittest.mock import Mock

from deskwatch import cli
from deskwatch.plans.catalog import PLANS
from deskwatch.sources.table import Table
from deskwatch.sources.topic import KafkaTopic
from tests.awkward import MIDNIGHT
from tests.compare import collect_rows


def test_plans_are_listed_with_descriptions(capsys):
    cli.main(["plans"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(PLANS)
    assert all(line.endswith(".") for line in lines)


def test_kafka_password_is_read_from_file(spark, tmp_path, monkeypatch):
    # The broker address and credentials are dummy values.
    (tmp_path / "login").write_text("not-a-password\n")
    monkeypatch.setattr(cli, "start_monitor", mock_start_monitor := Mock())
    source_args = [
        "--kafka",
        "broker.invalid:9093",
        "telemetry",
        "--option",
        "maxOffsetsPerTrigger",
        "5",
    ]
    cli.main(
        [
            "monitor",
            *source_args,
            "--username",
            "reader",
            "--password-file",
            f"{tmp_path}/login",
            "--output",
            "out",
        ]
    )
    topic = KafkaTopic(
        *source_args[1:3],
        "reader",
        "not-a-password",
        options={"maxOffsetsPerTrigger": "5"},
    )
    mock_start_monitor.assert_called_once_with(
        spark, topic, "out", history=None, lateness=None, interval=None
    )


def test_daily_statements_are_written_and_compacted(
    spark, awkward_data, tmp_path, capsys
):
    days = [MIDNIGHT * 1000, (MIDNIGHT + 86400) * 1000]
    for day in days:
        cli.main(
            [
                "statements",
                "--data",
                awkward_data,
                "--output",
                str(tmp_path),
                "--day",
                str(day),
            ]
        )
    cli.main(["compact", str(tmp_path)])
    table = Table(spark, str(tmp_path))
    assert len(table.folders()) == 1
    assert sorted(collect_rows(table.read().select("ds").distinct())) == [
        (day,) for day in days
    ]
    cli.main(["leftovers", str(tmp_path), "--grace", "0 seconds"])
    assert (
        {*capsys.readouterr().out.split()}
        == {*map(str, tmp_path.glob("data/*"))} - {*table.folders()}
        != set()
    )
