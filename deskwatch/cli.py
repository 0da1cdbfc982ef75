"""The command line: ``python -m deskwatch``, or ``spark-submit deskwatch/__main__.py``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame

from deskwatch import schemas, sql
from deskwatch.jobs.backfill import rebuild_views, write_statements
from deskwatch.plans.catalog import PLANS
from deskwatch.session import build_session
from deskwatch.sources.archive import Archive
from deskwatch.sources.retained import RetainedTopic
from deskwatch.sources.table import GRACE_SECONDS, Table
from deskwatch.sources.topic import FileTopic, KafkaTopic, Topic
from deskwatch.streaming.monitor import (
    RAW_TABLE,
    get_decoded_tables,
    export_view,
    migrate_monitor,
    start_monitor,
)
from deskwatch.streaming.retention import TieredTopic


def duration(text: str) -> timedelta:
    """A length of time such as '90 minutes' or '2 days'."""
    return pd.Timedelta(text).to_pytimedelta()


def _build_topic(args: argparse.Namespace) -> Topic:
    options = dict(args.option)
    if args.files:
        return FileTopic(args.files, options)
    password = (
        args.password_file.read_text().rstrip("\n") if args.password_file else None
    )
    return KafkaTopic(
        *args.kafka, args.username, password, args.security_protocol, options
    )


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _monitor(args: argparse.Namespace) -> None:
    """Keep the raw, decoded and flat tables and all views up to date from the topic."""
    options = {
        "history": args.history,
        "lateness": args.lateness,
        "interval": args.interval,
    }
    start_monitor(build_session(), _build_topic(args), args.output, **options).wait()


def _retain(args: argparse.Namespace) -> None:
    """Keep the topic's recent days in a raw table, and move older ones to a replayable archive."""
    spark = build_session()
    tiers = TieredTopic(spark, args.output, args.keep_days)
    tiers.retain(
        _build_topic(args).read(spark, streaming=True), interval=args.interval
    ).query.awaitTermination()


def _schema(args: argparse.Namespace) -> None:
    """Print the message schema of one of the monitor's decoded tables, as JSON."""
    tables = get_decoded_tables(build_session(), args.output)
    if args.table not in tables:
        raise SystemExit(f"the decoded tables are {', '.join(tables)}")
    print(schemas.to_json(tables[args.table].message))


def _migrate(args: argparse.Namespace) -> None:
    """Widen one of the monitor's decoded tables to a schema with further fields."""
    migrate_monitor(
        build_session(), args.output, schemas.from_json(args.schema.read_text())
    )


def _repair(args: argparse.Namespace) -> None:
    """Merge replayed records into the monitor's raw table, also while it runs."""
    spark = build_session()
    RetainedTopic(spark, f"{args.output}/{RAW_TABLE}").merge_replays(
        FileTopic(args.replays).read(spark)
    )


def _export(args: argparse.Namespace) -> None:
    """Write a stored view to a new folder, in order of time and instance."""
    export_view(build_session(), args.output, args.view, args.to)


def _backfill(args: argparse.Namespace) -> None:
    """Rebuild the flat tables and all views from the decoded history."""
    rebuild_views(build_session(), args.data, args.output)


def _statements(args: argparse.Namespace) -> None:
    """Write the end-of-day account statements."""
    write_statements(Archive(build_session(), args.data), args.output, args.day)


def _compact(args: argparse.Namespace) -> None:
    """Rewrite a stored view as one segment, while its job is stopped."""
    Table(build_session(), args.table).compact()


def _leftovers(args: argparse.Namespace) -> None:
    """List the folders of a stored table that are no longer needed, and may be removed."""
    for folder in Table(build_session(), args.table).leftovers(
        args.grace.total_seconds()
    ):
        print(folder)


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL statement over the output of the monitor or of a backfill."""
    spark = build_session()
    sql.register_output(spark, args.output)
    _write_or_show(spark.sql(args.statement), args)


def _run(args: argparse.Namespace) -> None:
    """Run one plan over a data folder."""
    _write_or_show(PLANS[args.plan](build_session(), args.data), args)


def _plans(args: argparse.Namespace) -> None:
    """List the plans."""
    for name, plan in PLANS.items():
        print(f"{name:32}{plan.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    topic, data, output, delivery = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source = topic.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", metavar="PATH", help="Parquet envelopes")
    source.add_argument("--kafka", nargs=2, metavar=("BROKERS", "TOPIC"))
    topic.add_argument("--username")
    topic.add_argument("--password-file", type=Path)
    topic.add_argument("--security-protocol", default=KafkaTopic.security_protocol)
    topic.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    topic.add_argument(
        "--interval",
        help="keep running at this pace, e.g. '10 seconds'; else catch up and end",
    )
    data.add_argument(
        "--data",
        required=True,
        help="folder with the retained topic and the decoded history",
    )
    output.add_argument("--output", required=True, help="folder of the stored tables")
    delivery.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    delivery.add_argument(
        "--rows", type=int, default=20, help="rows to print without --save"
    )

    parser = argparse.ArgumentParser(
        prog="deskwatch", description="Monitoring and analytics for trading telemetry."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, parents=parents
        )
        added.set_defaults(action=action)
        return added

    monitor = command(_monitor, topic, output)
    monitor.add_argument(
        "--history",
        metavar="DATA",
        help="folder of decoded history that the views start from",
    )
    monitor.add_argument(
        "--lateness",
        type=duration,
        help="divert records that arrive later than this, e.g. '2 days'",
    )
    retain = command(_retain, topic, output)
    retain.add_argument(
        "--keep-days",
        type=int,
        required=True,
        help="days before the newest that stay in the table",
    )
    command(_schema, output).add_argument("table", help="for example decoded_trades")
    command(_migrate, output).add_argument(
        "schema", type=Path, help="the output of 'schema', with fields added"
    )
    command(_repair, output).add_argument(
        "replays", help="Parquet envelopes that were read again"
    )
    export = command(_export, output)
    export.add_argument("view")
    export.add_argument("--to", required=True, metavar="FOLDER")
    command(_backfill, data, output)
    command(_statements, data, output).add_argument(
        "--day", type=int, action="append", help="redo this ds only"
    )
    command(_compact).add_argument("table", help="the table's folder")
    leftovers = command(_leftovers)
    leftovers.add_argument("table", help="the table's folder")
    leftovers.add_argument(
        "--grace",
        type=duration,
        default=timedelta(seconds=GRACE_SECONDS),
        help="the longest read",
    )
    command(_sql, output, delivery).add_argument("statement")
    command(_run, data, delivery).add_argument("plan", choices=PLANS, metavar="plan")
    command(_plans)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    args.action(args)
