"""Tests for message schema evolution and table migration."""

import struct
from dataclasses import replace

import pyarrow as pa
import pytest

from deskwatch import cli, schemas
from deskwatch.messages import INSTRUMENT, MATRIX_ROW, PAYLOADS, SNAPSHOT, TRADE, Field
from deskwatch.sources.table import StorageConflictError
from deskwatch.sources.topic import FileTopic
from deskwatch.streaming.migration import DecodedTable
from deskwatch.streaming.monitor import read_output, start_monitor
from tests.build import envelopes
from tests.compare import assert_same_rows


def with_added_fields(message, *fields):
    return replace(message, fields=(*message.fields, *fields))


def replace_last_field(message, **changes):
    return replace(
        message, fields=(*message.fields[:-1], replace(message.fields[-1], **changes))
    )


TRADE_V2 = with_added_fields(
    TRADE, Field(21, "weight", "float"), Field(40, "note", "string")
)
TRADE_V3 = with_added_fields(TRADE_V2, Field(300, "fx_rate", "double"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends records to a topic and returns the topic as a streaming DataFrame."""

    def append_records(message, rows, topic="topic"):
        envelopes(spark, message, rows).coalesce(1).write.parquet(
            f"{tmp_path}/{topic}", mode="append"
        )
        return FileTopic(f"{tmp_path}/{topic}").read(spark, streaming=True)

    return append_records


@pytest.mark.parametrize(
    "message", [*PAYLOADS, TRADE_V3], ids=lambda message: message.name
)
def test_schema_round_trips_through_json(message):
    assert schemas.from_json(schemas.to_json(message)) == message


@pytest.mark.parametrize(
    "newer, complaint",
    [
        (replace_last_field(TRADE, number=18), "changes its number"),
        (replace_last_field(TRADE, kind="float"), "changes its type"),
        (replace_last_field(TRADE, repeated=True), "changes its type"),
        (replace_last_field(TRADE, name="quantity"), "is missing"),
        (with_added_fields(TRADE, Field(17, "lots", "int64")), "of its own"),
        (with_added_fields(TRADE, Field(20, "Decoded", "int64")), "of its own"),
        (with_added_fields(TRADE, Field(0, "lots", "int64")), "allows no field"),
        (
            with_added_fields(TRADE, Field(20, "lots", "int64", repeated=True)),
            "must be one of",
        ),
        (SNAPSHOT, "is no version"),
    ],
)
def test_incompatible_schema_is_rejected_before_any_write(
    spark, tmp_path, newer, complaint
):
    (tmp_path / "topic").mkdir()
    retained_df = FileTopic(f"{tmp_path}/topic").read(spark, streaming=True)
    with pytest.raises(schemas.IncompatibleSchemaError, match=complaint):
        DecodedTable(spark, f"{tmp_path}/trades", TRADE).migrate(newer, retained_df)
    assert not (tmp_path / "trades").exists()


def test_migration_is_atomic_and_stream_resumes_afterwards(
    spark, tmp_path, deliver, crash
):
    table = DecodedTable(spark, f"{tmp_path}/trades", TRADE)
    table.keep(
        deliver(TRADE_V3, [{"weight": 0.5, "fx_rate": 7.0}, {"note": "n"}])
    ).final()
    retained_df = deliver(TRADE_V3, [{"src_offset": 2, "weight": 2.0}])
    crash("before", f"{tmp_path}/trades")
    with pytest.raises(OSError, match="simulated crash"):
        table.migrate(TRADE_V2, retained_df)
    assert "weight" not in table.read().columns and table.read().count() == 2

    for new_schema in (TRADE_V2, TRADE_V2, TRADE_V3):
        table.migrate(new_schema, retained_df)
    reopened = DecodedTable(spark, f"{tmp_path}/trades", TRADE)
    reopened.keep(deliver(TRADE_V3, [{"src_offset": 3, "fx_rate": 8.0}])).final()
    expected = [
        (0, 0.5, "", 7.0),
        (1, 0.0, "n", 0.0),
        (2, 2.0, "", 0.0),
        (3, 0.0, "", 8.0),
    ]
    assert_same_rows(
        reopened.read().select("src_offset", "weight", "note", "fx_rate"), expected
    )


def test_migration_that_would_lose_rows_is_not_committed(spark, tmp_path, deliver):
    table = DecodedTable(spark, f"{tmp_path}/trades", TRADE)
    table.keep(deliver(TRADE, [{}, {}])).final()
    with pytest.raises(StorageConflictError, match="not retained"):
        table.migrate(TRADE_V2, deliver(TRADE, [{"src_offset": 1}], topic="recent"))
    assert table.message == TRADE and table.read().count() == 2


def test_migration_adds_field_to_nested_message(spark, tmp_path, deliver):
    new_schema = replace_last_field(
        INSTRUMENT, kind=with_added_fields(MATRIX_ROW, Field(3, "venue", "string"))
    )
    table = DecodedTable(spark, f"{tmp_path}/reports", INSTRUMENT)
    table.migrate(
        new_schema,
        deliver(new_schema, [{"rows": [{"code": "c", "data": [1.0], "venue": "v"}]}]),
    )
    assert_same_rows(
        table.read().selectExpr("rows[0].code", "rows[0].venue"), [("c", "v")]
    )


def test_monitor_exposes_and_appends_to_migrated_table(
    spark, tmp_path, deliver, settings, capsys
):
    settings({"spark.sql.shuffle.partitions": "2"})
    topic = FileTopic(f"{tmp_path}/topic")
    output = f"{tmp_path}/output"
    deliver(TRADE_V2, [{"note": "before"}])
    start_monitor(spark, topic, output, views=[])
    (tmp_path / "trade.json").write_text(schemas.to_json(TRADE_V2))
    cli.main(["migrate", "--output", output, f"{tmp_path}/trade.json"])
    deliver(TRADE_V2, [{"src_offset": 1, "note": "after"}])
    start_monitor(spark, topic, output, views=[])

    output_tables = read_output(spark, output)
    assert_same_rows(
        output_tables["decoded_trades"].select("src_offset", "note"),
        [(0, "before"), (1, "after")],
    )
    assert output_tables["trades"].count() == 2
    cli.main(["schema", "--output", output, "decoded_trades"])
    assert schemas.from_json(capsys.readouterr().out) == TRADE_V2
