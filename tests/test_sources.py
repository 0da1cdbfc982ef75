"""Test topic sources, schema validation, sorted exports and working directories."""

import re
from pathlib import Path

from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deskwatch.jobs.topic_files import publish_history
from deskwatch.messages import TRADE
from deskwatch.operators.routing import decode_stream
from deskwatch.plans.records import flatten_snapshots, flatten_trades, order_records
from deskwatch.sources.archive import Archive
from deskwatch.sources.parquet import SchemaError
from deskwatch.sources.sorted_export import read_with_row_numbers, write_sorted
from deskwatch.sources.topic import ENVELOPE_SCHEMA, FileTopic, KafkaTopic, from_kafka
from deskwatch.streaming.tables import write_raw_stream
from deskwatch.workspace import work_folder
from tests.build import create_df
from tests.compare import assert_same_rows, collect_rows


def test_kafka_reader_options_use_caller_config():
    # The broker address and credentials are dummy values.
    topic = KafkaTopic(
        "broker.invalid:9093",
        "telemetry",
        "reader",
        'pa"ss',
        options={"maxOffsetsPerTrigger": "5"},
    )
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9093",
        "subscribe": "telemetry",
        "startingOffsets": "earliest",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            'org.apache.kafka.common.security.plain.PlainLoginModule required username="reader" password="pa\\"ss";'
        ),
        "maxOffsetsPerTrigger": "5",
        "maxRecordsPerPartition": "500000",
    }
    assert 'pa"ss' not in repr(topic)
    assert (
        "kafka.sasl.mechanism"
        not in KafkaTopic("broker.invalid:9092", "telemetry").reader_options()
    )
    with pytest.raises(ValueError, match="password"):
        KafkaTopic("broker.invalid:9092", "telemetry", "reader")


def test_kafka_stream_is_rate_limited_by_default(spark, monkeypatch):
    # The broker address is a dummy value, and the reader is mocked so no connection is made.
    monkeypatch.setattr(type(spark), "readStream", mock_reader := Mock())
    mock_options = mock_reader.format.return_value.options
    mock_options.return_value.load.return_value = create_df(spark, ENVELOPE_SCHEMA, [])
    assert (
        KafkaTopic("broker.invalid:9092", "telemetry")
        .read(spark, streaming=True)
        .columns
        == ENVELOPE_SCHEMA.names
    )
    assert int(mock_options.call_args.kwargs["maxOffsetsPerTrigger"]) > 0


def test_from_kafka_maps_rows_to_envelope_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    df = from_kafka(
        create_df(spark, kafka_schema, [(b"k", b"v", "telemetry", 3, 2**40, 0)])
    )
    assert df.schema == ENVELOPE_SCHEMA
    assert collect_rows(df.drop("src_time")) == [(b"k", b"v", 3, 2**40)]


@pytest.mark.parametrize("streaming", [False, True])
def test_rejects_files_missing_envelope_columns(spark, awkward_data, streaming):
    with pytest.raises(
        SchemaError, match="key:binary, value:binary, src_time:timestamp"
    ):
        FileTopic(f"{awkward_data}/trade_records.parquet").read(
            spark, streaming=streaming
        )


def test_timezone_naive_arrival_times_are_read_as_utc(spark, awkward_data, tmp_path):
    table = pq.read_table(f"{awkward_data}/envelopes.parquet")
    pq.write_table(
        table.set_column(4, "src_time", table["src_time"].cast(pa.timestamp("us"))),
        tmp_path / "zoneless",
    )
    assert_same_rows(FileTopic(f"{tmp_path}/zoneless").read(spark), table)


def test_raw_topic_output_is_readable_as_streaming_source(
    spark, awkward_data, tmp_path
):
    write_raw_stream(
        Archive(spark, awkward_data, streaming=True).envelopes(), f"{tmp_path}/first"
    ).final()
    copied_df = write_raw_stream(
        FileTopic(f"{tmp_path}/first").read(spark, streaming=True), f"{tmp_path}/second"
    ).final()
    assert_same_rows(
        copied_df.select(ENVELOPE_SCHEMA.names),
        Archive(spark, awkward_data).envelopes(),
    )


def test_published_history_round_trips_through_stream(spark, awkward_data, tmp_path):
    history = Archive(spark, awkward_data)
    publish_history(history, f"{tmp_path}/topic")
    raw_df = write_raw_stream(
        FileTopic(f"{tmp_path}/topic").read(spark, streaming=True), f"{tmp_path}/raw"
    ).final()
    expected = (
        history.trades().dropna(how="all", subset=TRADE.names).fillna(0).fillna("")
    )
    decoded_df = decode_stream(raw_df, TRADE).where("decoded").select(expected.columns)
    assert_same_rows(decoded_df.fillna(0), expected)


def test_sorted_export_spreads_duplicates_across_partitions_and_preserves_order(
    spark, tmp_path, settings
):
    values = ["same"] * 3000 + [None, "\U0001f600", "～", "B", "a"]
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "200",
        }
    )
    write_sorted(
        create_df(spark, "name string", [(value,) for value in values]).repartition(6),
        ["name"],
        f"{tmp_path}/x",
    )
    files = sorted(Path(tmp_path, "x").glob("part-*"))
    expected = [*sorted(filter(None, values), key=str.encode), None]
    assert len({file.name[:10] for file in files}) > 3
    assert pa.concat_tables(map(pq.read_table, files))["name"].to_pylist() == expected
    assert_same_rows(
        read_with_row_numbers(spark, f"{tmp_path}/x"), enumerate(expected, 1)
    )


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = work_folder(spark, "job")
    second_dir = work_folder(spark, "job")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and re.fullmatch(
        rf"{re.escape(checkpoint_dir.rstrip('/'))}/job-\w+", first_dir
    )
