"""Tests for Table: upserts, deletes, idempotent and failed writes, compaction and pruning."""

import os
import random
from pathlib import Path

import pytest

from deskwatch.sources.parquet import SchemaError
from deskwatch.sources.table import StorageConflictError, Table
from tests.build import create_df, physical_plan
from tests.compare import assert_same_rows

SCHEMA = "name string, day bigint, amount double"


@pytest.fixture
def table(spark, tmp_path):
    return Table.create(
        spark, f"{tmp_path}/table", SCHEMA, ["name"], partition_by="day"
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, list(values)).coalesce(1)


def test_new_table_is_empty_and_missing_table_raises(spark, table, tmp_path):
    assert table.read().dtypes == [
        ("name", "string"),
        ("day", "bigint"),
        ("amount", "double"),
    ]
    assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{tmp_path}/other").read()


def test_random_upserts_and_deletes_match_dict_model(spark, table, rows):
    rng, expected = random.Random(0), {}
    for batch_id in range(18):
        day = rng.choice([1, 2, None])
        updates = {
            (name, day): float(rng.randrange(2))
            for name in rng.sample(["a", "b", "", None], 2)
        }
        expected = {
            key: amount for key, amount in expected.items() if key[1] != day
        } | updates
        existing_df = table.lookup(create_df(spark, "day bigint", [(day,)]))
        table.upsert(
            rows(*((*key, amount) for key, amount in updates.items())),
            batch_id,
            replacing=existing_df,
        )
    expected = [(*key, amount) for key, amount in expected.items()]
    assert len(table.folders()) == 4
    assert_same_rows(table.read(), expected)
    table.compact()
    assert_same_rows(table.read(), expected)
    assert spark.read.parquet(*table.folders()).count() == len(expected)


def test_small_segments_are_compacted_without_rewriting_large_segment(
    spark, table, rows
):
    table.upsert(
        spark.range(100_000).selectExpr(
            "sha2(string(id), 256) AS name", "1L AS day", "0D AS amount"
        )
    )
    (large_segment,) = table.folders()
    for amount in range(8):
        table.upsert(rows(("a", 1, float(amount))))
    assert len(table.folders()) == 2 and table.folders()[0] == large_segment
    assert_same_rows(
        table.read().selectExpr("count(*)", "sum(amount)"), [(100_001, 7.0)]
    )


@pytest.mark.parametrize("loads", [(0, 1), ("monday", "tuesday")])
def test_accumulate_is_idempotent_per_load_id(spark, table, rows, loads):
    for load_id in (*loads, *loads):
        Table(spark, table.path).accumulate(
            rows(("a", 1, 2.0), (None, None, None)), load_id
        )
    assert_same_rows(table.read(), [("a", 1, 4.0), (None, None, None)])


def test_reads_are_isolated_from_failed_and_later_writes(table, rows, crash):
    table.upsert(rows(("a", 1, 1.0)), "first")
    snapshot_df = table.read()
    crash("before", table.path)
    with pytest.raises(OSError, match="simulated"):
        table.upsert(rows(("a", 1, 2.0), ("b", 1, 2.0)), "second")
    assert_same_rows(table.read(), [("a", 1, 1.0)])
    table.upsert(rows(("a", 1, 2.0)), "second")
    table.compact()
    assert_same_rows(table.read(), [("a", 1, 2.0)])
    assert_same_rows(snapshot_df, [("a", 1, 1.0)])


def test_save_overwrites_contents_without_deleting_files(rows, tmp_path):
    Path(tmp_path, "notes.txt").write_text("someone else's")
    Table.save(rows(("a", 1, 1.0)), str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    assert_same_rows(
        Table.save(rows(("b", 2, 2.0)), str(tmp_path)).read(), [("b", 2, 2.0)]
    )
    assert files_before < set(tmp_path.rglob("*"))


def test_writer_cleans_up_only_its_own_compacted_segments(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr("deskwatch.sources.table.GRACE_SECONDS", 0)
    Table(spark, table.path).upsert(rows(("a", 1, 1.0)))
    table.upsert(rows(("b", 1, 2.0)))
    other_writer_segment, own_segment = map(Path, table.folders())
    table.compact()
    assert own_segment.exists()
    table.upsert(rows(("c", 1, 3.0)))
    assert other_writer_segment.exists() and not own_segment.exists()
    assert_same_rows(table.read(), [("a", 1, 1.0), ("b", 1, 2.0), ("c", 1, 3.0)])


def test_lookup_prunes_partitions(table, rows):
    table.upsert(rows(("a", 1, 1.0), ("a", 2, 2.0), ("b", 2, 3.0)))
    # Corrupt the other partition so that the lookup fails unless it is pruned.
    next(Path(table.folders()[0]).glob("day=1/*.parquet")).write_text("unreadable")
    assert_same_rows(table.lookup(rows(("a", 2, None)).drop("amount")), [("a", 2, 2.0)])
    with pytest.raises(ValueError, match="key columns"):
        table.lookup(rows(("a", 2, 2.0)))


def test_lookup_pushes_down_cluster_column_filter(spark, rows, tmp_path, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    table = Table.create(spark, str(tmp_path), SCHEMA, ["name"], cluster_by="day")
    table.upsert(rows(("a", 1, 1.0), ("a", 2, 2.0), ("a", None, 3.0)))
    result_df = table.lookup(create_df(spark, "day bigint", [(2,), (None,)]))
    assert "Or(EqualTo(day,2),IsNull(day))" in physical_plan(result_df)
    assert_same_rows(result_df, [("a", 2, 2.0), ("a", None, 3.0)])


@pytest.mark.parametrize("days", [1, 6000], ids=["many_clusters", "many_partitions"])
def test_high_cardinality_lookup_keeps_partition_and_cluster_filters(
    spark, tmp_path, settings, days
):
    settings({"spark.sql.maxMetadataStringLength": "100000"})
    data = [
        (day, hour, 1.0) for day in (-1, 0, 7000) for hour in (-5, 0, 10**12, 10**15)
    ]
    data = create_df(spark, "day long, hour long, amount double", data)
    table = Table.save(data, str(tmp_path), ["day"], "day", "hour")
    # Corrupt the other partitions so that the lookup fails unless they are pruned.
    for file in [
        *tmp_path.rglob("day=-1/*.parquet"),
        *tmp_path.rglob("day=7000/*.parquet"),
    ]:
        file.write_text("unreadable")
    result_df = table.lookup(
        spark.range(6001).selectExpr(
            f"id % {days} AS day", f"IF(id < 6000, id, {10**15}) AS hour"
        )
    )
    assert "LessThanOrEqual(hour,5999)" in physical_plan(result_df)
    assert_same_rows(result_df, [(0, 0, 1.0), (0, 10**15, 1.0)])


def test_leftovers_lists_segments_unreferenced_for_entire_grace_period(
    spark, table, rows
):
    table.upsert(rows(("a", 1, 1.0)))
    (first_segment,) = table.folders()
    table.compact()
    (second_segment,) = table.folders()
    for manifest in Path(table.path, "_manifests").iterdir():
        os.utime(manifest, (1, 1))
    table.compact()
    for name in ("_segment=000000000004-abcdef12", "notes"):
        Path(table.path, "data", name).mkdir()
    assert Table(spark, table.path).leftovers() == [first_segment]
    assert table.leftovers(grace_seconds=-60) == [first_segment, second_segment]


def test_create_rejects_conflicting_keys_or_partitioning(spark, table):
    for keys, partition_by in [(["name"], None), ([], "day"), (["amount"], "day")]:
        with pytest.raises(StorageConflictError):
            Table.create(spark, table.path, SCHEMA, keys, partition_by)


def test_upsert_rejects_schema_mismatch(spark, table):
    with pytest.raises(SchemaError):
        table.upsert(create_df(spark, "name string, day bigint, amount string", []))
