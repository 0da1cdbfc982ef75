"""Tests for sharding: balanced sizes, contiguous slots, source mixture, and independence from input partitioning."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from deskwatch.llm.sharding import assign_shards, write_shards
from tests.build import create_df
from tests.compare import collect_rows
from tests.llm.texts import collect_by_id

SCHEMA = "doc_id long, source string"
SOURCE_COUNTS = {"web": 2001, "books": 700, None: 200, "": 93, "rare": 9}
ROWS = list(enumerate(Counter(SOURCE_COUNTS).elements()))


def assert_balanced_and_contiguous(assigned_df, n_shards, n_rows):
    assignments = sorted(collect_rows(assigned_df.select("shard", "slot")))
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(n_shards)
    ]
    assert sum(sizes) == n_rows and max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_shards_and_shard_prefixes_match_source_mixture(spark):
    assigned_df = assign_shards(create_df(spark, SCHEMA, ROWS), 7)
    assert_balanced_and_contiguous(assigned_df, 7, len(ROWS))
    rows = collect_rows(assigned_df.select("shard", "slot", "source"))
    for shard_id in range(7):
        for stop in (50, len(ROWS)):
            counts = Counter(
                source
                for shard, slot, source in rows
                if shard == shard_id and slot < stop
            )
            assert all(
                abs(counts[source] - counts.total() * size / len(ROWS)) < 3
                for source, size in SOURCE_COUNTS.items()
            )


def test_assignment_depends_on_seed_but_not_partitioning(spark, settings):
    docs = create_df(spark, SCHEMA, ROWS)
    baseline = collect_by_id(assign_shards(docs, 4), "shard", "slot")
    settings({"spark.sql.shuffle.partitions": "5"})
    assert (
        collect_by_id(assign_shards(docs.repartition(6), 4), "shard", "slot")
        == baseline
        != sorted(baseline)
    )
    assert collect_by_id(assign_shards(docs, 4, seed=1), "shard", "slot") != baseline


@pytest.mark.parametrize(
    "rows",
    [
        ROWS[:3],
        [(None, None)] * 500 + ROWS[:400] * 2,
        [(n, f"only{n}") for n in range(300)],
    ],
    ids=["fewer_rows_than_shards", "repeated_rows", "a_source_per_row"],
)
def test_every_row_gets_one_slot(spark, rows):
    assert_balanced_and_contiguous(
        assign_shards(create_df(spark, SCHEMA, rows), 8), 8, len(rows)
    )


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(create_df(spark, SCHEMA, ROWS), 3), f"{tmp_path}/shards")
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(1001))
