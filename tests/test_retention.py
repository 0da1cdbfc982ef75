"""Test archiving of expired days from the raw table."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from deskwatch import cli
from deskwatch.messages import TRADE
from deskwatch.sources import table as stored
from deskwatch.sources.topic import FileTopic
from deskwatch.streaming.retention import TieredTopic
from tests.build import envelopes
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends one file to the topic, given a mapping of offset to arrival day."""

    def append_file(day_by_offset: dict[int, int]):
        rows = [
            {"src_offset": offset, "at": day * 86400, "value": offset}
            for offset, day in day_by_offset.items()
        ]
        envelopes(spark, TRADE, rows).coalesce(1).write.parquet(
            f"{tmp_path}/topic", mode="append"
        )
        return FileTopic(f"{tmp_path}/topic", {"maxFilesPerTrigger": "1"}).read(
            spark, streaming=True
        )

    return append_file


@pytest.fixture
def tiers(spark, tmp_path):
    return TieredTopic(spark, f"{tmp_path}/tiers", keep_days=1)


def offsets(tiers):
    return dict(
        collect_rows(
            tiers.read()
            .groupBy("tier")
            .agg(F.concat_ws(" ", F.sort_array(F.collect_list("src_offset"))))
        )
    )


def test_expired_days_are_replayable_and_retained_days_are_compacted(
    spark, tmp_path, tiers, deliver
):
    deliver({0: 0, 1: 1, 2: 2, 3: 3})
    tiers.retain(deliver({4: 2, 5: 3}), maintained=False).final()
    source_files = set((tmp_path / "topic").iterdir())
    for _ in range(2):
        tiers.maintain(grace_seconds=0)
        assert offsets(tiers) == {"archive": "0 1", "raw": "2 3 4 5"}
        assert len(list(Path(tiers.raw.path).rglob("*.parquet"))) == 2
    expired_df = FileTopic(f"{tmp_path}/topic").read(spark).where("src_offset < 2")
    assert_same_rows(tiers.archive.read(spark), collect_rows(expired_df))
    assert set((tmp_path / "topic").iterdir()) == source_files


@pytest.mark.parametrize("moment", ["before", "after"])
def test_restarted_job_completes_interrupted_archival(
    tmp_path, tiers, deliver, crash, moment
):
    tiers.retain(deliver({0: 0, 1: 1, 2: 2}), maintained=False).final()
    crash(moment, tiers.raw.path)
    with pytest.raises(OSError, match="simulated crash"):
        tiers.maintain()
    deliver({3: 0, 4: 3})
    cli.main(
        [
            "retain",
            "--files",
            f"{tmp_path}/topic",
            "--output",
            f"{tmp_path}/tiers",
            "--keep-days",
            "1",
        ]
    )
    assert offsets(tiers) == {"archive": "0 1 3", "raw": "2 4"}


def test_cleanup_respects_grace_period_and_only_lists_files_from_previous_runs(
    spark, tmp_path, tiers, deliver
):
    original_df = tiers.retain(deliver({0: 0, 1: 2}), maintained=False).final()
    original_segments = tiers.raw.folders()
    tiers.maintain()
    restarted_tiers = TieredTopic(spark, f"{tmp_path}/tiers", keep_days=1)
    restarted_tiers.maintain(grace_seconds=0)
    assert original_df.count() == 2
    assert set(original_segments) <= set(restarted_tiers.raw.leftovers(grace_seconds=0))


def test_full_segment_without_expired_records_is_not_rewritten(
    tiers, deliver, monkeypatch
):
    monkeypatch.setattr(stored, "_FULL_SEGMENT", 0)
    for day_by_offset in ({0: 0, 1: 1}, {2: 2}):
        tiers.retain(deliver(day_by_offset), maintained=False).final()
    older_segment, newer_segment = tiers.raw.folders()
    tiers.maintain()
    assert (
        newer_segment in tiers.raw.folders()
        and older_segment not in tiers.raw.folders()
    )
    assert offsets(tiers) == {"archive": "0", "raw": "1 2"}
