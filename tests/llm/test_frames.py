"""Tests for the adapter layer between Spark and the operators' batch functions."""

import threading

import pyarrow as pa

from deskwatch.llm import frames
from deskwatch.llm.batches import slice_by_bytes


def test_slices_are_balanced_by_bytes_and_cover_each_row_once():
    texts = pa.array(["a" * 4, None, "b" * 4, "c" * 30, "", "d" * 3, "e" * 8, "f"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in slice_by_bytes(texts, 10)
    ] == [(0, 4), (4, 6), (6, 8)]


def test_reads_ahead_while_consumer_is_stalled_and_preserves_order(monkeypatch):
    monkeypatch.setattr(frames, "_STALLED_SECONDS", 0.001)
    batches_read = []
    limit_reached = threading.Event()

    def generate_batches():
        for batch_id in range(30):
            batches_read.append(batch_id)
            if batch_id == frames._MAX_READ_AHEAD:
                limit_reached.set()
            yield batch_id

    results = frames.map_with_read_ahead(
        generate_batches(), lambda batch_id: [batch_id, -batch_id]
    )
    first = next(results)
    assert limit_reached.wait(10) and len(batches_read) == frames._MAX_READ_AHEAD + 1
    assert [first, *results] == [
        value for batch_id in range(30) for value in (batch_id, -batch_id)
    ]
