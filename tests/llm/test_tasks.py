"""Tests that tasks receive their rows in batches of bounded size."""

from __future__ import annotations

import pyarrow as pa

from tests.records import values
from vialtrace.llm import tasks
from vialtrace.runtime import configured


def test_slices_respect_limits_and_isolate_oversized_text(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 4)
    monkeypatch.setattr(tasks, "SLICE_ROWS", 3)
    expected_slices = [["ab", "é"], ["c"], ["too long"], ["", None, ""], [""]]
    assert [
        text_slice.to_pylist()
        for text_slice in tasks.sliced([pa.array(sum(expected_slices, []))])
    ] == expected_slices


def test_chunk_by_key_keeps_each_key_in_one_chunk():
    batches = (
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 1], [1, 2], [2, 3], [4])
    )
    chunks = [
        chunk["key"].to_pylist() for chunk in tasks.chunk_by_key(batches, "key", 2)
    ]
    assert chunks == [[1] * 5, [2, 2], [3], [4]]


def test_session_config_overrides_default_arrow_batch_size(spark):
    def get_batch_sizes() -> list[int]:
        def count_rows(batches):
            return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

        large_rows_df = spark.range(0, 20, 1, 1).selectExpr("repeat('x', 1000000)")
        return values(tasks.map_batches(large_rows_df, count_rows, "rows long"), "rows")

    assert get_batch_sizes() == [4, 8, 8]
    with configured(spark, {tasks.ARROW_BATCH_BYTES_CONF: "64m"}):
        assert get_batch_sizes() == [20]
