"""Small helpers for functions that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Characters of text that a task turns into Python objects at a time.
SLICE_CHARS = 1_500_000


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Batches cut to about ``SLICE_CHARS`` of text, each with its texts (null: empty)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        step = max(1, min(len(batch), int(len(batch) * SLICE_CHARS / max(1, column.nbytes))))
        for at in range(0, len(batch), step):
            part = batch.slice(at, step)
            yield part, [x or "" for x in column.slice(at, step).to_pylist()]
