"""Helpers for operators that process whole texts inside Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time within a task; one longer text is still handled whole.
SLICE_BYTES = 2 << 20


def tokenizer_file(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``SLICE_BYTES`` of text each."""
    start = held = 0
    for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        held += size or 0
        if held >= SLICE_BYTES:
            yield batch.slice(start, row + 1 - start)
            start, held = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def encoded_texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """Each row's text as UTF-8 bytes; a null text counts as empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


class BoundedCache(dict):
    """Results of a pure function by key; emptied when full, so its memory stays bounded."""

    def __init__(self, compute: Callable, limit: int = 600_000, longest_key: int = 256):
        super().__init__()
        self.compute, self.limit, self.longest_key = compute, limit, longest_key

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
