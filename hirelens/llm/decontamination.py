"""Benchmark passages in documents, up to a few edits, by q-gram filtering.

An edit destroys at most q of a passage's q-grams. So a document that holds a passage with
few edits shares a known number of q-grams with it, all close to one diagonal (place in the
document less place in the passage). Shared q-grams are counted in overlapping bands of
diagonals; only regions that reach the number are aligned, within the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import encoded_texts, text_slices

Q = 12
# One edit is allowed for so many bytes of a passage.
BYTES_PER_EDIT = 20
# Benchmark text indexed at a time; a larger benchmark takes more passes over the documents.
BLOCK_BYTES = 8 << 20
BITMAP_BITS = 20

LEAK_SCHEMA = "doc_id long, item_id long, edits int, start long, n_bytes long"


PUNCTUATION_TO_SPACE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: bytes) -> bytes:
    """A text's words in lower case (A-Z), without ASCII punctuation, joined by single spaces."""
    return b" ".join(text.lower().translate(PUNCTUATION_TO_SPACE).split())


def gram_codes(data: bytes) -> np.ndarray:
    """A 64-bit code of the 12 bytes from each position on."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    mixed = eight[:-4] * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29)) ^ (eight[4:] * np.uint64(0xC2B2AE3D27D4EB4F))


def banded_distance(passage: bytes, region: bytes, edits: int) -> tuple[int, int] | None:
    """Fewest edits that turn ``passage`` into some part of ``region``, and where that part ends.

    None above ``edits``. The part may start at any of the band's diagonals.
    """
    if len(region) < len(passage) - edits:
        return None
    width = len(region) - len(passage) + 2 * edits + 1
    data = np.frombuffer(region, np.uint8)
    steps = np.arange(width)
    # Cell d of row i stands for region position i + d - edits.
    row = np.where((steps >= edits) & (steps - edits <= len(region)), 0, edits + 1)
    for i, byte in enumerate(passage, 1):
        at = i + steps - edits  # bytes of the region used so far
        inside = (at >= 1) & (at <= len(region))
        differs = data[np.clip(at - 1, 0, len(region) - 1)] != byte
        below = np.append(row[1:], edits + 1) + 1
        row = np.where(inside, np.minimum(row + differs, below), np.where(at == 0, i, edits + 1))
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > edits:
            return None
    best = int(row.argmin())
    return int(row[best]), len(passage) + best - edits


class PassageIndex:
    """The q-grams of a block of benchmark passages."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = items
        sizes = np.array([len(text) for _, text in items], np.int64)
        self.edits = np.minimum(sizes // BYTES_PER_EDIT, (sizes - Q) // Q)
        self.needed = sizes - Q + 1 - self.edits * Q
        codes = [gram_codes(text) for _, text in items]
        owner = np.repeat(np.arange(len(items)), [len(c) for c in codes])
        place = np.concatenate([np.arange(len(c)) for c in codes])
        flat = np.concatenate(codes)
        order = np.argsort(flat, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.codes, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.shift = np.uint64(64 - BITMAP_BITS)
        self.bitmap = np.zeros(1 << BITMAP_BITS, bool)
        self.bitmap[self.codes >> self.shift] = True

    def regions(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Item numbers, and the diagonals from which a match of the item may start."""
        codes = gram_codes(data)
        at = np.flatnonzero(self.bitmap[codes >> self.shift])
        code = codes[at]
        slot = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        real = self.codes[slot] == code
        at, slot = at[real], slot[real]
        count = self.count[slot]
        entry = np.repeat(self.first[slot] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item = self.owner[entry]
        diagonal = np.repeat(at, count) - self.place[entry]
        # Bands are twice the allowed drift wide and start every such drift.
        drift = self.edits[item] + 1
        band = diagonal // drift
        keys = np.concatenate([item * (1 << 40) + band + 1, item * (1 << 40) + band])
        keys, shared = np.unique(keys, return_counts=True)
        item = keys >> 40
        for number, band in zip(item[shared >= self.needed[item]], keys[shared >= self.needed[item]]):
            yield int(number), (int(band & ((1 << 40) - 1)) - 1) * int(self.edits[number] + 1)

    def leaks(self, data: bytes) -> dict[int, tuple[int, int, int]]:
        """By item number: edits, start and length of the closest match in ``data``."""
        found: dict[int, tuple[int, int, int]] = {}
        for number, low in self.regions(data):
            passage, edits = self.items[number][1], int(self.edits[number])
            start = max(0, low - edits)
            region = data[start : low + 2 * (edits + 1) + len(passage) + edits]
            exact = region.find(passage)
            if exact >= 0:
                match = (0, start + exact, len(passage))
            elif edits and (near := banded_distance(passage, region, edits)):
                end = start + near[1]
                match = (near[0], max(0, end - len(passage)), len(passage))
            else:
                continue
            found[number] = min(match, found.get(number, match))
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """Benchmark passages as plain bytes, in blocks of bounded size."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        text = plain((row.text or "").encode())
        if len(text) >= 2 * Q:
            block.append((row.item_id, text))
            held += len(text)
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item it holds with at most one edit in 20 bytes.

    Columns: doc_id, item_id, edits, and start and n_bytes of the match in the document's
    lower-cased words (see ``plain``). Items under 24 bytes are too short to tell a leak
    from chance and are not searched. Null texts hold nothing; null and repeated ids pass
    through; other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.selectExpr("cast(doc_id as long) doc_id", "text").filter("text is not null")
    found = spark.createDataFrame([], LEAK_SCHEMA)
    for block in _blocks(benchmark):
        index = spark.sparkContext.broadcast(PassageIndex(block))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            passages = index.value
            for batch in batches:
                for rows in text_slices(batch):
                    leaks = []
                    for doc_id, text in zip(rows.column("doc_id").to_pylist(), encoded_texts(rows)):
                        for number, match in passages.leaks(plain(text)).items():
                            leaks.append((doc_id, passages.items[number][0], *match))
                    columns = list(zip(*leaks)) or [()] * 5
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(columns, kinds)],
                        ["doc_id", "item_id", "edits", "start", "n_bytes"],
                    )

        found = found.unionByName(source.mapInArrow(search, LEAK_SCHEMA))
    return found


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage; rows without id stay."""
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")
