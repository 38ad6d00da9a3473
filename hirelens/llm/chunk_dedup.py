"""Passages that repeat across documents, found by content-defined chunking.

A text is cut where a gear rolling hash over the last 16 bytes is the least within a window,
so equal passages are cut alike wherever they stand, an insertion moves only the cuts next to
it, and every passage longer than two windows holds a whole chunk. A chunk whose digest an
earlier document has is an anchor: from there, the match is extended byte by byte into the
text around it. Single short phrases repeat by chance; only matches of a passage's length are
removed.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import encoded_texts, text_slices
from hirelens.sources.storage import run_folder

# Bytes that the rolling hash covers, and places among which the least hash is a cut. Chunks
# average half a window and never exceed one.
GRAM = 16
WINDOW = 100
# Matches are a passage from this many bytes on.
MIN_PASSAGE_BYTES = 128
# An equal passage goes on for less than a window and a gram beyond its outermost whole chunks;
# the rest allows for an outer chunk that yet another document had first.
REACH = 256

# A fixed pseudo-random number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32)

CHUNK_SCHEMA = "doc_id long, text_hash long, n_bytes long, ends array<int>, digests array<long>"


def chunk_ends(text: bytes) -> list[int]:
    """Where each chunk of a UTF-8 text ends; no cut falls inside a character."""
    if len(text) <= WINDOW:
        return [len(text)]
    data = np.frombuffer(text, np.uint8)
    rolling = GEAR[data]
    for width in (1, 2, 4, 8):  # sums of 2, 4, 8 and 16 terms, each shifted by its distance
        summed = rolling.copy()
        summed[width:] += rolling[:-width] << np.uint32(width)
        rolling = summed
    inside = (data[1:] & 0xC0) == 0x80  # the next byte continues a character
    hashes = np.where(inside, np.uint32(0xFFFFFFFF), rolling[:-1])
    # Of equal hashes, the last place in the window counts.
    places = np.arange(len(hashes), dtype=np.uint64)
    least = (hashes.astype(np.uint64) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - places)
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))
    chosen = chosen[np.flatnonzero(np.diff(chosen, prepend=np.uint64(len(text))))].astype(np.int64)
    # Overlapping equal grams are one short string over and over, where fewer cuts will do.
    again = (np.diff(chosen) < GRAM) & (np.diff(hashes[chosen]) == 0)
    ends = (chosen + 1).tolist()
    if again.any():
        kept = ends[:1]
        for end, repeats in zip(ends[1:], again.tolist()):
            if not repeats or end - kept[-1] >= WINDOW // 2:
                kept.append(end)
        ends = kept
    return [*ends, len(text)]


def chunk_table(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_hash, n_bytes, and the end and digest of every chunk.

    A digest includes the gram before the chunk, so that short chunks are told apart too.
    """

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                sizes, ends, digests = [], [], []
                for text in encoded_texts(rows):
                    cuts = chunk_ends(text) if text else []
                    sizes.append(len(text))
                    ends.append(cuts)
                    parts = (text[max(a - GRAM, 0) : b] for a, b in zip([0, *cuts], cuts))
                    digests.append(np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        *rows.columns[:2],
                        pa.array(sizes, pa.int64()),
                        pa.array(ends, pa.list_(pa.int32())),
                        pa.array(digests, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_hash", "n_bytes", "ends", "digests"],
                )

    return _texts(docs).mapInArrow(chunk, CHUNK_SCHEMA)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")


MATCH_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, run_bytes int, "
    "first_id long, first_hash long, first_start int, first_end int"
)


def _join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks that follow each other in both documents become one match.

    ``run_bytes`` is the length of all repeated chunks in a row, whoever had them first.
    """
    names = [field.split()[0] for field in MATCH_SCHEMA.split(", ")]
    kinds = [pa.int32() if field.endswith("int") else pa.int64() for field in MATCH_SCHEMA.split(", ")]
    for batch in batches:
        found = []
        for doc_id, text_hash, chunks in zip(*(column.to_pylist() for column in batch.columns)):
            runs = []
            for start, end, *first in sorted({tuple(chunk.values()) for chunk in chunks}):
                if not runs or runs[-1][-1][1] != start:
                    runs.append([[start, end, *first]])
                elif runs[-1][-1][2:4] == first[:2] and runs[-1][-1][5] == first[2]:
                    runs[-1][-1][1], runs[-1][-1][5] = end, first[3]
                else:
                    runs[-1].append([start, end, *first])
            for run in runs:
                length = run[-1][1] - run[0][0]
                found += [(doc_id, text_hash, *match[:2], length, *match[2:]) for match in run]
        columns = zip(*found) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


SIDES_SCHEMA = "doc_id long, text_hash long, start int, end int, before binary, after binary"


def _read_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text on both sides of each asked place; none ends inside a character."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]
        + [("before", pa.binary()), ("after", pa.binary())]
    )
    for batch in batches:
        for rows in text_slices(batch):
            found = []
            asked = (rows.column(name).to_pylist() for name in ("doc_id", "text_hash", "places"))
            for text, doc_id, text_hash, places in zip(encoded_texts(rows), *asked):
                for place in places:
                    start, end = place["start"], place["end"]
                    stop = min(end + REACH, len(text))
                    while stop < len(text) and text[stop] & 0xC0 == 0x80:
                        stop -= 1
                    sides = {"before": text[max(start - REACH, 0) : start], "after": text[end:stop]}
                    found.append({"doc_id": doc_id, "text_hash": text_hash, **place, **sides})
            yield pa.RecordBatch.from_pylist(found, schema)


def extension(own: bytes, other: bytes) -> int:
    """Bytes that two texts have in common from their start, in whole characters of ``own``."""
    same = len(os.path.commonprefix([own, other]))
    while 0 < same < len(own) and own[same] & 0xC0 == 0x80:
        same -= 1
    return same


def extension_back(own: bytes, other: bytes) -> int:
    """The same from their end."""
    same = len(os.path.commonprefix([own[::-1], other[::-1]]))
    while same and own[-same] & 0xC0 == 0x80:
        same -= 1
    return same


def passages(matches: list[dict]) -> tuple[list[list[int]], list[int]]:
    """Spans of the extended matches of at least a passage's length, and who had them first.

    A document is named only if its matches add to those of documents before it.
    """
    found = []
    for match in matches:
        start = match["start"] - extension_back(match["before"], match["first_before"])
        end = match["end"] + extension(match["after"], match["first_after"])
        if max(end - start, match["run_bytes"]) >= MIN_PASSAGE_BYTES:
            found.append((match["first_id"], start, end))
    spans, firsts = [], set()
    for first, start, end in sorted(found):
        low = bisect_left(spans, start, key=lambda span: span[1])
        high = bisect_right(spans, end, key=lambda span: span[0])
        if low < high:
            if spans[low][0] <= start and end <= spans[low][1]:
                continue
            start, end = min(start, spans[low][0]), max(end, spans[high - 1][1])
        spans[low:high] = [[start, end]]
        firsts.add(first)
    return spans, sorted(firsts)


FOUND_SCHEMA = (
    "doc_id long, text_hash long, n_removed long, n_spans long, "
    "spans array<array<int>>, first_doc_ids array<long>"
)


def _find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(name, pa.int64()) for name in ("doc_id", "text_hash", "n_removed", "n_spans")]
        + [("spans", pa.list_(pa.list_(pa.int32()))), ("first_doc_ids", pa.list_(pa.int64()))]
    )
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            spans, firsts = passages(row.pop("matches"))
            if spans:
                removed = sum(end - start for start, end in spans)
                row |= {"n_removed": removed, "n_spans": len(spans), "spans": spans}
                found.append(row | {"first_doc_ids": firsts})
        yield pa.RecordBatch.from_pylist(found, schema)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The byte spans of each document that documents with a smaller doc_id already hold.

    One row per row of ``docs`` with such a passage: doc_id, text_hash, n_bytes, n_removed,
    n_spans, spans (start and end) and first_doc_ids, the documents that keep the passages.
    Repeats inside one document stay, as do rows without id or text. Rows with the same id
    count as one document.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "chunks")
    own, first = ["doc_id", "text_hash"], ["first_id", "first_hash"]
    chunk_table(docs).write.parquet(f"{folder}/chunks")
    table = spark.read.parquet(f"{folder}/chunks").filter("doc_id is not null")
    chunks = table.select(*own, "ends", F.posexplode("digests").alias("at", "digest")).select(
        *own,
        "digest",
        F.coalesce(F.get("ends", F.col("at") - 1), F.lit(0)).alias("start"),
        F.get("ends", "at").alias("end"),
    )
    shared = (
        chunks.groupBy("digest")
        .agg(F.min(F.struct(*own, "start", "end")).alias("first"), F.max("doc_id").alias("last"))
        .filter("first.doc_id < last")
        .selectExpr(
            "digest",
            "first.doc_id first_id",
            "first.text_hash first_hash",
            "first.start first_start",
            "first.end first_end",
        )
    )
    # Read back, it no longer ties the join to the grouping's partitions, so Spark can split a hot chunk.
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    repeated = chunks.join(shared, "digest").filter("first_id < doc_id").groupBy(own).agg(
        F.collect_list(F.struct("start", "end", *first, "first_start", "first_end")).alias("chunks")
    )
    repeated.mapInArrow(_join_chunks, MATCH_SCHEMA).write.parquet(f"{folder}/matches")
    matches = spark.read.parquet(f"{folder}/matches")

    places = matches.select(*own, "start", "end").union(
        matches.select(*first, "first_start", "first_end")
    )
    asked = places.distinct().groupBy(own).agg(F.collect_list(F.struct("start", "end")).alias("places"))
    sides = _texts(docs).join(asked, own).mapInArrow(_read_sides, SIDES_SCHEMA)
    sides.dropDuplicates([*own, "start", "end"]).write.parquet(f"{folder}/sides")
    sides = spark.read.parquet(f"{folder}/sides")
    first_sides = sides.toDF(*first, "first_start", "first_end", "first_before", "first_after")
    found = (
        matches.join(first_sides, [*first, "first_start", "first_end"])
        .join(sides, [*own, "start", "end"])
        .groupBy(own)
        .agg(
            F.collect_list(
                F.struct(
                    "start", "end", "run_bytes", "first_id", "before", "after", "first_before", "first_after"
                )
            ).alias("matches")
        )
        .mapInArrow(_find_passages, FOUND_SCHEMA)
    )
    return table.select(*own, "n_bytes").join(found, own)


def cut_passages(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the ``spans`` of ``found`` cut out of their texts; every row stays."""
    columns = docs.columns
    cuts = found.groupBy("doc_id", "text_hash").agg(F.first("spans").alias("spans")).alias("cuts")
    same = F.expr("docs.doc_id = cuts.doc_id AND xxhash64(docs.text) = cuts.text_hash")
    spans_name = "_".join(["spans", *columns])  # longer than any other name
    marked = docs.alias("docs").join(cuts, same, "left").select(
        *[F.col(f"docs.`{c}`") for c in columns], F.col("cuts.spans").alias(spans_name)
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = columns.index("text")
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text"), batch.column(spans_name).to_pylist()):
                text = text.as_py()
                if spans:
                    data, ends = text.encode(), [0, *(end for _, end in spans)]
                    starts = [*(start for start, _ in spans), len(data)]
                    text = b"".join(data[a:b] for a, b in zip(ends, starts)).decode()
                texts.append(text)
            arrays = batch.columns[: len(columns)]
            arrays[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return marked.mapInArrow(cut, docs.schema)
