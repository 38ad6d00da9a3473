"""Near-duplicate texts by SimHash fingerprints and a table of their neighbours.

Two fingerprints within a few bits of each other always have a common neighbour half way
between them. So each fingerprint is entered into one table under every value in a small
Hamming ball around it, with bits flipped anywhere in the 64. Fingerprints that meet under one
value are near each other, however many there are: each is compared with the first of them,
and no list of all pairs arises.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.batches import encoded_texts, text_slices
from hirelens.llm.components import smallest_reachable
from hirelens.sources.storage import run_folder

BITS = 64
SHINGLE_SEED = 42
# Shingle hashes whose bits are counted at a time.
HASH_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit integer.

    Words are lower-cased (A-Z) and split at ASCII white space; a text shorter than one
    shingle is a single shingle, and one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, count = [b" ".join(words)], 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, HASH_BLOCK):
        block = hashes[start : start + HASH_BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and ``bits`` (the fingerprint as a long) for every row; a null text has no words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                bits = [fingerprint(text, shingle_words) for text in encoded_texts(rows)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"]
                )

    source = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return source.mapInArrow(read, "doc_id long, bits long")


def _ball(radius: int) -> list[int]:
    """Signed 64-bit masks that flip up to ``radius`` bits."""
    masks = [
        sum(1 << bit for bit in flipped)
        for size in range(radius + 1)
        for flipped in combinations(range(BITS), size)
    ]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all classes whose ``bits`` differ in at most ``max_bits``.

    ``classes`` has one row per fingerprint with its ``smallest_id``. The table holds 65 keys
    per fingerprint for 1 or 2 bits and 2,081 for 3 or 4; larger distances are not offered.
    A key gathers no more than the fingerprints in one ball around it.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be between 0 and 4")
    near, far = max_bits // 2, (max_bits + 1) // 2
    inner = len(_ball(near))
    table = classes.select(
        "smallest_id", "bits", F.posexplode(F.array(*map(F.lit, _ball(far)))).alias("ball", "mask")
    ).select(
        F.col("bits").bitwiseXOR(F.col("mask")).alias("key"),
        (F.col("ball") >= inner).alias("outer"),
        "smallest_id",
        "bits",
    )
    # An odd distance is uneven: a match must then start from a fingerprint on the near side.
    first = Window.partitionBy("key").orderBy("outer", "smallest_id")
    matched = table.select(
        F.col("smallest_id").alias("a"),
        "bits",
        F.first("smallest_id").over(first).alias("b"),
        F.first("bits").over(first).alias("other"),
    )
    distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("other")))
    return matched.filter("a <> b").filter(distance <= max_bits).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    component_id is the smallest doc_id that can be reached over links between fingerprints
    at most ``max_bits`` bits apart, equal ones included. Rows without words share
    fingerprint zero. A null id never names a component, and a fingerprint that only rows
    without id have is in no component (null). Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(folder)
    prints = spark.read.parquet(folder)
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("smallest_id"))
    linked = smallest_reachable(links(classes.filter("smallest_id is not null"), max_bits))
    components = classes.join(linked, F.col("smallest_id") == F.col("node"), "left").select(
        "bits", F.coalesce("smallest", "smallest_id").alias("component_id")
    )
    return prints.join(components, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_component(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that name their own component; rows without id stay."""
    others = found.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti")
