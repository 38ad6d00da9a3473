"""Groups of equal texts, found by counting fingerprints and settled by comparing bytes.

Every partition counts the fingerprints of its texts in a counting quotient filter. The
filters are merged by ranges of fingerprints. Texts whose fingerprint occurs once anywhere
are unique; only the others are compared with each other, byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm import quotient_filter
from hirelens.sources.storage import run_folder

# Fingerprints that one filter, and one task that merges filters, should hold.
FILTER_ENTRIES = 2_000_000
# Bits of the table that tells most unique texts apart where they are read: 1 MB at most.
SIEVE_BITS = 1 << 23


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def _fingerprint(text: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - bits)


def repeated_fingerprints(fingerprints: DataFrame, bits: int, ranges: int) -> DataFrame:
    """The values of the column ``fingerprint`` that occur more than once.

    Every partition sends one filter per range of values, in which a value stands once
    with its count. So a value that a third of all rows share costs no more than any other.
    """
    shift = np.uint64(bits - (ranges - 1).bit_length())

    def filters(values: np.ndarray) -> pa.RecordBatch:
        found, counts = np.unique(values, return_counts=True)
        parts = (found >> shift).astype(np.int32) if shift < bits else np.zeros(len(found), np.int32)
        cuts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[: len(parts)])
        stretches = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(parts)])]
        stored = [quotient_filter.build(found[s], counts[s], bits) for s in stretches]
        return pa.RecordBatch.from_arrays([pa.array(parts[cuts]), pa.array(stored, pa.binary())], ["part", "filter"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy().astype(np.uint64))
            size += batch.num_rows
            if size >= FILTER_ENTRIES:
                yield filters(np.concatenate(held))
                held, size = [], 0
        if size:
            yield filters(np.concatenate(held))

    def merge(group: pa.Table) -> pa.Table:
        found = [quotient_filter.entries(stored) for stored in group.column("filter").to_pylist()]
        values, counts = quotient_filter.merge(*map(np.concatenate, zip(*found)))
        return pa.table({"fingerprint": values[counts > 1].astype(np.int64)})

    built = fingerprints.select("fingerprint").mapInArrow(build, "part int, filter binary")
    return built.groupBy("part").applyInArrow(merge, "fingerprint long")


def _in_sieve(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows whose fingerprint may be repeated: all that are, and a few others.

    The sieve is a table of SIEVE_BITS bits, whatever the number of fingerprints, so it can
    be sent to every executor. When it fills up, more unique texts pass it.
    """
    slot = F.pmod("fingerprint", F.lit(SIEVE_BITS))
    word, bit = F.floor(slot / 64).cast("int"), (slot % 64).cast("int")
    one = F.expr("shiftleft(1L, bit)")
    sieve = repeated.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(one).alias("bits"))
    marked = rows.withColumn("word", word).withColumn("bit", bit).join(F.broadcast(sieve), "word")
    return marked.where("shiftright(bits, bit) & 1 = 1").drop("word", "bit", "bits")


def equal_texts(docs: DataFrame, bits: int = 48) -> DataFrame:
    """One row per row of ``docs``, with the group of equal texts that it belongs to.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty.
    ``keep_id`` is the largest doc_id of the group, ``kept`` marks the one row that stays:
    of repeated rows with that doc_id, only the first. A null doc_id stays only where all
    are null. ``text_sha256`` is the digest of the lower-cased text. Fingerprints have
    ``bits`` bits (2 to 62); equal ones of different texts cost a comparison, never a wrong
    result. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "equal_texts")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).alias("text"))
    texts.select(
        "doc_id",
        F.monotonically_increasing_id().alias("place"),
        _fingerprint(F.col("text"), bits).alias("fingerprint"),
        F.sha2("text", 256).alias("text_sha256"),
    ).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")

    ranges = 1 << min(bits - 1, max(5, math.ceil(math.log2(digests.count() / FILTER_ENTRIES + 1))))
    repeated_fingerprints(digests, bits, ranges).write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")

    # Equal texts of a partition are counted there, so a large group sends one row from each.
    suspects = _in_sieve(texts.withColumn("fingerprint", _fingerprint(F.col("text"), bits)), repeated)
    groups = suspects.groupBy("fingerprint", "text").agg(
        F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id")
    )
    groups.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "group_size", "keep_id").write.parquet(
        f"{folder}/groups"
    )
    groups = spark.read.parquet(f"{folder}/groups")

    candidates = digests.select("text_sha256", F.col("doc_id").alias("keep_id"), "place")
    first = (groups["text_sha256"] == candidates["text_sha256"]) & groups["keep_id"].eqNullSafe(candidates["keep_id"])
    keepers = groups.join(candidates, first).groupBy(groups["text_sha256"], groups["keep_id"], "group_size")
    keepers.agg(F.min("place").alias("keep_place")).write.parquet(f"{folder}/keepers")
    joined = digests.join(spark.read.parquet(f"{folder}/keepers"), "text_sha256", "left")
    alone = F.col("group_size").isNull()
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("place") == F.col("keep_place"))).alias("kept"),
        "text_sha256",
    )
