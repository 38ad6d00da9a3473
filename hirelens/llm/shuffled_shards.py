"""A full random shuffle of a table that is larger than memory, cut into even shards.

First every record goes to one of many buckets, each small enough for one task's memory, by
a seeded hash. Then each bucket is put into a random order in memory (a Fisher-Yates
shuffle) and written. The buckets, read one after the other, are the shuffled table; shards
are equal stretches of it, so their row counts differ by one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Text held by one bucket; a task needs a few times this much memory.
BUCKET_BYTES = 16 << 20


def write_shuffled(
    docs: DataFrame, folder: str, seed: int = 42, bucket_bytes: int = BUCKET_BYTES
) -> None:
    """Write every row of ``docs`` to ``folder``, with its ``bucket`` and ``place`` there.

    Nulls and repeated rows are records like any other: a row's position in its partition takes
    part in the hash, so copies spread too. The same seed gives the same order again as long
    as ``docs`` is read in the same partitions; to repeat a shuffle after that, keep its
    files. Existing columns ``bucket`` and ``place`` are replaced.
    """
    docs = docs.drop("bucket", "place")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(64)
    total = docs.select(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    mixed = F.xxhash64(F.lit(seed), "doc_id", F.monotonically_increasing_id())
    record = F.struct("doc_id", *[c for c in docs.columns if c != "doc_id"])
    scattered = docs.select(
        F.pmod(mixed, F.lit(buckets)).cast("int").alias("bucket"), record.alias("record")
    ).repartitionById(buckets, "bucket")
    shuffled = scattered.groupBy("bucket").agg(
        F.shuffle(F.collect_list("record"), seed).alias("records")
    )
    shuffled.select("bucket", F.posexplode("records").alias("place", "record")).select(
        "bucket", "place", "record.*"
    ).write.parquet(folder)


def read_shards(spark: SparkSession, folder: str, shards: int) -> DataFrame:
    """The shuffled table with each row's ``shard`` and gapless ``slot`` in it."""
    return in_shards(spark.read.parquet(folder), shards)


def in_shards(table: DataFrame, shards: int) -> DataFrame:
    """Rows of the shuffled files with ``shard`` and ``slot`` in place of ``bucket`` and ``place``.

    ``table`` must hold every row, but only the columns that are needed: whoever wants to know
    no more than where each record went never moves the records themselves.
    """
    # One row per bucket: small enough to be summed up in order by one task.
    sizes = table.groupBy("bucket").agg(F.count("*").alias("rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first, total = F.coalesce(F.sum("rows").over(before), F.lit(0)), F.sum("rows").over(everything)
    offsets = sizes.select("bucket", first.alias("first"), total.alias("total")).alias("offsets")
    # Shard k holds positions from ceil(k * total / shards) up to the next shard's first.
    position, total = "(offsets.first + rows.place)", "offsets.total"
    shard = f"cast({position} * {shards} div {total} as int)"
    others = [f"rows.`{c}`" for c in table.columns if c not in ("bucket", "place", "shard", "slot")]
    return table.alias("rows").join(offsets, F.expr("rows.bucket = offsets.bucket")).selectExpr(
        *others, f"{shard} shard", f"{position} - ({shard} * {total} + {shards - 1}) div {shards} slot"
    )
