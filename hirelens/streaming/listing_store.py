"""The stored listings table and its weekly trends, kept current batch by batch.

The table lies in buckets by listing id. A micro-batch rewrites only the buckets that its ids fall
into, each into the one of its two slots that is not in use. ``heads``, written last, says which
slots hold the table. So a reader or a batch that is tried again always finds the table as the
last finished batch left it, and what a batch has superseded is overwritten by a later one: the
store never holds more than two versions of a bucket.

Rows keep the version that wrote each of their fields (see :mod:`hirelens.operators.merge`). A late
batch therefore merges as if it had come in order, and a repeated one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from hirelens.operators import merge as G
from hirelens.operators.marts import listing_facts, weekly_trends
from hirelens.operators.staging import stage_listings
from hirelens.sources.storage import path_exists
from hirelens.sources.tables import LISTINGS_SCHEMA, ensure_listings_table

FIRST = -1  # the epoch of the table before any batch


class ListingStore:
    """Stored listings under ``root``, begun from the table at ``stored_path``.

    ``buckets`` is fixed by the first call; a bucket should fit into one task.
    """

    def __init__(self, spark: SparkSession, root: str, stored_path: str, buckets: int = 32):
        self.spark, self.root = spark, root
        rows = G.versioned_table(spark.createDataFrame([], LISTINGS_SCHEMA)).schema
        self.schema = rows.add("bucket", IntegerType()).add("slot", IntegerType())
        if not path_exists(spark, f"{root}/heads"):
            registers = G.versioned_table(ensure_listings_table(spark, stored_path))
            self._write(self._placed(registers, buckets), [0] * buckets)
            self._commit(FIRST, [0] * buckets)

    @staticmethod
    def _placed(registers: DataFrame, buckets: int) -> DataFrame:
        """Rows with their bucket, each bucket in one task."""
        return registers.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")).repartition("bucket")

    def _write(self, placed: DataFrame, slots: list[int]) -> None:
        placed.withColumn("slot", F.get(F.lit(slots), F.col("bucket"))).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("bucket", "slot").parquet(f"{self.root}/listings")

    def _commit(self, epoch: int, slots: list[int]) -> None:
        head = self.spark.createDataFrame([(epoch, slots)], "epoch long, slots array<int>")
        head.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/heads/turn={epoch % 2}")

    def head(self, before: int | None = None) -> tuple[int, list[int]]:
        """The last finished batch (before another) and the slot of each bucket after it."""
        heads = self.spark.read.schema("epoch long, slots array<int>, turn int").parquet(f"{self.root}/heads")
        rows = [row for row in heads.collect() if before is None or row.epoch < before]  # two at most
        last = max(rows, key=lambda row: row.epoch)
        return last.epoch, last.slots

    def _registers(self, slots: list[int]) -> DataFrame:
        in_use = F.col("slot") == F.get(F.lit(slots), F.col("bucket"))
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/listings").where(in_use)

    def apply(self, epoch: int, updates: DataFrame, touched_at: Column, trends: StoredTrends | None = None) -> None:
        """Merge one micro-batch into the table; rows it would refuse go to quarantine with a reason."""
        last, slots = self.head(before=epoch)
        tagged = updates.withColumn("reason", G.rejection_reason(updates)).persist()
        try:
            tagged.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{self.root}/quarantine/epoch={epoch}")
            valid = tagged.where("reason IS NULL")
            hit = F.pmod(F.xxhash64("id"), F.lit(len(slots))).cast("int")
            touched = {row[0] for row in valid.select(hit).distinct().collect()}  # no more than buckets
            after = [1 - slot if bucket in touched else slot for bucket, slot in enumerate(slots)]
            if touched:
                before = self._registers(slots).where(F.col("bucket").isin(touched)).drop("bucket", "slot")
                # One row per id, so that no bucket gets all the rows of an id that is updated often.
                batch = G.merge_registers(G.versioned_updates(valid, touched_at))
                # Merged where the buckets are written, so the table is shuffled once.
                placed = self._placed(before.unionByName(batch), len(slots))
                self._write(G.merge_registers(placed, keys=("bucket", "id")), after)
            if trends is not None:
                ids = valid.select("id").distinct()
                old, new = (self._registers(s).join(ids, "id", "left_semi") for s in (slots, after))
                trends.replace(epoch, last, *map(G.registers_to_listings, (old, new)))
            self._commit(epoch, after)
        finally:
            tagged.unpersist()

    def current(self) -> DataFrame:
        """The stored listings after the last finished batch."""
        return G.registers_to_listings(self._registers(self.head()[1]))

    def quarantined(self) -> DataFrame | None:
        """Refused rows with their reason, or None before the first batch."""
        folder = f"{self.root}/quarantine"
        return self.spark.read.parquet(folder).drop("epoch") if path_exists(self.spark, folder) else None


class StoredTrends:
    """Listings per Monday week and skill of a :class:`ListingStore`, stored after every batch.

    Listings that a batch touches leave with their old weeks and skills and enter with their new
    ones; no other listing is read. Trends belong to one state of the lexicon: after an edit
    they are counted afresh from the stored listings, once.
    """

    def __init__(self, store: ListingStore, lexicon: DataFrame):
        self.store, self.lexicon = store, lexicon
        state = lexicon.select(F.count("*"), F.sum(F.xxhash64("skill", "category").cast("decimal(38,0)"))).first()
        self.folder = f"{store.root}/trends/lexicon={state[0]}_{state[1] or 0}"
        last, _ = store.head()
        # The lexicon may have been edited for a while: then the last batch is missing here.
        if not path_exists(store.spark, f"{self.folder}/epoch={last}"):
            self._write(last, self._count(store.current()))

    def _count(self, listings: DataFrame) -> DataFrame:
        return weekly_trends(listing_facts(stage_listings(listings), self.lexicon))

    def _write(self, epoch: int, trends: DataFrame) -> None:
        trends.write.mode("overwrite").parquet(f"{self.folder}/epoch={epoch}")

    def replace(self, epoch: int, last: int, old: DataFrame, new: DataFrame) -> None:
        """The trends after a batch, from those before it and its listings before and after."""
        leaving = self._count(old).withColumn("listing_count", -F.col("listing_count"))
        parts = self._read(last).unionByName(leaving).unionByName(self._count(new))
        sums = parts.groupBy("week_start", "skill", "skill_category").agg(F.sum("listing_count").alias("listing_count"))
        self._write(epoch, sums.where("listing_count <> 0"))

    def _read(self, epoch: int) -> DataFrame:
        return self.store.spark.read.parquet(f"{self.folder}/epoch={epoch}")

    def current(self) -> DataFrame:
        """One row per week, skill and category, after the last finished batch."""
        return self._read(self.store.head()[0])
