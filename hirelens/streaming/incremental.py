"""Incremental loads: arriving batch files or crawl fetches merged as they land.

Both loads read their source with Structured Streaming and handle each micro-batch in
``foreachBatch``. Progress lies in the query's checkpoint, so a later call with the same root
takes only what arrived since.

* Listing batches are merged into a :class:`~hirelens.streaming.listing_store.ListingStore`, which
  can keep weekly skill demand current with them.
* Crawl fetches are parsed into compact rows. Each micro-batch then decides the crawl runs it
  touches over all of their fetches and logs their registers under ``log_runs/run_id=R``, where
  a run's latest view replaces its earlier one; the stored table is merged with the log when
  it is read.

Merging is associative, commutative and idempotent, so late batches land as if they had arrived
in order, and a batch that is tried again changes nothing.
"""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import crawl as C
from hirelens.operators import extract as X
from hirelens.operators import merge as G
from hirelens.sources import tables as T
from hirelens.sources.storage import child_folders, lasting_folder, stored_bytes
from hirelens.streaming.listing_store import ListingStore, StoredTrends

# Into how many micro-batches a backlog is cut, about, however many files it has.
BACKLOG_PARTS = 4


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single stored file as a one-file glob."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        escaped = _glob.escape(path)
        return f"{escaped[:-1]}[{escaped[-1]}]"
    return path


class RegisterTable:
    """A stored listings table plus a log of crawl runs, replaced whenever a run is processed again."""

    def __init__(self, spark: SparkSession, root: str, stored_path: str, order):
        self.spark, self.root, self.stored_path, self.order = spark, root, stored_path, order

    def apply_by_run(self, updates: DataFrame, touched_at, runs: DataFrame) -> None:
        """Log registers per crawl run, replacing the entries of every run in ``runs``.

        ``updates`` must hold every row of those runs: a run's whole view
        replaces what an earlier, partial view of it logged. Each run also
        writes one row without an id (and one quarantine row without a reason),
        so its entries are replaced even when its whole view yields no valid or
        no rejected card; readers skip such rows.
        """
        tagged = updates.withColumn("reason", G.rejection_reason(updates)).persist()
        try:
            replace = {"partitionOverwriteMode": "dynamic"}
            rejected = tagged.where(F.col("reason").isNotNull())
            rejected_markers = runs.select(
                "run_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in rejected.schema if f.name != "run_id"]
            ).select(*rejected.columns)
            rejected.unionByName(rejected_markers).write.mode("overwrite").options(**replace).partitionBy(
                "run_id"
            ).parquet(f"{self.root}/quarantine_runs")
            valid = tagged.where(F.col("reason").isNull())
            registers = G.merge_registers(
                G.versioned_updates(valid, touched_at, self.order, keep=("run_id",)), keys=("run_id", "id")
            )
            markers = runs.select(
                "run_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in registers.schema.fields[1:]]
            )
            registers.unionByName(markers).write.mode("overwrite").options(**replace).partitionBy(
                "run_id"
            ).parquet(f"{self.root}/log_runs")
        finally:
            tagged.unpersist()

    def _registers(self) -> DataFrame:
        stored = G.versioned_table(T.ensure_listings_table(self.spark, self.stored_path), self.order)
        logs = [stored]
        if child_folders(self.spark, f"{self.root}/log_runs"):
            runs = self.spark.read.parquet(f"{self.root}/log_runs").where(F.col("id").isNotNull())
            logs.append(runs.drop("run_id").select(*stored.columns))
        return G.merge_registers(*logs)

    def quarantined(self) -> DataFrame | None:
        """Rejected rows with their reason, as of each run's latest view."""
        if not child_folders(self.spark, f"{self.root}/quarantine_runs"):
            return None
        return self.spark.read.parquet(f"{self.root}/quarantine_runs").where(F.col("reason").isNotNull())

    def current(self) -> DataFrame:
        """The merged table: the stored table with every logged run applied."""
        return G.registers_to_listings(self._registers())

    def compact(self, path: str) -> DataFrame:
        """Write the merged table as a new snapshot at ``path`` and return it."""
        self.current().write.parquet(path)
        return T.scan_listings(self.spark, path)


def run_listing_updates_stream(
    spark: SparkSession,
    source: str,
    stored_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    lexicon: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Merge every batch file that landed in ``source`` since the last run into the stored table.

    A micro-batch can touch every bucket, and then rewrites the whole table. So unless
    ``max_files_per_trigger`` is given, each takes files up to a fixed share of the bytes in
    ``source`` and the table: what a run writes then grows with these, not with their product.
    The table and, with a ``lexicon``, its weekly trends are stored after each micro-batch;
    both are returned. ``scraped_at`` of an id becomes the latest arrival time of its valid
    rows. ``stored_path`` is read by the first run only; later ones with the same ``root`` go on
    from there.
    """
    store = ListingStore(spark, root, stored_path)
    trends = None if lexicon is None else StoredTrends(store, lexicon)
    if max_files_per_trigger is None:
        size = stored_bytes(spark, source) + stored_bytes(spark, f"{root}/listings")
        limit = {"maxBytesPerTrigger": max(1, size // BACKLOG_PARTS)}
    else:
        limit = {"maxFilesPerTrigger": max_files_per_trigger}
    stream = spark.readStream.schema(T.LISTING_UPDATES_SCHEMA).options(**limit).parquet(stream_path(spark, source))
    query = (
        stream.writeStream.foreachBatch(lambda batch, epoch: store.apply(epoch, batch, F.col("arrived_at"), trends))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.current(), trends and trends.current()


def _stream_updates(spark: SparkSession, data_dir: str, job: str, lexicon: DataFrame | None = None):
    updates, stored = (T.table_path(data_dir, name) for name in ("listing_updates", "raw_listings"))
    return run_listing_updates_stream(spark, updates, stored, lasting_folder(spark, job, data_dir), lexicon=lexicon)


def stream_listing_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load of listing_updates into the stored listings; the next call resumes."""
    return _stream_updates(spark, data_dir, "listing_stream")[0]


def stream_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly skill demand, kept current as listing batches arrive; the next call resumes."""
    lexicon = T.load_lexicon(spark, T.table_path(data_dir, "skills"))
    return _stream_updates(spark, data_dir, "trend_stream", lexicon)[1]


def _merge_runs(table: RegisterTable, runs: DataFrame) -> None:
    """Decide the given crawl runs over all of their fetches read so far, and log the result."""
    spark, root = table.spark, table.root
    if not child_folders(spark, f"{root}/index_read"):
        return  # details that came before any index page wait for it
    index_read = spark.read.parquet(f"{root}/index_read").join(runs, "run_id", "left_semi").drop("epoch")
    if child_folders(spark, f"{root}/detail_read"):
        detail_read = spark.read.parquet(f"{root}/detail_read").join(runs, "run_id", "left_semi").drop("epoch")
    else:
        detail_read = X.read_detail_pages(spark.createDataFrame([], T.DETAIL_PAGES_SCHEMA))
    enriched = C.crawl_listings(index_read, detail_read, X.cards_of_read_pages(index_read))
    table.apply_by_run(enriched, F.col("fetched_at"), runs)


def run_crawled_pages_stream(
    spark: SparkSession, index_source: str, detail_source: str, stored_path: str, root: str
) -> DataFrame:
    """Extract, enrich and merge listings from index and detail fetches stored since the last run.

    Each new fetch is parsed once into a compact row. A micro-batch of either kind then
    decides the crawl runs it touches over all of their fetches, and each run's log entry
    replaces its earlier one. So attempts, stop pages and descriptions come out right
    however a run's fetches are split into files, and also when its details arrive late.
    Rerunning with the same ``root`` resumes from its checkpoints.
    """
    table = RegisterTable(spark, root, stored_path, G.CARD_ORDER)
    sources = {
        "detail": (detail_source, T.DETAIL_PAGES_SCHEMA, lambda pages: X.read_detail_pages(pages, keep_flagged=True)),
        "index": (index_source, T.INDEX_PAGES_SCHEMA, X.read_index_pages),
    }
    for kind, (source, schema, read) in sources.items():

        def apply(batch: DataFrame, epoch: int, kind=kind, read=read) -> None:
            read(batch).write.mode("overwrite").parquet(f"{root}/{kind}_read/epoch={epoch}")
            _merge_runs(table, batch.select("run_id").distinct())

        stream = spark.readStream.schema(schema).parquet(stream_path(spark, source))
        query = (
            stream.writeStream.foreachBatch(apply)
            .option("checkpointLocation", f"{root}/checkpoint_{kind}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return table.current()


def stream_crawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental crawl load of newly stored index and detail pages into the stored listings table."""
    return run_crawled_pages_stream(
        spark,
        T.table_path(data_dir, "index_pages"),
        T.table_path(data_dir, "detail_pages"),
        T.table_path(data_dir, "raw_listings"),
        lasting_folder(spark, "crawl_stream", data_dir),
    )
