"""How listings change over time: their versions, their life on the board, and repeated ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import parse_update_date, py_strip
from hirelens.operators.matching import explode_rows
from hirelens.sources.tables import LISTING_VALUE_COLUMNS


def listing_versions(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Every version of every listing, as valid update rows are committed batch by batch.

    A batch makes a version if it creates the listing or leaves any field different; what a
    batch changes and changes back makes none. ``valid_from`` is the batch that made a version
    (null for the stored row), ``valid_to`` the one that made the next (null for the current one).

    All steps share one shuffle and one sort by id, batch and seq. A listing's rows are read as
    a stream that spills, so a listing that most batches touch needs time but no memory.
    """
    values = [parse_update_date(F.col(c)).alias(c) if c == "date_posted" else F.col(c) for c in LISTING_VALUE_COLUMNS]
    first = stored.select(
        "id", F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("int").alias("seq"), *LISTING_VALUE_COLUMNS
    )
    rows = first.unionByName(valid.select("id", "batch_id", "seq", *values))
    in_order = Window.partitionBy("id").orderBy("batch_id", "seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A null never erases a value.
    fields = F.struct(*[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in LISTING_VALUE_COLUMNS])
    batch = F.struct("batch_id")
    commits = rows.select(
        "id", "batch_id", "seq", fields.alias("fields"), F.lead(batch).over(in_order).eqNullSafe(batch).alias("goes_on")
    ).where(~F.col("goes_on"))
    same = F.lag("fields").over(in_order).eqNullSafe(F.col("fields"))
    return commits.withColumn("same", same).where(~F.col("same")).select(
        "id",
        F.row_number().over(in_order).alias("version"),
        F.col("batch_id").alias("valid_from"),
        F.lead("batch_id").over(in_order).alias("valid_to"),
        "fields.*",
    )


def listings_after_batch(versions: DataFrame, batch_id: int | None) -> DataFrame:
    """The listings as they stood after a batch was committed (None: before the first one)."""
    if batch_id is None:
        there = F.col("valid_from").isNull()
    else:
        made = F.col("valid_from").isNull() | (F.col("valid_from") <= batch_id)
        there = made & (F.col("valid_to").isNull() | (F.col("valid_to") > batch_id))
    return versions.where(there).select("id", *LISTING_VALUE_COLUMNS)


def listing_lifetimes(pages: DataFrame) -> DataFrame:
    """When each ad was first and last seen on index pages, in how many runs, and if it is still up.

    ``pages`` holds the fetch that counts for each run and URL: its ``slug``, ``run_id``,
    ``fetched_at``, ``blocked`` and the distinct ``ids`` that it shows. An ad is listed if the
    latest run of any slug that ever showed it shows it there. If not, and one of these runs has
    a blocked page without cards, nobody can tell: ``listed`` is null.
    """
    hidden = F.bool_or(F.col("blocked") & (F.size("ids") == 0))
    runs = pages.groupBy("slug", "run_id").agg(F.max("fetched_at").alias("newest"), hidden.alias("hidden"))
    latest = runs.groupBy("slug").agg(
        F.max_by(F.struct("run_id", "hidden"), F.struct("newest", "run_id")).alias("latest")
    )
    shown = explode_rows(pages, "ids", "id", "slug", "run_id", "fetched_at").join(latest, "slug")
    per_run = shown.groupBy("id", "run_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.bool_or(F.col("run_id") == F.col("latest.run_id")).alias("up"),
        F.bool_or("latest.hidden").alias("hidden"),
    )
    listed = F.when(F.bool_or("up"), True).when(~F.bool_or("hidden"), False)
    return per_run.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("*").alias("runs"),
        listed.alias("listed"),
    )


def job_openings(staged: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Jobs counted once, however often they are advertised under new ids.

    Listings with the same company and title, apart from case and outer white space, are one
    opening as long as each was posted at most ``max_gap_days`` after the one before. Listings
    without a date, a company or a title are left out.

    Listings are first counted per day, so the window has a row per day on which a job was
    posted, even for a recruiter with a third of all listings.
    """
    job = [F.lower(py_strip(F.col(c))).alias(c) for c in ("company", "title")]
    days = (
        staged.select(*job, "date_posted", "id")
        .where("company != '' AND title != '' AND date_posted IS NOT NULL")
        .groupBy("company", "title", "date_posted")
        .agg(F.count("*").alias("postings"), F.max("id").alias("newest_id"))
    )
    in_order = Window.partitionBy("company", "title").orderBy("date_posted")
    gap = F.date_diff("date_posted", F.lag("date_posted").over(in_order))
    numbered = days.withColumn("opens", (gap > max_gap_days).cast("int")).withColumn(
        "opening", F.coalesce(F.sum("opens").over(in_order), F.lit(0))
    )
    return numbered.groupBy("company", "title", "opening").agg(
        F.min("date_posted").alias("first_posted"),
        F.max("date_posted").alias("last_posted"),
        F.sum("postings").alias("postings"),
        F.max_by("newest_id", "date_posted").alias("newest_id"),
    ).drop("opening")
