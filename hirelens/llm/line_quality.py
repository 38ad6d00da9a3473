"""Quality rules: word counts, repetition, and lines that a host repeats across documents.

Everything is built from Spark's own functions. A line that many of a host's documents hold,
or more than a set share of them, is boilerplate: it stays in the first document that has it
and is removed from the others, and a document that this leaves nearly empty is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.sources.storage import run_folder

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# A window of this many words that occurs again marks its words as repeated.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# A line is boilerplate if this many of its host's distinct texts hold it, however large the
# host; on smaller hosts also if more than this share of them do, and at least a few.
MANY_LINE_TEXTS = 50
MAX_LINE_PERCENT = 1
FEW_LINE_TEXTS = 3
# A document is rejected if less than this percentage is left without its boilerplate.
MIN_LEFT_PERCENT = 20


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case, its white space normalised."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, SPACE, " "))))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def text_features(docs: DataFrame) -> DataFrame:
    """Per row: word counts, repetition and the hashes and lengths of its lines.

    ``n_repeat_words`` counts the words inside 5-word windows that occur at least twice.
    Windows are compared by 64-bit hash: sorted hashes show whether any repeat, and only
    texts where some do are sorted together with their positions.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").alias("host"),
        F.xxhash64("text").alias("text_hash"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("words"),
        _lines(text).alias("lines"),
    )
    windows = words.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", line_hash).alias("line_hashes"),
        F.transform("lines", lambda line: F.length(line)).alias("line_chars"),
        F.when(
            F.size("words") > WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - WINDOW),
                lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))),
            ),
        ).alias("windows"),
    ).drop("words", "lines")
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda hash, at: F.struct(hash.alias("hash"), at.alias("at")))),
        ),
    ).drop("windows")

    def repeats(item: Column, k: Column) -> Column:
        beside = (F.get("ordered", k - 1)["hash"], F.get("ordered", k + 1)["hash"])
        return F.coalesce(beside[0] == item["hash"], F.lit(False)) | F.coalesce(
            beside[1] == item["hash"], F.lit(False)
        )

    places = ordered.withColumn(
        "places", F.sort_array(F.transform(F.filter("ordered", repeats), lambda item: item["at"]))
    ).drop("ordered")
    # Each window adds its words up to the start of the next repeated window.
    covered = F.aggregate(
        F.transform(
            "places",
            lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get("places", k + 1) - at, F.lit(WINDOW))),
        ),
        F.lit(0).cast("long"),
        lambda total, own: total + own,
    )
    return places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("places")


def _order() -> Column:
    """Documents keep a line in order of their ids; those without one come last, and together."""
    return F.coalesce("doc_id", F.lit((1 << 63) - 1))


def boilerplate_lines(features: DataFrame) -> DataFrame:
    """host, line and ``first_id``, the smallest id of a document with it, per boilerplate line.

    Equal texts count as one document, so copies alone never make a line boilerplate. A null
    host is a host of its own.
    """
    texts = features.groupBy("host", "text_hash").agg(
        F.min(_order()).alias("id"), F.first("line_hashes").alias("line_hashes")
    )
    per_host = texts.groupBy("host").agg(F.count("*").alias("texts"))
    lines = texts.select("host", "id", F.explode(F.array_distinct("line_hashes")).alias("line"))
    held = lines.groupBy("host", "line").agg(F.count("*").alias("held"), F.min("id").alias("first_id"))
    return (
        held.filter(F.col("held") >= FEW_LINE_TEXTS)
        .join(per_host.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
        .filter(
            (F.col("held") >= MANY_LINE_TEXTS)
            | (F.col("held") * 100 > F.col("texts") * MAX_LINE_PERCENT)
        )
        .select("host", "line", "first_id")
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """The measures and the verdict per row of ``docs`` (doc_id, text, source).

    Returns ``row`` (a row number of its own), doc_id, text_hash, host, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, removed_lines (hashes of the lines to cut) and
    kept. A null text has no words and fails. A boilerplate line stays in the document with the
    smallest id that has it; rows that repeat an id count as one document there.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line_quality")
    text_features(docs).write.parquet(folder)
    features = spark.read.parquet(folder)
    lines = features.select(
        "row", _order().alias("id"), F.col("host").alias("of"), F.inline(F.arrays_zip("line_hashes", "line_chars"))
    )
    cut = (
        lines.join(
            boilerplate_lines(features),
            F.col("of").eqNullSafe(F.col("host")) & (F.col("line_hashes") == F.col("line")),
        )
        .filter("id <> first_id")
        .groupBy("row")
        .agg(F.sum("line_chars").alias("cut_chars"), F.collect_set("line").alias("removed_lines"))
    )
    chars = F.aggregate("line_chars", F.lit(0).cast("long"), lambda total, own: total + own)
    left = chars - F.coalesce("cut_chars", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )
    return features.join(cut, "row", "left").select(
        "row",
        "doc_id",
        "text_hash",
        "host",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        "removed_lines",
        (~failed & (left * 100 >= chars * MIN_LEFT_PERCENT)).alias("kept"),
    )


def keep_good_text(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, without the boilerplate lines other documents keep.

    Rows that repeat both id and text share the verdict of the first of them.
    """
    verdicts = judge_quality(docs).filter("kept").groupBy("doc_id", "text_hash").agg(
        F.min_by("removed_lines", "row").alias("removed_lines")
    )
    rows, of = docs.alias("docs"), verdicts.alias("verdict")
    same = F.expr("docs.doc_id <=> verdict.doc_id AND xxhash64(docs.text) = verdict.text_hash")
    removed = F.col("verdict.removed_lines")
    lines = F.filter(F.split("docs.text", "\n"), lambda line: ~F.array_contains(removed, line_hash(line)))
    text = F.when(removed.isNull(), F.col("docs.text")).otherwise(F.array_join(lines, "\n")).alias("text")
    return rows.join(of, same).select(*[text if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns])
