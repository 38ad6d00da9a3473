"""Terms that listings use like skills but the lexicon lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import LINE_BREAK, SPACE_CLASS, WORD_CHAR
from hirelens.operators.matching import explode_rows
from hirelens.sources.storage import run_folder

# Punctuation that does not belong to a word when it stands at either end.
OUTER = """,.;:!?()[]"'"""

# Every run of one to three words of each line, with the words around it ('' at a line's ends).
PHRASES = """flatten(transform(lines, words -> flatten(transform(sequence(1, size(words)), i ->
    transform(sequence(i, least(i + 2, size(words))), j -> named_struct(
        'before', IF(i > 1, words[i - 2], ''),
        'phrase', array_join(slice(words, i, j - i + 1), ' '),
        'after', IF(j < size(words), words[j], '')))))))"""


def _words(line: Column) -> Column:
    trimmed = F.transform(F.split(line, f"{SPACE_CLASS}+"), lambda w: F.btrim(w, F.lit(OUTER)))
    return F.filter(trimmed, lambda w: w.rlike(WORD_CHAR))


def _lines(text: Column) -> Column:
    """The words of each line that has any, in lower case."""
    return F.filter(F.transform(F.split(F.lower(text), LINE_BREAK), _words), lambda words: F.size(words) > 0)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def suggest_skills(staged: DataFrame, lexicon: DataFrame, min_listings: int = 2) -> DataFrame:
    """Phrases of one to three words that mostly stand where skills stand.

    The words before and after a phrase are its frame. In a skill frame, more than half of all
    phrases are skills of the lexicon. ``skill_like_count`` counts listings that have the phrase
    in such a frame; it must reach ``min_listings`` and be more than half of ``listing_count``,
    the listings that have the phrase at all.

    Phrases are found anew where listings are read, in each of three passes. All phrases of a
    corpus are many times its size, so they only ever stand on the left of outer and semi joins,
    which Spark never broadcasts. Skill frames and candidate phrases are written out in between:
    Spark then knows how few they are, and no other phrase is shuffled.
    """
    known = lexicon.select(F.array_join(F.flatten(_lines(F.col("skill"))), " ").alias("phrase"))
    known = known.where("phrase != ''").distinct().withColumn("known", F.lit(True))
    listings = staged.select("id", _lines(F.col("description_raw")).alias("lines")).select("id", F.expr(PHRASES).alias("phrases"))
    found = explode_rows(listings, "phrases", "p", "id").select("id", "p.*")
    frames = found.join(known, "phrase", "left").groupBy("before", "after").agg(
        F.count("known").alias("skills"), F.count("*").alias("phrases")
    )
    folder = run_folder(staged.sparkSession, "suggestions")
    skill_frames = _stored(frames.where("2 * skills > phrases").select("before", "after"), f"{folder}/frames")
    skill_like = (
        found.join(skill_frames, ["before", "after"], "left_semi")
        .join(known, "phrase", "left_anti")
        .select("phrase", "id")
        .distinct()
        .groupBy("phrase")
        .agg(F.count("*").alias("skill_like_count"))
        .where(F.col("skill_like_count") >= min_listings)
    )
    skill_like = _stored(skill_like, f"{folder}/skill_like")
    held = explode_rows(listings, F.expr("array_distinct(phrases.phrase)"), "phrase")
    counts = held.join(skill_like, "phrase", "left_semi").groupBy("phrase").agg(F.count("*").alias("listing_count"))
    return counts.join(skill_like, "phrase").where("2 * skill_like_count > listing_count").select(
        "phrase", "listing_count", "skill_like_count"
    )
