"""Skill tagging: find every lexicon term in a listing's description as a whole word.

A term can only occur where its first word stands as a whole word. So each description gives,
where it is read, a short stretch of text for every word that may begin a term: as many
characters as the longest term has, and one more. These stretches are joined with the
terms by their first word and compared there. Neither descriptions nor the words that begin
no term ever leave the scan, and the lexicon stays a table, however long it is.

Per listing this gives an array of ``(skill, skill_category)`` structs with one entry per
matching lexicon row, so a repeated lexicon row gives repeated entries, exactly as a join
against the lexicon would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import WORD_CHAR, pattern_around_term

NON_WORD = WORD_CHAR.replace("[", "[^", 1)
# A word, or the one character that a term without a leading word begins with.
LEADING = f"(?s)^({WORD_CHAR}+|.)"
# Bits of the table that tells words that begin a term from most others.
SIEVE_BITS = 1 << 15


def _fold(word: Column) -> Column:
    """Case fold of one word that joins all words a ``(?iu)`` pattern treats as equal.

    Upper case first unites the variants of s, k and sigma. The capital sharp s and the
    dotted capital I, whose lower case carries a combining dot, need help.
    """
    return F.replace(F.lower(F.upper(F.replace(word, F.lit("ẞ"), F.lit("ß")))), F.lit("̇"), F.lit(""))


def _terms(lexicon: DataFrame, boundary: str) -> DataFrame:
    """Each distinct lexicon row with its first word, its number of copies and its pattern.

    A term that is one word needs no pattern.
    """
    rows = lexicon.where(F.length("skill") > 0).groupBy("skill", F.col("category").alias("skill_category"))
    first = F.regexp_extract("skill", LEADING, 1)
    one_word = F.regexp_like("skill", F.lit(f"^{WORD_CHAR}+$"))
    return rows.agg(F.count(F.lit(1)).cast("int").alias("copies")).select(
        _fold(first).alias("token"),
        F.struct("skill", "skill_category", "copies").alias("term"),
        F.when(~one_word, F.concat(F.lit("^"), pattern_around_term(F.col("skill"), boundary))).alias("pattern"),
    )


def _slot(token: Column, more: bool = False) -> Column:
    """The bit of a folded first word; ``more`` gives another one, for terms that go on after it."""
    return F.pmod(F.xxhash64(token, F.lit(more)), F.lit(SIEVE_BITS)).cast("int")


def _sieve(lexicon: DataFrame) -> Column:
    """SIEVE_BITS bits as an array of longs: those of the terms' first words are set."""
    first = F.regexp_extract("skill", LEADING, 1)
    # A lone symbol needs what stands around it, too.
    more = (F.length(first) < F.length("skill")) | ~first.rlike(WORD_CHAR)
    goes_on = F.when(more, _slot(_fold(first), more=True))
    slots = lexicon.where(F.length("skill") > 0).agg(
        F.array_union(F.collect_set(_slot(_fold(first))), F.collect_set(goes_on)).alias("slots")
    )
    words = f"""transform(sequence(0, {SIEVE_BITS // 64 - 1}), word ->
        aggregate(filter(slots, slot -> slot div 64 = word), 0L, (bits, slot) -> bits | shiftleft(1L, slot % 64)))"""
    return slots.select(F.expr(words)).scalar()


def _is_set(sieve: Column, slot: Column) -> Column:
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63))
    return F.get(sieve, F.shiftright(slot, 6)).bitwiseAND(bit) != 0


def _tokens(text: Column, boundary: str) -> Column:
    """The distinct words of a text as written, and for symbol terms its other characters."""
    words = F.split(text, f"{NON_WORD}+")
    if boundary == "symbol":
        words = F.concat(words, F.split(F.regexp_replace(text, WORD_CHAR, ""), ""))
    return F.array_distinct(words)


def _stretches(keyed: DataFrame, lexicon: DataFrame, boundary: str) -> DataFrame:
    """Words of each text that begin a term, and stretches around those whose term goes on.

    A stretch is long enough for any term, and no word character stands right before it. A few
    others may be among them. ``keyed`` has the columns ``_key`` and ``text``; repeats within
    a text are left out.
    """
    sieve, word = _sieve(lexicon), F.col("word")
    # Words are looked up as rows: Spark compiles that, but interprets functions over arrays.
    words = explode_rows(keyed, _tokens(F.col("text"), boundary), "word", "_key", "text")
    begun = words.where((word != "") & _is_set(sieve, _slot(_fold(word))))
    longest = lexicon.agg(F.coalesce(F.max(F.length("skill")), F.lit(0)).cast("string")).scalar()
    # The word comes first in the pattern: most places fail there, at the least cost.
    around = F.concat(F.lit("(?s)(?=\\Q"), word, F.lit(f"\\E)(?<!{WORD_CHAR})(?=(..{{0,"), longest, F.lit("}))"))
    goes_on = _is_set(sieve, _slot(_fold(word), more=True))
    longer = F.when(goes_on, F.regexp_extract_all("text", around, F.lit(1))).otherwise(F.array())
    alone = F.when(word.rlike(WORD_CHAR), F.array(word)).otherwise(F.array()) if boundary == "symbol" else F.array(word)
    return explode_rows(begun, F.array_union(alone, longer), "stretch", "_key")


def tag_listings(
    listings: DataFrame,
    lexicon: DataFrame,
    boundary: str = "word",
    description_col: str = "description_raw",
    key_col: str = "id",
) -> DataFrame:
    """Add a ``skills`` array of matching lexicon rows to each listing.

    A null description matches nothing, nor does an empty or null term.
    """
    keyed = listings.select(F.col(key_col).alias("_key"), F.col(description_col).alias("text"))
    word = F.regexp_extract("stretch", LEADING, 1)
    # Folding can lengthen a word (sharp s); equal words have equal lengths.
    same_word = F.col("pattern").isNull() & (F.length(word) == F.length("term.skill"))
    mentioned = (
        _stretches(keyed, lexicon, boundary)
        .withColumn("token", _fold(word))
        .join(_terms(lexicon, boundary), "token")
        .where(same_word | F.regexp_like("stretch", F.col("pattern")))
        .groupBy("_key")
        .agg(F.collect_set("term").alias("_terms"))
    )
    mentions = F.transform(
        "_terms", lambda term: F.array_repeat(F.struct(term["skill"], term["skill_category"]), term["copies"])
    )
    skills = F.coalesce(F.flatten(mentions), F.array()).cast("array<struct<skill:string,skill_category:string>>")
    return (
        listings.join(mentioned, F.col(key_col) == F.col("_key"), "left")
        .withColumn("skills", skills)
        .drop("_key", "_terms")
    )


def explode_rows(df: DataFrame, array_col, name: str, *keep) -> DataFrame:
    """One row per element of an array column, keeping ``keep`` columns.

    ``explode`` would make the optimizer add ``size(array) > 0`` below the
    generator, where it recomputes the array's (regex-heavy) expression; an
    outer explode and a filter on the element compute it once.
    """
    return df.select(*keep, F.explode_outer(array_col).alias(name)).where(F.col(name).isNotNull())


def mentions_from_tags(tagged: DataFrame) -> DataFrame:
    """One row per (listing, matching lexicon row)."""
    renamed = tagged.select(
        F.col("id").alias("listing_id"), "date_posted", F.col("category").alias("listing_category"), "skills"
    )
    return explode_rows(renamed, "skills", "m", "listing_id", "date_posted", "listing_category").select(
        "listing_id", "date_posted", "listing_category", "m.skill", "m.skill_category"
    )


def match_skills(staged: DataFrame, lexicon: DataFrame, boundary: str = "word") -> DataFrame:
    """Mentions: a row for each lexicon term found in a staged listing's description.

    Case-insensitive (Unicode), literal and whole-word. Only the description is
    searched. ``boundary="symbol"`` lets terms that begin or end with a symbol
    (``C#``) match when no word character touches them.
    """
    described = staged.where(F.col("description_raw").isNotNull()).select(
        "id", "date_posted", "category", "description_raw"
    )
    return mentions_from_tags(tag_listings(described, lexicon, boundary))
