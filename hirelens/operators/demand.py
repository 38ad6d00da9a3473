"""What skill demand says to people: clusters, what to learn next, what rises, and lexicon audits.

All of it starts from the per-listing facts of :func:`hirelens.operators.marts.listing_facts`.
Counts are combined where listings are read; what follows has a row per skill, pair of
skills or week, so the lexicon and the calendar bound its size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.exact import WHOLE, quotient, whole_part_of_sum
from hirelens.functions.text import WORD_CHAR, py_strip, week_start
from hirelens.operators.matching import explode_rows
from hirelens.operators.reports import ranked
from hirelens.operators.staging import filter_date_range
from hirelens.sources.storage import checkpoint_root


def asked_for(skills: Column) -> Column:
    """The distinct skills of a listing in lower case, sorted."""
    return F.array_sort(F.array_distinct(F.transform(skills, lambda m: F.lower(m["skill"]))))


def companions(facts: DataFrame, listings: Column, min_common: int = 2) -> DataFrame:
    """Each skill's closest companion: the one it is mentioned with most beyond chance.

    Affinity is n * c / (a * b): a and b of ``listings`` n listings mention each skill, c both.
    Only pairs with ``min_common`` common listings and an affinity above 1 count; exact ties
    go to the first companion in binary order. One row per skill mentioned, with nulls where
    it has no such pair.
    """
    sets = facts.select(asked_for(F.col("skills")).alias("s"))
    counts = explode_rows(sets, "s", "skill").groupBy("skill").agg(F.count("*").alias("n"))
    firsts = sets.select("s", F.posexplode_outer("s").alias("i", "a")).where("a IS NOT NULL")
    later = F.expr("slice(s, i + 2, greatest(size(s) - i - 1, 0))")
    pairs = explode_rows(firsts, later, "b", "a").groupBy("a", "b").agg(F.count("*").alias("common"))
    pairs = pairs.where(F.col("common") >= min_common)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "common"))
    own, other = counts.select(F.col("skill").alias("a"), F.col("n").alias("n_a")), counts.select(
        F.col("skill").alias("b"), F.col("n").alias("n_b")
    )
    measured = both.join(own, "a").join(other, "b").withColumn("listings", listings)
    top, bottom = (f"cast({x} AS {WHOLE}) * {y}" for x, y in (("listings", "common"), ("n_a", "n_b")))
    # For one skill, affinities compare as common / n_b; 25 digits tell any two such fractions apart.
    nearness = F.expr(quotient(f"common * cast(1e25 AS {WHOLE})", "n_b"))
    best = measured.where(f"{top} > {bottom}").groupBy(F.col("a").alias("skill")).agg(
        F.min(
            F.struct((-nearness).alias("nearness"), F.col("b"), F.expr(f"double({top}) / double({bottom})").alias("affinity"))
        ).alias("best")
    )
    return counts.join(best, "skill", "left").select(
        "skill", F.col("best.b").alias("companion"), F.col("best.affinity").alias("affinity")
    )


def clusters(links: DataFrame) -> DataFrame:
    """Groups of skills that chains of skill-companion links connect, named by their first skill.

    Following companions always ends in two skills that chose each other. Every skill points
    at its companion, the first of such a pair at itself; then all pointers are doubled until
    they stand still, so the number of steps grows with the logarithm of the longest chain.
    """
    checkpoint_root(links.sparkSession)
    back = links.select(F.col("skill").alias("companion"), F.col("companion").alias("chosen_by_it"))
    first_of_two = (F.col("chosen_by_it") == F.col("skill")) & (F.col("skill") < F.col("companion"))
    pointers = links.join(back, "companion", "left").select(
        "skill", F.when(F.col("companion").isNull() | first_of_two, F.col("skill")).otherwise(F.col("companion")).alias("to")
    ).checkpoint()
    while True:
        further = pointers.select(F.col("skill").alias("to"), F.col("to").alias("end"))
        doubled = pointers.join(further, "to").select("skill", F.col("end").alias("to"), (F.col("end") != F.col("to")).alias("moved"))
        doubled = doubled.checkpoint()
        if not doubled.where("moved").limit(1).count():
            break
        pointers = doubled.drop("moved")
    names = pointers.groupBy("to").agg(F.min("skill").alias("cluster"), F.count("*").alias("cluster_size"))
    return pointers.join(names, "to").select("skill", "cluster", "cluster_size")


def skill_clusters(facts: DataFrame, listings: Column) -> DataFrame:
    """Every skill mentioned, its cluster, its companion and their affinity."""
    links = companions(facts, listings).checkpoint()
    return clusters(links).join(links, "skill").select("skill", "cluster", "cluster_size", "companion", "affinity")


def next_skills(facts: DataFrame, known: list[str]) -> DataFrame:
    """For someone who knows some skills, how many more listings each further skill would open.

    A listing is open to those who know every skill it asks for. Skills compare without case.
    Every skill that is not known and asked for somewhere has a row.
    """
    known_too = F.array(*[F.lower(F.lit(skill)) for skill in known]).cast("array<string>")
    missing = facts.select(F.array_except(asked_for(F.col("skills")), known_too).alias("missing"))
    each = explode_rows(missing, "missing", "skill", F.size("missing").alias("lacking"))
    counts = each.groupBy("skill").agg(
        F.count_if(F.col("lacking") == 1).alias("opened_listings"), F.count("*").alias("asking_listings")
    )
    order = [F.col("opened_listings").desc(), F.col("asking_listings").desc(), F.col("skill").asc()]
    return ranked(counts, order, None).select("rank", "skill", "opened_listings", "asking_listings")


def rising_skills(facts: DataFrame, described: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """The trend of each skill's weekly share of listings, over weeks starting in [lo, hi].

    ``described`` holds the listings that could mention skills. ``weekly_change`` is the slope of
    the least-squares line of the share over time in weeks: a week without a mention counts 0,
    a week without listings is left out but keeps its place in time. It is exact until it is
    rounded (half-up, 6 decimals), and null if there is only one week.
    """
    dated = described.select(week_start(F.col("date_posted")).alias("week_start"))
    weeks = filter_date_range(dated, "week_start", lo, hi).groupBy("week_start").agg(F.count("*").alias("listings"))
    weeks = weeks.withColumn("t", F.expr("datediff(week_start, DATE'1970-01-05') div 7"))
    line = weeks.agg(F.struct(F.count("*").alias("k"), F.sum("t").alias("t"), F.sum(F.col("t") * F.col("t")).alias("tt")))
    rows = explode_rows(facts, F.array_distinct("skills"), "m", "week_start").select("week_start", "m.skill", "m.skill_category")
    counts = rows.groupBy("week_start", "skill", "skill_category").agg(F.count("*").alias("n")).join(weeks, "week_start")
    # The slope times a million is the sum of up / listings, divided by spread.
    up = f"cast(2000000 * (line.k * t - line.t) AS {WHOLE}) * n"
    measured = counts.withColumn("line", line.scalar()).withColumn("up", F.expr(f"cast({up} AS {WHOLE})"))
    spread = F.expr("line.k * line.tt - line.t * line.t").alias("spread")

    def parts(sign: str, name: str) -> list[Column]:
        rest = f"bigint(pmod({sign}up, cast(listings AS {WHOLE})))"
        whole = F.expr(f"cast(({sign}up - {rest}) / listings AS {WHOLE})")
        fraction = F.expr(f"IF({rest} > 0, named_struct('rest', {rest}, 'n', listings), NULL)")
        return [F.sum(whole).cast(WHOLE).alias(f"{name}_whole"), F.collect_list(fraction).alias(f"{name}_rests")]

    sums = measured.groupBy("skill", "skill_category", spread).agg(
        F.sum("n").alias("listing_count"), *parts("", "up"), *parts("-", "down")
    )

    def rounded(name: str) -> str:
        whole = f"{name}_whole + {whole_part_of_sum(f'{name}_rests')}"
        return quotient(f"{whole} + spread", "2 * spread")

    # Rounded away from zero at the half, like any decimal.
    rises = f"up_whole + {whole_part_of_sum('up_rests')} >= 0"
    millionths = F.expr(f"CASE WHEN spread > 0 THEN IF({rises}, {rounded('up')}, -{rounded('down')}) END")
    change = (millionths.cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast("decimal(9,6)")
    trend = F.expr("CASE WHEN weekly_change > 0 THEN 'rising' WHEN weekly_change < 0 THEN 'declining' WHEN weekly_change = 0 THEN 'steady' END")
    return sums.withColumn("weekly_change", change).select(
        "skill", "skill_category", "listing_count", "weekly_change", trend.alias("trend")
    )


def lexicon_audit(facts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per distinct lexicon row: its copies, clashes, and whether and how often it matches.

    ``categories`` counts those under which exactly this skill stands, null as one; ``variants``
    counts other skills that differ only in case or in white space around them. A skill that does not
    begin and end with a word character can never match. Nothing is dropped or corrected.
    """
    rows = lexicon.groupBy("skill", "category").agg(F.count("*").alias("copies"))
    folded = F.lower(py_strip(F.col("skill")))
    same = rows.withColumn("categories", F.count("*").over(Window.partitionBy("skill"))).withColumn("folded", folded)
    spellings = same.where("skill IS NOT NULL").groupBy("folded").agg((F.count_distinct("skill") - 1).alias("variants"))
    mentioned = explode_rows(facts, F.expr("array_distinct(skills.skill)"), "skill").groupBy("skill")
    counts = mentioned.agg(F.count("*").alias("listing_count"))
    word = F.regexp_like("skill", F.lit(f"(?s)^{WORD_CHAR}(.*{WORD_CHAR})?\\z"))
    return same.join(spellings, "folded", "left").join(counts, "skill", "left").select(
        "skill",
        "category",
        "copies",
        "categories",
        F.coalesce("variants", F.lit(0)).alias("variants"),
        F.coalesce(word, F.lit(False)).alias("can_match"),
        F.coalesce("listing_count", F.lit(0)).alias("listing_count"),
    )
