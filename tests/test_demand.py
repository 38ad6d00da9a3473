"""Clusters, next skills, trends and lexicon audits against plain Python on made-up listings."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hirelens.operators import demand as D

FACTS = "listing_id int, week_start date, skills array<struct<skill:string,skill_category:string>>"
SKILLS = [("Python", "language"), ("python", None), ("SQL", "language"), ("dbt", "tool"), ("Go", None), ("Spark", "tool"),
          ("Kafka", "tool"), ("Rust", "language"), ("Excel", "office"), ("Cobol", None)]
MONDAY = dt.date(2024, 4, 1)


def made_up_facts(seed, size):
    """Listings whose skills come in loose groups, some of them with no skill or no date."""
    pick = random.Random(seed)
    for n in range(size):
        group = pick.choice([SKILLS[:4], SKILLS[3:7], SKILLS[5:8], SKILLS[8:]])
        skills = pick.choices(group, k=pick.choice([0, 1, 2, 3])) + pick.choices(SKILLS[:8], k=pick.random() < 0.2)
        week = MONDAY + dt.timedelta(7 * pick.choice([0, 1, 2, 5, 6, 9])) if pick.random() < 0.9 else None
        yield n, week, skills


def lowered(facts):
    return [{skill.lower() for skill, _ in skills} for *_, skills in facts]


@pytest.mark.parametrize("seed, size", [(1, 30), (2, 90), (3, 400)])
def test_clusters_match_brute_force(spark, seed, size):
    made = list(made_up_facts(seed, size))
    sets, total = lowered(made), size + 7
    counts, pairs = Counter(s for one in sets for s in one), Counter(p for one in sets for p in combinations(sorted(one), 2))
    companion = {}
    for skill in counts:
        found = []
        for (a, b), common in pairs.items():
            if skill in (a, b) and common >= 2:
                affinity, other = Fraction(total * common, counts[a] * counts[b]), b if skill == a else a
                if affinity > 1:
                    found.append((-affinity, other))
        companion[skill] = min(found, default=(None, None))
    group = {skill: {skill} for skill in counts}
    for skill, (_, other) in companion.items():
        if other:
            joined = group[skill] | group[other]
            group.update(dict.fromkeys(joined, joined))
    expected = sorted(
        (s, min(group[s]), len(group[s]), other, affinity and round(float(-affinity), 9))
        for s, (affinity, other) in companion.items()
    )
    found = D.skill_clusters(spark.createDataFrame(made, FACTS), F.lit(total)).collect()
    assert sorted((*row[:4], row.affinity and round(row.affinity, 9)) for row in found) == expected


def test_next_skills_match_brute_force(spark):
    made, known = list(made_up_facts(5, 300)), ["PYTHON", "go"]
    asking, opened = Counter(), Counter()
    for one in lowered(made):
        missing = one - {"python", "go"}
        asking.update(missing)
        opened.update(missing if len(missing) == 1 else ())
    order = sorted(asking, key=lambda s: (-opened[s], -asking[s], s))
    expected = [(rank, s, opened[s], asking[s]) for rank, s in enumerate(order, 1)]
    facts = spark.createDataFrame(made, FACTS)
    assert sorted(map(tuple, D.next_skills(facts, known).collect())) == expected
    assert D.next_skills(facts, []).count() == len({s for one in lowered(made) for s in one})


@pytest.mark.parametrize("last_week", [9, 0])
def test_slopes_match_exact_fractions(spark, last_week):
    made, hi = list(made_up_facts(6, 400)), MONDAY + dt.timedelta(7 * last_week)
    listings, mentions = Counter(), defaultdict(Counter)
    for _, week, skills in made:
        if week and MONDAY <= week <= hi:
            listings[week] += 1
            for skill in set(skills):
                mentions[skill][week] += 1
    times = {week: Fraction((week - MONDAY).days, 7) for week in listings}
    mean, expected = sum(times.values()) / len(times), {}
    spread = sum((t - mean) ** 2 for t in times.values())
    for skill, weeks in mentions.items():
        slope = spread and sum((times[w] - mean) * Fraction(weeks[w], listings[w]) for w in listings) / spread
        rounded = (Decimal(slope.numerator) / slope.denominator).quantize(Decimal("0.000001"), ROUND_HALF_UP) if spread else None
        trend = None if rounded is None else "rising" if rounded > 0 else "declining" if rounded < 0 else "steady"
        expected[skill] = (weeks.total(), rounded, trend)
    described = spark.createDataFrame([(week,) for _, week, _ in made], "date_posted date")
    found = D.rising_skills(spark.createDataFrame(made, FACTS), described, MONDAY, hi).collect()
    assert {(r.skill, r.skill_category): tuple(r)[2:] for r in found} == expected


def test_lexicon_audit(spark):
    lexicon = [("Python", "language"), ("Python", "language"), ("Python", None), (" python ", "x"), ("C#", "language"),
               ("", None), (None, "x"), (None, "x"), ("R", None), ("Go\n", None)]
    facts = [(1, None, [("Python", "language"), ("Python", "language"), ("Python", None)]), (2, None, [("R", None)]), (3, None, [])]
    found = D.lexicon_audit(spark.createDataFrame(facts, FACTS), spark.createDataFrame(lexicon, "skill string, category string"))
    assert {(r.skill, r.category): tuple(r)[2:] for r in found.collect()} == {
        ("Python", "language"): (2, 2, 1, True, 1),
        ("Python", None): (1, 2, 1, True, 1),
        (" python ", "x"): (1, 1, 1, False, 0),
        ("C#", "language"): (1, 1, 0, False, 0),
        ("", None): (1, 1, 0, False, 0),
        (None, "x"): (2, 1, 0, False, 0),
        ("R", None): (1, 1, 0, True, 1),
        ("Go\n", None): (1, 1, 0, False, 0),
    }
