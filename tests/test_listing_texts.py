"""Suggested skills, pay premiums and normalised fields on made-up listings."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from hirelens.operators.normalize import normalize_listings
from hirelens.operators.pay_model import skill_pay_premium
from hirelens.operators.suggest import suggest_skills

LEXICON = ["Python", "python", "C#", ".NET", "machine learning", "go", "!", None]


def words_of(line):
    return [w for w in (w.strip(""",.;:!?()[]"'""") for w in line.lower().split()) if re.search(r"\w", w)]


def test_suggestions_match_brute_force(spark):
    pick = random.Random(8)
    terms = ["Python", "C#", "(machine learning)", "Zig", "Zig", "duck db", "Go", "team"]
    patterns = ["- Experience with {}", "{} in production", "we like {}, and {}!", "the {} is here", "- - ...", "{}", "in {} production\r\n{}"]
    texts = ["\n".join(p.replace("{}", pick.choice(terms)) for p in pick.choices(patterns, k=pick.randrange(5))) for _ in range(60)]
    known = {" ".join(words_of(s)) for s in LEXICON if s} - {""}
    frames, uses = defaultdict(Counter), set()
    for n, text in enumerate(texts):
        for words in map(words_of, text.splitlines()):
            for i in range(len(words)):
                for j in range(i + 1, min(i + 3, len(words)) + 1):
                    frame = (words[i - 1] if i else "", words[j] if j < len(words) else "")
                    phrase = " ".join(words[i:j])
                    frames[frame][phrase in known] += 1
                    uses.add((phrase, n, frame))
    held, like = defaultdict(set), defaultdict(set)
    for phrase, n, frame in uses:
        held[phrase].add(n)
        if frames[frame][True] > frames[frame][False]:
            like[phrase].add(n)
    expected = {
        (p, len(held[p]), len(like[p])) for p in held if p not in known and len(like[p]) >= 2 and 2 * len(like[p]) > len(held[p])
    }
    staged = spark.createDataFrame([*enumerate(texts), (999, None)], "id int, description_raw string")
    lexicon = spark.createDataFrame([(s,) for s in LEXICON], "skill string")
    assert {tuple(r) for r in suggest_skills(staged, lexicon).collect()} == expected
    assert "zig" in {p for p, *_ in expected}


def test_phrases_are_never_broadcast(spark, monkeypatch):
    from hirelens.operators import suggest

    plans = []

    def keep_plan(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString().split("\n"))

    stored = getattr(suggest, "_stored", None)
    monkeypatch.setattr(suggest, "_stored", lambda rows, path: keep_plan(rows) or stored(rows, path), raising=False)
    staged = spark.createDataFrame([(1, "Zig and Go"), (2, "Zig, Go")], "id int, description_raw string")
    keep_plan(suggest_skills(staged, spark.createDataFrame([("Go",)], "skill string")))
    depths = [[(len(line) - len(line.lstrip(" :+-")), line) for line in plan] for plan in plans]
    for plan in depths:
        for n, (depth, line) in enumerate(plan):
            if "BroadcastExchange" in line:
                below = itertools.takewhile(lambda other: other[0] > depth, plan[n + 1 :])
                assert not any("Generate" in inner for _, inner in below), "\n".join(inner for _, inner in plan)
    assert any("BroadcastExchange" in line for plan in depths for _, line in plan)


FACTS = "skills array<struct<skill:string,skill_category:string>>, salary_values array<decimal(20,4)>"


def test_pay_premiums_solve_the_normal_equations(spark):
    pick = random.Random(3)
    skills = ["Python", "python", "SQL", "dbt", "Go", "Everywhere"]
    rows = []
    for _ in range(120):
        own = pick.sample(skills[:5], pick.randrange(4)) + ["Everywhere"]
        own += ["Twin"] if "dbt" in own else []
        rows.append(([(s, None) for s in own], [Decimal(pick.choice([401, 50_000, 90_000, 120_000, 5551234103]))] * 1 + [Decimal(70_000)] * pick.randrange(2)))
    rows += [([("Unpriced", None)], [Decimal(9)]), ([], []), ([], [None, Decimal(80_000)])]
    priced = [({s.lower() for s, _ in own}, [float(v) for v in pay if v and 10_000 <= v <= 1_000_000]) for own, pay in rows]
    priced = [(own, math.log(sum(pay) / len(pay))) for own, pay in priced if pay]
    names = sorted({s for own, _ in priced for s in own})
    x = np.array([[1.0, *(s in own for s in names)] for own, _ in priced])
    penalty = np.diag([0.0] + [1.0] * len(names))
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([pay for _, pay in priced]))[1:]
    found = {r.skill: (r.listing_count, r.pay_factor) for r in skill_pay_premium(spark.createDataFrame(rows, FACTS)).collect()}
    assert found == {s: (sum(s in own for own, _ in priced), pytest.approx(math.exp(e), rel=1e-9)) for s, e in zip(names, effects)}
    assert found["twin"][1] == pytest.approx(found["dbt"][1], rel=1e-9)


@pytest.mark.parametrize("rows", [[], [([], [Decimal(50_000)])], [([("A", None)], [Decimal(50_000)])]])
def test_pay_premiums_of_hardly_any_listings(spark, rows):
    found = skill_pay_premium(spark.createDataFrame(rows, FACTS)).collect()
    assert [tuple(r) for r in found] == ([("a", 1, pytest.approx(1.0))] if rows and rows[0][0] else [])


PAY = {
    "$50,000 - $74,999 USD": (50_000, 74_999, "USD"),
    "$100,000 or more USD": (100_000, None, "USD"),
    "USD 120k+": (120_000, None, "USD"),
    "€60k - €80k": (60_000, 80_000, "EUR"),
    "100-120k GBP": (100_000, 120_000, "GBP"),
    "Salary: $116,000 CAD": (116_000, 116_000, "CAD"),
    "$50 - $62.50 per hour": (104_000, 130_000, "USD"),
    "£4,000/month": (48_000, 48_000, "GBP"),
    "Benefits include a 401k match and $133.5k stipend": (None, None, None),
    "Remote team, $118 kicker bonus": (None, None, None),
    "Salary: $5551234103": (None, None, None),
    "$ Competitive": (None, None, None),
    "Salary 90000": (90_000, 90_000, None),
    "": (None, None, None),
    None: (None, None, None),
}
TITLES = {"Sr. Data Engineer": "senior", "Ingeniera de Datos Sénior": "senior", "Head of Product": "head", "Mid-level Developer": "mid",
          "Leadership Coach": None, "Principal Analyst": "principal", "Junior Designer & Mentor": "junior", "": None}
EUROPE, AMERICAS = ["United Kingdom", "Europe"], ["United States", "Canada", "Latin America"]
PLACES = {
    "UK Only": EUROPE[:1], "Europe Only": EUROPE, "EMEA": [*EUROPE, "Middle East", "Africa"], "Americas": AMERICAS,
    "Latin America": AMERICAS[2:], "USA Only": AMERICAS[:1], "Canada": AMERICAS[1:2], "Asia-Pacific": ["Asia-Pacific"],
    "Anywhere in the World": [*AMERICAS, *EUROPE, "Middle East", "Africa", "Asia-Pacific"],
    "Anywhere (UTC-5 to UTC+3)": [*AMERICAS, *EUROPE, "Middle East", "Africa"], "Atlantis": None, None: None,
}


def test_normalised_fields(spark):
    rows = [("pay", n, p, "", None) for n, p in enumerate(PAY)] + [("title", n, None, t, None) for n, t in enumerate(TITLES)]
    rows += [("place", n, None, "", p) for n, p in enumerate(PLACES)]
    staged = spark.createDataFrame(
        [(f"{kind} {n}", *rest) for kind, n, *rest in rows], "id string, salary_raw string, title string, location_restriction string"
    )
    found = {r.id: r for r in normalize_listings(staged).collect()}
    assert {p: (found[f"pay {n}"][1:4]) for n, p in enumerate(PAY)} == PAY
    assert {t: found[f"title {n}"].seniority for n, t in enumerate(TITLES)} == TITLES
    assert {p: found[f"place {n}"].regions for n, p in enumerate(PLACES)} == PLACES
