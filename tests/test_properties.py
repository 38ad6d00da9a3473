"""Properties of the merge: any split or arrival order of batches gives the same table."""

import datetime as dt

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelens.operators import merge as G
from hirelens.sources.tables import LISTING_UPDATES_SCHEMA

T0 = dt.datetime(2024, 5, 1)
VALUES = st.sampled_from([None, "", "a", "b"])
ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from(["x", "y"]), VALUES, VALUES),
    min_size=1,
    max_size=8,
)


@settings(max_examples=4, deadline=None)
@given(rows=ROWS, split=st.integers(0, 3))
def test_merge_split_and_order_independent(spark, rows, split):
    full = [
        (batch, seq, T0, key, "t", company, None, None, None, None, pay, None)
        for seq, (batch, key, company, pay) in enumerate(rows)
    ]
    updates = spark.createDataFrame(full, LISTING_UPDATES_SCHEMA)
    stored = G.versioned_table(spark.createDataFrame([], "id string, title string, company string, category string, date_posted date, url string, location_restriction string, salary_raw string, description_raw string, scraped_at timestamp_ntz"))
    clock = F.lit(T0)
    whole = G.merge_registers(stored, G.versioned_updates(updates, clock))
    late = G.merge_registers(stored, G.versioned_updates(updates.where(F.col("batch_id") >= split), clock))
    parts = G.merge_registers(late, G.versioned_updates(updates.where(F.col("batch_id") < split), clock))
    expected = {}
    for batch, seq, _, key, _, company, _, _, _, _, pay, _ in sorted(full, key=lambda r: (r[0], r[1])):
        row = expected.setdefault(key, {"company": None, "pay": None})
        row["company"] = company if company is not None else row["company"]
        row["pay"] = pay if pay is not None else row["pay"]
    got = {r["id"]: {"company": r["company"], "pay": r["salary_raw"]} for r in G.registers_to_listings(parts).collect()}
    assert got == expected
    assert sorted(map(tuple, G.registers_to_listings(whole).collect())) == sorted(
        map(tuple, G.registers_to_listings(parts).collect())
    )


# Made-up text for the test: letters, digits and symbols that stress case folding
# and word boundaries (dotted and dotless i, long s, Kelvin sign, accents, '#', '.').
ALPHABET = list("aisSkKIP yhtonql_#.-9é\u0307") + ["İ", "ı", "ſ", "K", "Σ", "ß"]
TERMS = ["python", "SQL", "sql", "Kiss", "is", "C#", ".NET", "A/B testing", "ski", "İs", "#", "-.", "ß"]


@settings(max_examples=5, deadline=None)
@given(texts=st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30))
@example(texts=["9#", "9 #", "##"])
def test_tagging_finds_what_each_pattern_finds(spark, texts):
    from hirelens.functions.text import pattern_around_term
    from hirelens.operators.matching import tag_listings

    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, description_raw string")
    lexicon = spark.createDataFrame([(t, None) for t in TERMS], "skill string, category string")
    for boundary in ("word", "symbol"):
        checks = [F.regexp_like("description_raw", pattern_around_term(F.lit(t), boundary)).alias(f"t{n}") for n, t in enumerate(TERMS)]
        plain = {row[0]: {t for t, hit in zip(TERMS, row[1:]) if hit} for row in rows.select("id", *checks).collect()}
        found = {row.id: {m.skill for m in row.skills} for row in tag_listings(rows, lexicon, boundary).collect()}
        assert found == plain
