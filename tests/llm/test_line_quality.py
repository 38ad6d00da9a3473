"""Measures of texts against plain Python, and what the line rule removes."""

import re

from pyspark.sql import functions as F

from hirelens.llm.line_quality import judge_quality, keep_good_text
from tests.llm.samples import SCHEMA, prose, rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = {}
    for at, window in enumerate(windows):
        seen.setdefault(window, []).append(at)
    repeated = {at + k for places in seen.values() if len(places) > 1 for at in places for k in range(5)}
    n, again = len(words), len(repeated)
    failed = n < 10 or 100 * again > 20 * n
    symbols = sum(c in "#*$%&|<>" for c in text)
    return n, sum(map(len, words)), symbols, len(lines) - len(set(lines)), again, failed


def test_measures_match_plain_python(spark):
    repeats = ["\n".join([prose(n, 12), prose(1, 12), " ", prose(1, 12), "a|b # <c> 100%"]) for n in range(6)]
    made = [*rows(), *((200 + i, t, "en", "h", 0) for i, t in enumerate(repeats))]
    docs = spark.createDataFrame(made, SCHEMA).withColumn("row", F.lit("clash"))
    found = judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    expected = [(doc_id, *measures(text)) for doc_id, text, *_ in made]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_boilerplate_is_removed_and_depleted_documents_go(spark):
    footer = "All rights reserved by the  Harbour Company of the quiet river market town, 1984."
    shell = f"{footer}\n{footer.lower()} \nHome."
    made = [(i, f"{prose(i)}\n{footer}", "en", None, 0) for i in range(60)]
    made += [(100 + i, f"{shell} {i}", "en", None, 0) for i in range(3)]
    made += [(200 + i, f"{prose(i)}\n{footer}", "en", "other", 0) for i in range(30)]
    made += [(300 + i, prose(999), "en", "copies", 0) for i in range(80)]
    found = {row.doc_id: row for row in judge_quality(spark.createDataFrame(made, SCHEMA)).collect()}
    cut = {doc_id for doc_id, row in found.items() if row.removed_lines}
    assert len(cut & {*range(60), 100, 101, 102}) == 62
    assert len(cut & {*range(200, 230)}) == 29 and len(cut) == 62 + 29
    assert sorted(doc_id for doc_id, row in found.items() if not row.kept) == [100, 101, 102]


def test_boilerplate_goes_from_small_and_from_very_large_hosts(spark):
    menu = "Home | Timetable of the harbour ferries | Tickets | Contact the ferry office"
    made = [(i, f"{menu}\n{prose(i)}", "en", "small", 0) for i in range(20)]
    made += [(50 + i, f"{menu}\nPage {i}", "en", "small", 0) for i in range(2)]
    made += [(60 + i, f"{menu}\n{prose(i)}", "en", "two pages", 0) for i in range(2)]
    made += [(1000 + i, f"{menu}\n{prose(i)}", "en", "large", 0) for i in range(60)]
    made += [(2000 + i, f"Entry {i} of the register", "en", "large", 0) for i in range(7000)]
    made += [(1100 + i, f"{menu} (old)\n{prose(i)}", "en", "large", 0) for i in range(40)]
    found = {row.doc_id: row for row in judge_quality(spark.createDataFrame(made, SCHEMA)).collect()}
    cut = {doc_id for doc_id, row in found.items() if row.removed_lines}
    assert len(cut & {*range(20), 50, 51}) == 21 and len(cut & {*range(1000, 1060)}) == 59
    assert len(cut) == 21 + 59
    assert not found[50].kept and not found[51].kept and found[5].kept and found[1005].kept


def test_the_smallest_id_keeps_a_line_whatever_the_order_of_rows(spark):
    menu = "Home | Timetable of the harbour ferries | Tickets | Contact the ferry office"
    made = [(i, f"{menu}\n{prose(i) if i else 'Entry'}", "en", "host", 0) for i in range(5)]
    for order in (made, made[::-1]):
        docs = spark.createDataFrame(order, SCHEMA).coalesce(1)
        found = {row.doc_id: row for row in judge_quality(docs).collect()}
        assert [i for i, row in found.items() if not row.removed_lines] == [0]


def test_kept_rows_keep_columns_of_any_name(spark):
    made = [(i, prose(i), "a", "host", 7) for i in range(3)]
    names = {"lang": "removed_lines", "n_chars": "text_hash"}
    docs = spark.createDataFrame(made, SCHEMA).withColumnsRenamed(names).withColumn("judged_id", F.lit(1))
    kept = keep_good_text(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
