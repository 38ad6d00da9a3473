"""Repeated passages and benchmark leaks against brute force."""

import random

from hirelens.llm.chunk_dedup import chunk_ends, cut_passages, repeated_passages
from hirelens.llm.decontamination import banded_distance, find_leaks, plain, without_leaks
from tests.llm.samples import ODD_TEXTS, SCHEMA, prose, rows


def test_chunks_cover_the_text_and_resist_insertions():
    for text in filter(None, ODD_TEXTS):
        data = text.encode()
        ends = chunk_ends(data)
        assert ends[-1] == len(data) and ends == sorted(set(ends))
        assert "".join(data[a:b].decode() for a, b in zip([0, *ends], ends)) == text
    data = prose(1, 500).encode()
    moved = data[:700] + b"something new" + data[700:]
    parts = {data[a:b] for a, b in zip([0, *chunk_ends(data)], chunk_ends(data))}
    after = {moved[a:b] for a, b in zip([0, *chunk_ends(moved)], chunk_ends(moved))}
    assert len(parts - after) <= 4


def test_repeated_passages_are_cut_from_later_documents_only(spark):
    passage = prose(77, 60)
    made = [(i, f"{prose(i, 80)} {passage} {prose(i + 50, 80)}", "en", "h", 0) for i in range(5)]
    made += [(10 + i, prose(i + 100, 200), "en", "h", 0) for i in range(5)]
    made += [(20, f"{prose(200)} {prose(200)}", "en", "h", 0), (None, passage, None, None, None)]
    made += [(21, None, None, None, None), (22, "", None, None, None), (4, made[4][1], "en", "h", 0)]
    docs = spark.createDataFrame(made, SCHEMA)
    found = repeated_passages(docs)
    assert sorted(r.doc_id for r in found.collect()) == [1, 2, 3, 4, 4]
    assert all(r.first_doc_ids == [0] and r.n_removed > 0.6 * len(passage) for r in found.collect())
    after = {r.doc_id: r.text for r in cut_passages(docs, found).collect()}
    assert cut_passages(docs, found).columns == docs.columns and len(after) == len({m[0] for m in made})
    for doc_id, text, *_ in made:
        if doc_id in (1, 2, 3, 4):
            assert passage not in after[doc_id] and after[doc_id].startswith(prose(doc_id, 80)[:300])
        else:
            assert after[doc_id] == text


def test_every_passage_of_51_words_is_cut_to_its_ends(spark):
    pick = random.Random(5)

    def words(count, longest=7):
        return " ".join(
            "".join(pick.choices("abcdefghijklmnoprstuvwyéß", k=pick.randint(2, longest))) for _ in range(count)
        )

    made, planted = [], {}
    for n in range(1500):
        passage = words(51, 6 + n % 3)
        made.append((n, f"{words(60)} {passage} {words(60)}", "en", "h", 0))
        before = f"{words(n % 70)}, "
        made.append((10_000 + n, f"{before}{passage}; {words(40)}", "en", "h", 0))
        planted[10_000 + n] = (len(before.encode()), len(before.encode()) + len(passage.encode()))
    docs = spark.createDataFrame(made, SCHEMA)
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert found.keys() == planted.keys()
    for doc_id, (start, end) in planted.items():
        [span] = found[doc_id].spans
        assert span[0] in (start - 1, start) and span[1] == end
        assert found[doc_id].first_doc_ids == [doc_id - 10_000]


def edit_distance_to_part(passage, region):
    row = [0] * (len(region) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(region, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(text, edits, pick):
    for _ in range(edits):
        at = pick.randrange(len(text))
        text = text[:at] + pick.choice(["", "q", text[at] + "z"]) + text[at + 1 :]
    return text


def test_aligned_distance_is_the_edit_distance():
    pick = random.Random(3)
    for n in range(60):
        passage = prose(n, 12)
        region = edited(passage, n % 9, pick)
        true = edit_distance_to_part(passage.encode(), region.encode())
        found = banded_distance(passage.encode(), region.encode(), 6)
        assert found is None if true > 6 else found[0] == true
    assert banded_distance(b"a longer passage", b"a", 3) is None
    assert banded_distance(b"a longer passage", b"", 3) is None


def test_leaks_within_the_edit_budget_are_found(spark):
    pick = random.Random(9)
    items = [(i, prose(500 + i, 40)) for i in range(12)] + [(90, "short"), (91, None), (None, prose(900, 30))]
    made = list(rows())
    for item, text in items[:12]:
        for edits in (0, 5, 10, 60):
            body = f"{prose(item)}\n {edited(text, edits, pick).upper()}  {prose(item + 40)}"
            made.append((1000 + 100 * edits + item, body, "en", "h", 0))
    docs = spark.createDataFrame(made, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = set()
    for doc_id, text, *_ in made[len(rows()) :]:
        for item, passage in items[:12]:
            passage = plain(passage.encode())
            if item == doc_id % 100:
                distance = edit_distance_to_part(passage, plain(text.encode()))
                if distance <= len(passage) // 20:
                    expected.add((doc_id, item, distance))
    leaks = find_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id, r.edits) for r in leaks.collect()} == expected
    assert {d // 100 * 100 for d, *_ in expected} == {1000, 1500, 2000}
    assert without_leaks(docs, leaks).count() == len(made) - len(expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeated_passages(docs).count() == 0
    assert find_leaks(docs, docs.selectExpr("doc_id AS item_id", "text")).count() == 0


def test_cut_rows_keep_columns_of_any_name(spark):
    passage = prose(70, 80)
    made = [(i, f"{prose(71 + i)} {passage} {prose(81 + i)}", "a", "b", 7) for i in range(2)]
    docs = spark.createDataFrame(made, SCHEMA).withColumnsRenamed({"lang": "spans", "source": "text_hash", "n_chars": "cut_spans"})
    cut = cut_passages(docs, repeated_passages(docs))
    rows = {row.doc_id: row for row in cut.collect()}
    assert cut.columns == docs.columns and tuple(rows[0]) == made[0]
    assert passage not in rows[1].text and tuple(rows[1])[2:] == ("a", "b", 7)
