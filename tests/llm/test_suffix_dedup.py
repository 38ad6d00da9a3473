"""Removal of 50-byte strings that earlier documents have, against brute force."""

import hashlib

from hirelens.llm.suffix_dedup import remove_repeats
from tests.llm.samples import SCHEMA, prose, rows


def expected(made):
    first = {}
    for doc_id, text, *_ in made:
        data = (text or "").encode()
        for i in range(len(data) - 49) if doc_id is not None else ():
            key = data[i : i + 50]
            first[key] = min(first.get(key, doc_id), doc_id)
    results = []
    for doc_id, text, *_ in made:
        data, covered = (text or "").encode(), set()
        for i in range(len(data) - 49) if doc_id is not None else ():
            if first[data[i : i + 50]] < doc_id:
                covered |= set(range(i, i + 50))
        kept = bytes(b for i, b in enumerate(data) if i not in covered)
        spans = sum(i - 1 not in covered for i in covered)
        results.append((doc_id, len(data), len(covered), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(results, key=repr)


def test_matches_brute_force(spark):
    text, short = prose(70, 40), prose(71, 40)[:50]
    made = list(rows())
    for shift in range(7):  # every pair of remainders by 3, at starts, ends and inside
        made.append((300 + shift, "x" * shift + text[3:] + prose(80 + shift, 5), "en", "h", 0))
        made.append((320 + shift, prose(90 + shift, 5)[:shift] + short, "en", "h", 0))
        made.append((340 + shift, short[: 44 + shift], "en", "h", 0))
    found = remove_repeats(spark.createDataFrame(made, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == expected(made)
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_an_id_with_several_texts_counts_with_all_of_them(spark):
    one, other, long = prose(72, 30), prose(73, 30), prose(74, 4000)
    made = [(1, one), (1, other), (2, other[7:] + one), (2, long), (3, "x" + long[5:]), (3, one), (3, one), (None, one)]
    found = remove_repeats(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=repr) == expected(made)
