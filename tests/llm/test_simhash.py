"""Fingerprints and their components against comparing all pairs."""

import random
import re

import pytest
import xxhash

from hirelens.llm.components import smallest_reachable
from hirelens.llm.simhash import keep_one_per_component, links, near_duplicates
from tests.llm.samples import SCHEMA, prose, rows


def plain_fingerprint(text, size=3):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, near):
    """Smallest reachable node of each, by comparing all pairs."""
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    return smallest


def test_documents_match_comparing_all_pairs(spark):
    long = prose(50, 400)
    near = [(100 + i, long.replace(f" {word} ", " "), "en", "h", 0) for i, word in enumerate(set(long.split()))]
    made = [*rows(), *near[:40]]
    prints = {}
    for doc_id, text, *_ in made:
        if doc_id is not None:
            prints[doc_id] = plain_fingerprint(text)
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = near_duplicates(spark.createDataFrame(made, SCHEMA)).collect()
    assert len(found) == len(made)
    for row in found:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", expected[row.doc_id])
    assert len(set(expected.values())) < len(expected) - 5


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_connect_what_is_near(spark, bits):
    pick = random.Random(bits)
    prints = [pick.getrandbits(64) for _ in range(6)]
    for _ in range(60):
        prints.append(pick.choice(prints) ^ sum({1 << pick.randrange(64) for _ in range(pick.randint(1, 4))}))
    prints = list(dict.fromkeys(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    classes = spark.createDataFrame(list(enumerate(signed)), "smallest_id long, bits long")
    found = {row.node: row.smallest for row in smallest_reachable(links(classes, bits)).collect()}
    near = components(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= bits)
    assert {n: found.get(n, n) for n in near} == near


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    pairs = [*chain, *((7, i) for i in range(200, 260)), (5, 5), (None, 3), (3, None), (100, 101)]
    found = smallest_reachable(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.smallest for r in found} == {
        **{i: 100 for i in range(101, 161)},
        **{i: 7 for i in range(200, 260)},
    }


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    left = [row.doc_id for row in keep_one_per_component(docs, near_duplicates(docs)).collect()]
    assert {11, None} <= set(left) and not {31, 32} & set(left)
    assert near_duplicates(docs.limit(0)).count() == 0
