"""Equal texts against a plain dictionary of texts, and filters against plain counts."""

import hashlib
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from hirelens.llm import quotient_filter
from hirelens.llm.exact_dedup import equal_texts
from tests.llm.samples import SCHEMA, rows


def brute_force(documents):
    groups = defaultdict(list)
    for place, (doc_id, text, *_) in enumerate(documents):
        groups[(text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))].append((doc_id, place))
    found = []
    for text, members in groups.items():
        ids = [doc_id for doc_id, _ in members if doc_id is not None]
        keep_id, kept = max(ids, default=None), False
        for doc_id, _ in members:
            stays, kept = doc_id == keep_id and not kept, kept or doc_id == keep_id
            found.append((doc_id, keep_id, len(members), stays, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(found, key=repr)


# With 3 bits, different texts share fingerprints and only their bytes tell them apart.
@pytest.mark.parametrize("bits", [48, 3])
def test_groups_match_brute_force(spark, bits):
    made = [*rows(), (90, "One", *"abc"[:2], 3), (91, "ONE", None, None, 3), (92, "ÉCLAIR", None, None, 0)]
    made += [(100 + n, "the same line" if n % 3 else f"line {n}", None, None, 0) for n in range(300)]
    docs = spark.createDataFrame(made, SCHEMA).withColumnRenamed("lang", "group_size").repartition(5)
    found = equal_texts(docs, bits=bits)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(made)


def test_empty_table(spark):
    assert equal_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filters_merge_without_loss():
    pick = np.random.default_rng(7)
    parts = [np.unique(pick.integers(0, 1 << 20, size, dtype=np.uint64), return_counts=True) for size in (1, 5000, 40000)]
    stored = [quotient_filter.build(values, counts, 20) for values, counts in parts]
    for (values, counts), one in zip(parts, stored):
        found, sums = quotient_filter.entries(one)
        assert (found == values).all() and (sums == counts).all()
    merged, sums = quotient_filter.merge(*map(np.concatenate, zip(*map(quotient_filter.entries, stored))))
    expected = defaultdict(int)
    for values, counts in parts:
        for value, count in zip(values.tolist(), counts.tolist()):
            expected[value] += count
    assert dict(zip(merged.tolist(), sums.tolist())) == expected
    assert len(stored[2]) < 40000 * 2  # below the 8 bytes that a whole value would take
