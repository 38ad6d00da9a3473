"""Periodic runs against a search over every period."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from hirelens.llm.periodic_runs import find_runs, periodic_runs, run_digests
from tests.llm.samples import SCHEMA, rows


def brute_force(words, least_words=6, least_repeats=4):
    runs = {}
    for period in range(1, len(words) // least_repeats + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for at, same in enumerate(equal):
            if same and start is None:
                start = at
            elif not same and start is not None:
                length, begin, start = at + period - start, start, None
                if length >= max(least_words, least_repeats * period):
                    runs.setdefault((begin, length), period)  # the smallest period comes first
    return sorted((at, length, period) for (at, length), period in runs.items())


def repeating_texts(seed: int, size: int):
    pick = random.Random(seed)
    for _ in range(size):
        words = [pick.choice("abcde"[: pick.randint(1, 5)]) for _ in range(pick.randrange(70))]
        if len(words) > 8:
            start, period = pick.randrange(len(words) - 5), pick.randint(1, 7)
            for at in range(start, pick.randrange(start, len(words))):
                words[at] = words[start + (at - start) % period]
        yield words


@pytest.mark.parametrize("limits", [(6, 4), (6, 3), (9, 5)])
def test_runs_match_brute_force(limits):
    for words in repeating_texts(3, 1500):
        assert find_runs(np.array([ord(w) for w in words], np.int64), *limits) == brute_force(words, *limits)


def test_limits_that_cannot_be_searched():
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, np.int64), least_repeats=2)


def test_whole_table(spark):
    made = [*rows(), *((50 + n, " ".join(words), None, None, 0) for n, words in enumerate(repeating_texts(8, 60)))]
    expected = []
    for doc_id, text, *_ in made:
        words = [w for w in (text or "").encode().split()]
        runs = brute_force(words)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        texts = "".join(f"{a},{b},{c}\n" for a, b, c in runs).encode(), b" ".join(
            w for at, w in enumerate(words) if at not in dropped
        )
        milli = best[0] is not None and 1000 * best[1] // best[2]
        digests = [hashlib.sha256(t).hexdigest() for t in texts]
        expected.append((doc_id, len(runs), *best, None if milli is False else milli, *digests))
    docs = spark.createDataFrame(made, SCHEMA).withColumnRenamed("lang", "runs").withColumnRenamed("n_chars", "best")
    assert sorted(map(tuple, run_digests(docs).collect()), key=repr) == sorted(expected, key=repr)


def test_collapsed_text_and_empty_table(spark):
    text = "so it goes on and on and on and on and on until the end"
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(run) for run in row.runs] == [(3, 9, 2)]
    assert row.collapsed == "so it goes on and until the end"
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
