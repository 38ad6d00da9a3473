"""Stretches of a text that repeat a few words over and over, found by maximal pairs.

Two equal stretches of words are a maximal pair when neither their left nor their right
neighbours are equal. A run with period q is such a pair: the run without its last q words,
and the same words q further on. So no stretch ever has to be extended. The pairs
come from the tree of intervals of suffixes that share a prefix, visited from the leaves up:
positions that meet in an interval agree on exactly its prefix, and those with different left
words form maximal pairs. Only pairs close enough to overlap into a run are looked up.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import encoded_texts, text_slices

RUN_SCHEMA = """doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"""


def _suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of what follows them, and where four equal words start a new group.

    Sorts by two words, then by 4, 8 and so on, each time only what is still tied.
    """
    size = len(words)
    following = np.append(words[1:], -1)
    key = (words << 32) | (following + 1)
    order = np.argsort(key)
    tied, rank = np.arange(size), np.full(size + 1, -1, np.int64)
    key, reach, groups_of_four = key[order], 2, None
    while True:
        starts = np.append(True, key[1:] != key[:-1])[: len(key)]
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(starts, np.arange(len(tied)), 0))]
        if reach > 2 and groups_of_four is None:
            groups_of_four = np.ones(size, bool)
            groups_of_four[tied] = starts
        tied = tied[~(starts & np.append(starts[1:], True))]
        if not len(tied):
            return order, np.ones(size, bool) if groups_of_four is None else groups_of_four
        positions = order[tied]
        key = (rank[positions] << 32) | (rank[np.minimum(positions + reach, size)] + 1)
        sort = np.argsort(key)
        order[tied], key, reach = positions[sort], key[sort], reach * 2


def _shared_words(words: np.ndarray, first: int, second: int) -> int:
    """How many words are equal from two positions on."""
    shared, step = 0, 16
    while True:
        a, b = words[first + shared : first + shared + step], words[second + shared : second + shared + step]
        differ = np.flatnonzero(a[: len(b)] != b[: len(a)])
        if len(differ):
            return shared + int(differ[0])
        if len(b) < step or len(a) < step:
            return shared + min(len(a), len(b))
        shared, step = shared + step, step * 4


def _prefix_lengths(words: np.ndarray, order: np.ndarray, new_group: np.ndarray) -> np.ndarray:
    """Words that each suffix shares with the one before it in order; below four, 0.

    Where the words to the left are equal too, it is one less than for the position before.
    """
    lengths = np.zeros(len(order), np.int64)
    slots = np.flatnonzero(~new_group)
    slots = slots[np.argsort(order[slots])]
    here, before = order[slots], order[slots - 1]
    fresh = (words[here - 1] != words[before - 1]) | (here == 0) | (before == 0)
    if len(slots):
        fresh[0] = True
        known = np.zeros(len(slots), np.int64)
        compared = np.flatnonzero(fresh)
        known[compared] = [_shared_words(words, a, b) for a, b in zip(before[compared].tolist(), here[compared].tolist())]
        source = np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))
        lengths[slots] = known[source] - (here - here[source])
    return lengths


def _near_pairs(one: list[int], other: list[int], shared: int, reach: int, left: list[int]) -> Iterator[tuple]:
    """(start, length, period) of maximal pairs between two sets of positions, ``reach`` apart at most.

    Positions within reach of each other lie in one periodic stretch. There only the first can
    have another left word, so one look to each side finds every pair across classes.
    """
    for at in one:
        below = bisect_left(other, at - reach)
        if below < len(other) and other[below] < at and left[other[below]] != left[at]:
            yield other[below], shared + at - other[below], at - other[below]
        above = bisect_right(other, at)
        if above < len(other) and other[above] <= at + reach and left[other[above]] != left[at]:
            yield at, shared + other[above] - at, other[above] - at


def _runs_of_interval(positions, lengths, left, least: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """Pairs of the intervals over some suffixes in order; ``lengths`` are shared with the next one."""
    open_intervals: list[tuple[int, list[int]]] = []
    for position, shared in zip(positions, lengths):
        held = [position]
        while open_intervals and open_intervals[-1][0] >= shared:
            depth, gathered = open_intervals[-1]
            few, many = sorted((held, gathered), key=len)
            yield from _near_pairs(few, many, depth, depth // (repeats - 1), left)
            for at in few:
                insort(many, at)
            open_intervals.pop()
            held = many
            if depth == shared:
                break
        if shared >= least:
            open_intervals.append((shared, held))


def find_runs(words: np.ndarray, least_words: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    """Every run (start, length, smallest period) of a sequence of word numbers, by start and period."""
    if not len(words):
        return []
    # What the nearest two copies of a run's words share at least.
    least = min(max(least_words - d, (least_repeats - 1) * d) for d in range(1, least_words + 1))
    if least_repeats < 3 or least < 4:
        raise ValueError("a run repeats its period at least 3 times, and at least 4 of its words")
    order, new_group = _suffix_order(words)
    shared = _prefix_lengths(words, order, new_group)
    inside = shared >= least
    # An interval with positions that are all far apart holds no run.
    starts = np.flatnonzero(~inside & np.append(inside[1:], False))
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    left, runs = None, {}
    for start, end in zip(starts.tolist(), ends.tolist()):
        positions = order[start:end]
        gaps = positions[1:] - positions[:-1] if end - start == 2 else np.diff(np.sort(positions))
        if np.abs(gaps).min() * (least_repeats - 1) > shared[start + 1 : end].max():
            continue
        if left is None:
            left = [-1, *words[:-1].tolist()]
        lengths = [*shared[start + 1 : end].tolist(), 0]
        for at, length, period in _runs_of_interval(positions.tolist(), lengths, left, least, least_repeats):
            if length >= max(least_words, least_repeats * period):
                runs[at, length] = min(period, runs.get((at, length), period))
    return sorted((at, length, period) for (at, length), period in runs.items())


def _number_words(texts: list[list[bytes]]) -> np.ndarray:
    """A number for each word, equal for equal words of one text and different between texts."""
    numbers, parts = count(), []
    for words in texts:
        seen = defaultdict(numbers.__next__)
        parts.append(np.fromiter(map(seen.__getitem__, words), np.int64, len(words)))
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def periodic_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """One row per row of ``docs``: its number of words, its runs, and the text without repeats.

    Words are separated by ASCII white space. A run has at least ``least_words`` words and
    ``least_repeats`` (3 or more) times its smallest period, and no neighbouring word continues
    it. ``collapsed`` keeps the first period of every run and all words outside, joined by
    single spaces. A null text has no words; null and repeated ids pass through; other
    columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                texts = [text.split() for text in encoded_texts(rows)]
                ends = np.cumsum([len(words) for words in texts])
                found: list[list[dict]] = [[] for _ in texts]
                kept: dict[int, np.ndarray] = {}
                for start, length, period in find_runs(_number_words(texts), least_words, least_repeats):
                    text = int(np.searchsorted(ends, start, side="right"))
                    start -= int(ends[text]) - len(texts[text])
                    found[text].append({"start": start, "length": length, "period": period})
                    if text not in kept:
                        kept[text] = np.ones(len(texts[text]), bool)
                    kept[text][start + period : start + length] = False
                for text, mask in kept.items():
                    texts[text] = list(compress(texts[text], mask.tolist()))
                n_words = np.diff(ends, prepend=0)
                run = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                collapsed = pa.array([b" ".join(words) for words in texts], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(found, run), collapsed.cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(search, RUN_SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with the most repeats, and digests.

    The run with the greatest length in periods counts as best; of equal ones the first, then
    the one with the smaller period. ``runs_sha256`` covers a line ``start,length,period`` per
    run, ``collapsed_sha256`` the text without repeats. Without a run, the best is null.
    """
    better = """array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period > b.length * a.period THEN -1
        WHEN a.length * b.period < b.length * a.period THEN 1
        WHEN (a.start, a.period) < (b.start, b.period) THEN -1
        ELSE 1 END)"""
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    best = periodic_runs(docs).withColumn("best", F.expr(f"get({better}, 0)"))
    return best.selectExpr(
        "doc_id",
        "cast(size(runs) as long) n_runs",
        "best.start",
        "best.length",
        "best.period",
        "1000 * best.length div best.period exponent_milli",
        f"sha2({lines}, 256) runs_sha256",
        "sha2(collapsed, 256) collapsed_sha256",
    )
