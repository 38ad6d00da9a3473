"""Every byte of every 50-byte string that an earlier document also has.

Repeats are found with suffix arrays: suffixes are sorted, and those that then stand side by
side with equal 50-byte prefixes are copies of one string. One array of a whole corpus takes
many times its size, so there is an array per range of keys. The key of a 50-byte string is the
least hash of the 24-byte strings inside it. Equal strings have equal keys and so meet in one
array. Neighbours mostly share theirs, so strings travel as stretches of text, not one by one.

Texts are dealt into buckets once. Each bucket first sends its keys alone and learns which of
them other texts have too. Only the stretches with such keys are sorted; of equal ones in a
bucket, one is sent. What comes back is the first document of each string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import SLICE_BYTES, text_slices

LENGTH = 50

# Text in one bucket and behind one range of keys, and strings that are sorted at a time.
BUCKET_BYTES = RANGE_BYTES = 16 << 20
SORTED_STRINGS = 500_000

TEXT_SCHEMA = "bucket int, doc_id long, digest binary, text string"
KEY_SCHEMA = "bucket int, part long, keys binary"
STRETCH_SCHEMA = "bucket int, part long, stretches binary, texts binary"
REPEAT_SCHEMA = "bucket int, repeats binary"
RESULT_SCHEMA = "digest binary, first_id long, removed long, spans long, kept string"


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(c.astype(np.int64).tobytes() for c in columns), 1)


def _unpack(stored: list[bytes], columns: int) -> np.ndarray:
    parts = [np.frombuffer(zstandard.decompress(one), np.int64).reshape(columns, -1) for one in stored]
    return np.concatenate([np.zeros((columns, 0), np.int64), *parts], axis=1)


def _ramps(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def string_keys(text: bytes) -> np.ndarray:
    """The key of each 50-byte string of a text: the least hash of its 24-byte strings."""
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    hashes = eight[:-16] * np.uint64(0x9E3779B97F4A7C15)
    for part in (eight[8:-8], eight[16:]):
        hashes = ((hashes ^ (hashes >> np.uint64(32))) + part) * np.uint64(0xC2B2AE3D27D4EB4F)
    least = hashes ^ (hashes >> np.uint64(29))
    for shift in (1, 2, 4, 8, 11):  # the least of 2, 4, 8, 16 and all 27 hashes
        least = np.minimum(least[:-shift], least[shift:])
    return least


class Bucket:
    """The different texts of a bucket, in order of their digests, and their stretches.

    A stretch is a run of 50-byte strings with one key: where the first begins, how many there
    are, the key and the number of the text. A key has ``32 + range_bits`` bits.
    """

    def __init__(self, rows: pa.Table, range_bits: int):
        first_ids: dict[bytes, int] = {}
        places: dict[bytes, int] = {}
        texts = rows.column("text").cast(pa.binary())
        held = texts.is_valid().to_pylist()
        for row, (digest, doc_id) in enumerate(zip(rows.column("digest").to_pylist(), rows.column("doc_id").to_pylist())):
            first_ids[digest] = min(first_ids.get(digest, doc_id), doc_id)
            if held[row]:
                places[digest] = row
        self.digests = sorted(first_ids)
        self.first_ids = np.array([first_ids[digest] for digest in self.digests], np.int64)
        found = [texts[places[digest]].as_py() for digest in self.digests]
        self.data = b"".join(found)
        self.ends = np.cumsum(np.array(list(map(len, found)), np.int64))
        parts = [self._stretches(at, range_bits) for at in range(0, len(self.data) - LENGTH + 1, SLICE_BYTES)]
        self.begin, self.size, self.key, self.text = map(np.concatenate, zip(*parts))

    def _stretches(self, at: int, range_bits: int) -> tuple[np.ndarray, ...]:
        """Those of the strings that begin in one slice of the data."""
        keys = string_keys(self.data[at : at + SLICE_BYTES + LENGTH - 1])
        inside = self.ends[np.searchsorted(self.ends, at, "right") : np.searchsorted(self.ends, at + len(keys) + LENGTH)]
        edges = np.concatenate([inside, inside - LENGTH + 1]) - at
        change = np.append(True, keys[1:] != keys[:-1])
        change[edges[(edges >= 0) & (edges < len(keys))]] = True
        begin = np.flatnonzero(change)
        size = np.diff(begin, append=len(keys))
        key = keys[begin]
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)  # least hashes are small numbers
        begin += at
        text = np.searchsorted(self.ends, begin, "right")
        whole = begin + LENGTH <= self.ends[text]
        return begin[whole], size[whole], (key >> np.uint64(32 - range_bits)).astype(np.int64)[whole], text[whole]

    def keep_keys(self, keys: np.ndarray) -> None:
        """Forget the stretches with other keys."""
        kept = np.isin(self.key, keys)
        self.begin, self.size, self.key, self.text = (
            column[kept] for column in (self.begin, self.size, self.key, self.text)
        )

    def numbers(self) -> np.ndarray:
        """A number per stretch, the same for equal ones; new numbers rise by one."""
        known: dict[bytes, int] = {}
        ends = (self.begin + self.size + LENGTH - 1).tolist()
        found = (known.setdefault(self.data[a:b], len(known)) for a, b in zip(self.begin.tolist(), ends))
        return np.fromiter(found, np.int64, len(ends))


def _ranges(part: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted column and where it stands."""
    values, begins = np.unique(part, return_index=True)
    for value, begin, end in zip(values.tolist(), begins.tolist(), [*begins[1:].tolist(), len(part)]):
        yield value, slice(begin, end)


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns)})


def first_of_strings(texts: bytes, begin: np.ndarray, size: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """The least id of each 50-byte string's holders, from a suffix array of some stretches.

    ``size`` strings begin in ``texts`` from ``begin`` on, and ``doc_ids`` hold them.
    """
    strings = np.ndarray((len(texts) - LENGTH + 1,), f"S{LENGTH}", texts, strides=(1,))
    strings = strings[np.repeat(begin, size) + _ramps(size)]
    order = np.argsort(strings)
    strings = strings[order]
    groups = np.flatnonzero(np.append(True, strings[1:] != strings[:-1]))
    least = np.minimum.reduceat(np.repeat(doc_ids, size)[order], groups)
    firsts = np.empty(len(order), np.int64)
    firsts[order] = np.repeat(least, np.diff(groups, append=len(order)))
    return firsts


def shared_keys(rows: pa.Table) -> pa.Table:
    """Of one range of keys, those that each bucket has in common with another text."""
    sent = [np.frombuffer(keys, np.uint32) for keys in rows.column("keys").to_pylist()]
    _, inverse, counts = np.unique(np.concatenate(sent), return_inverse=True, return_counts=True)
    shared = np.split(counts[inverse] > 1, np.cumsum(list(map(len, sent)))[:-1])
    buckets, parts = rows.column("bucket").to_pylist(), rows.column("part").to_pylist()
    found = [(b, p, np.unique(keys[kept]).tobytes()) for b, p, keys, kept in zip(buckets, parts, sent, shared)]
    return _table(KEY_SCHEMA, [row for row in found if row[2]])


def repeats_of_range(rows: pa.Table) -> pa.Table:
    """For the stretches of one range of keys, runs of strings that an earlier document has.

    A run says where it begins in its bucket, how many strings it has and the first document.
    """
    buckets, stored = rows.column("bucket").to_pylist(), rows.column("stretches").to_pylist()
    sent = [_unpack([one], 5) for one in stored]
    bucket = np.repeat(np.arange(len(sent)), [one.shape[1] for one in sent])
    key, begin, size, least, greatest = np.concatenate(sent, axis=1)
    texts = b"".join(map(zstandard.decompress, rows.column("texts").to_pylist()))
    lengths = size + LENGTH - 1
    place = np.cumsum(lengths) - lengths
    order = np.argsort(key, kind="stable")
    # A new round begins with the key in which the strings so far exceed the limit.
    before = np.cumsum(size[order]) - size[order]
    key_begins = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
    rounds = np.repeat(before[key_begins] // SORTED_STRINGS, np.diff(key_begins, append=len(order)))
    found: list[list[np.ndarray]] = [[] for _ in sent]
    for _, stretch in _ranges(rounds):
        some = order[stretch]
        known: dict[bytes, int] = {}
        ends = (place[some] + lengths[some]).tolist()
        pieces = (known.setdefault(texts[a:b], len(known)) for a, b in zip(place[some].tolist(), ends))
        number = np.fromiter(pieces, np.int64, len(some))
        _, one = np.unique(number, return_index=True)
        holders = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(holders, number, least[some])
        sizes = size[some[one]]
        firsts = first_of_strings(texts, place[some[one]], sizes, holders)
        # Back from the different stretches to those of each bucket.
        of, step = np.repeat(np.arange(len(some)), size[some]), _ramps(size[some])
        first = firsts[(np.cumsum(sizes) - sizes)[number[of]] + step]
        new = np.append(True, (first[1:] != first[:-1]) | (of[1:] != of[:-1]))
        runs = np.flatnonzero(new)
        of, step, first, many = of[runs], step[runs], first[runs], np.diff(runs, append=len(new))
        later = first < greatest[some[of]]
        of, columns = some[of[later]], (step[later], many[later], first[later])
        by_bucket = np.argsort(bucket[of], kind="stable")
        columns = np.stack([begin[of] + columns[0], *columns[1:]])[:, by_bucket]
        for number, run in _ranges(bucket[of][by_bucket]):
            found[number].append(columns[:, run])
    return _table(
        REPEAT_SCHEMA, [(b, _pack(*np.concatenate(runs, axis=1))) for b, runs in zip(buckets, found) if runs]
    )


def covered_bytes(texts: Bucket, repeats: np.ndarray) -> np.ndarray:
    """Which bytes of a bucket lie in a string that an earlier document has."""
    begin, many, first = repeats
    stretch = np.searchsorted(texts.begin, begin, "right") - 1
    step = begin - texts.begin[stretch]
    sought = texts.begin[stretch]
    texts.keep_keys(np.unique(texts.key[stretch]))
    number = texts.numbers()
    # Runs are known for one of equal stretches and hold for all.
    of = number[np.searchsorted(texts.begin, sought)]
    order = np.argsort(of, kind="stable")
    runs = np.bincount(of, minlength=number.max(initial=-1) + 1)
    times = runs[number]
    run = order[np.repeat((np.cumsum(runs) - runs)[number], times) + _ramps(times)]
    later = first[run] < np.repeat(texts.first_ids[texts.text], times)
    start = (np.repeat(texts.begin, times) + step[run])[later]
    size = len(texts.data) + 1
    change = np.bincount(start, minlength=size) - np.bincount(start + many[run][later] + LENGTH - 1, minlength=size)
    return np.cumsum(change[:-1]) > 0


def _dealt_texts(docs: DataFrame, buckets: int) -> DataFrame:
    """The texts that can have repeats, by bucket; equal texts fall into one bucket.

    A task sends a text once, and further rows only for smaller ids, without the text.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[bytes, int] = {}
        for batch in batches:
            for rows in text_slices(batch):
                sent, places = [], []
                for row, (digest, doc_id) in enumerate(zip(*map(pa.Array.to_pylist, rows.select(["digest", "doc_id"])))):
                    if digest not in least or doc_id < least[digest]:
                        sent.append(row)
                        places.append(None if digest in least else row)
                        least[digest] = doc_id
                texts = rows.column("text").take(pa.array(places, pa.int32()))
                rows = rows.take(pa.array(sent, pa.int32()))
                yield rows.set_column(rows.schema.get_field_index("text"), "text", texts)

    texts = docs.filter(f"doc_id is not null and octet_length(text) >= {LENGTH}").select(
        F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket"), "doc_id", "digest", "text"
    )
    return texts.mapInArrow(deal, TEXT_SCHEMA).repartition(buckets, "bucket")


def repeats_in_texts(docs: DataFrame) -> DataFrame:
    """For each different text of 50 bytes or more: its first id, and what it keeps.

    The texts are shuffled once; all three steps that need them read the same shuffle.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = max(6, (total // RANGE_BYTES).bit_length())
    ranges = 1 << range_bits
    texts = _dealt_texts(docs, max(64, total // BUCKET_BYTES)).groupBy("bucket")

    def send_keys(rows: pa.Table) -> pa.Table:
        bucket = Bucket(rows, range_bits)
        order = np.argsort(bucket.key, kind="stable")
        key, text = bucket.key[order], bucket.text[order]
        begins = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        ends = np.append(begins[1:], len(key)) - 1
        keys = np.repeat(key[begins], 1 + (text[begins] != text[ends]))  # twice if two texts here have it
        name = rows.column("bucket")[0].as_py()
        return _table(KEY_SCHEMA, [(name, p, keys[at].astype(np.uint32).tobytes()) for p, at in _ranges(keys >> 32)])

    def send_stretches(rows: pa.Table, shared: pa.Table) -> pa.Table:
        if not shared.num_rows:
            return _table(STRETCH_SCHEMA, [])
        bucket = Bucket(rows, range_bits)
        sent = zip(shared.column("part").to_pylist(), shared.column("keys").to_pylist())
        bucket.keep_keys(np.concatenate([(p << 32) | np.frombuffer(k, np.uint32).astype(np.int64) for p, k in sent]))
        number, ids = bucket.numbers(), bucket.first_ids[bucket.text]
        _, one = np.unique(number, return_index=True)
        least, greatest = ids[one], ids[one]
        np.minimum.at(least, number, ids)
        np.maximum.at(greatest, number, ids)
        order = np.argsort(bucket.key[one], kind="stable")
        one, least, greatest = one[order], least[order], greatest[order]
        columns = np.stack([bucket.key[one], bucket.begin[one], bucket.size[one], least, greatest])
        found, name = [], rows.column("bucket")[0].as_py()
        for part, at in _ranges(columns[0] >> 32):
            spans = zip(columns[1, at].tolist(), (columns[1, at] + columns[2, at] + LENGTH - 1).tolist())
            pieces = zstandard.compress(b"".join(bucket.data[a:b] for a, b in spans), 1)
            found.append((name, part, _pack(*columns[:, at]), pieces))
        return _table(STRETCH_SCHEMA, found)

    def remove(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return _table(RESULT_SCHEMA, [])
        bucket = Bucket(rows, range_bits)
        covered = covered_bytes(bucket, _unpack(repeats.column("repeats").to_pylist(), 3))
        data, begin, results = np.frombuffer(bucket.data, np.uint8), 0, []
        for digest, first_id, end in zip(bucket.digests, bucket.first_ids.tolist(), bucket.ends.tolist()):
            gone = covered[begin:end]
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
            kept = hashlib.sha256(data[begin:end][~gone]).hexdigest()
            results.append((digest, first_id, int(np.count_nonzero(gone)), spans, kept))
            begin = end
        return _table(RESULT_SCHEMA, results)

    # Rows are few and large, so the number of tasks is given and not derived from their size.
    keys = texts.applyInArrow(send_keys, KEY_SCHEMA).repartition(ranges, "part").groupBy("part")
    keys = keys.applyInArrow(shared_keys, KEY_SCHEMA)
    stretches = texts.cogroup(keys.groupBy("bucket")).applyInArrow(send_stretches, STRETCH_SCHEMA)
    repeats = stretches.repartition(ranges, "part").groupBy("part").applyInArrow(repeats_of_range, REPEAT_SCHEMA)
    return texts.cogroup(repeats.groupBy("bucket")).applyInArrow(remove, RESULT_SCHEMA)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text without the 50-byte strings that earlier documents have.

    Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept_sha256 (of the remaining bytes). Earlier means a smaller doc_id. A null text is
    empty. Rows without id lose nothing. An id may have several texts. Other columns are
    ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.unhex(F.md5("text")))
    searched = F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH)
    rows = docs.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.when(searched, F.col("digest")).alias("digest"),
        F.when(~searched, F.sha2("text", 256)).alias("whole"),
    )
    copy = F.col("first_id") < F.col("doc_id")
    return rows.join(repeats_in_texts(docs), "digest", "left").select(
        "doc_id",
        "n_bytes",
        F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(copy, 1).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copy, F.lit(hashlib.sha256().hexdigest())).otherwise(F.coalesce("kept", "whole")).alias("kept_sha256"),
    )
