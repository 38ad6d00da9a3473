"""How the tokens of two tokenizers correspond, document by document and across the corpus.

Both tokenizers cut the same bytes. Where tokens of both end, a group ends; tokens of one
group are linked. A pair of token ids counts once for every document that links it.

The counts are made as an external sort would make them. Tasks align their documents and
write runs: the linked pairs in order of the first tokenizer's id, compressed, with the
documents of each pair. Ranges of ids from all runs are merged through a heap. That adds up
the documents of a pair, shows the most frequent partner of an id as soon as its pairs have
passed, and sends both back to the runs, where they are summed up per document.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from itertools import accumulate, groupby, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelens.llm.batches import text_slices, tokenizer_file
from hirelens.sources.storage import run_folder

# Text behind one run, and compressed pairs that one task merges.
RUN_BYTES = 6 << 20
MERGE_BYTES = 32 << 20

DOC_FIELDS = "doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"
RUN_SCHEMA = f"run long, docs array<struct<{DOC_FIELDS}>>, pairs binary, links binary"
LINK_SCHEMA = f"{DOC_FIELDS.replace(':', '')}, n_best long, count_sum long"

# No token of either kind crosses these places: a space or a line feed after other text, or a
# space between other white space and text.
CUT = re.compile(r"(?<=\S)(?=[ \n])|(?<=[^\S ])(?= \S)")
DOUBLE_SPACE = re.compile(r"\s\s")


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Aligner:
    """Aligns stretches of text between two tokenizers, and remembers those it has met."""

    def __init__(self, definition: str, model: bytes, limit: int = 300_000):
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet, vocabulary = _byte_alphabet(), json.loads(definition)["model"]["vocab"]
        self.first_bytes = {i: bytes(alphabet.get(c, 0) for c in token) for token, i in vocabulary.items()}
        size = self.second.get_piece_size()
        pieces = [self.second.id_to_piece(i) for i in range(size)]
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.blank, self.width, self.limit = pieces.index("▁"), size, limit
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[bytes] = []
        # Per stretch: tokens of both, groups, links, whether it is sound, where its links end.
        self.sizes = array("q")
        self.links = array("q")  # pair, occurrences, pair, occurrences, ...

    def _learn(self, stretches: list[str]) -> None:
        firsts = self.first.encode_batch(stretches, add_special_tokens=False)
        seconds = self.second.encode([s.removeprefix(" ") for s in stretches], num_threads=1)
        for stretch, first, b in zip(stretches, firsts, seconds):
            # The second tokenizer puts a space in front; none belongs before a line feed.
            a, b = first.ids, b[1:] if stretch[0] != " " and b[:1] == [self.blank] else b or [self.blank]
            a_bytes, b_bytes = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
            whole = stretch.encode()
            sound = b"".join(a_bytes) == whole == b"".join(b_bytes)
            self.number[stretch] = len(self.groups)
            self._align(a, b, list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes))), sound)

    def _align(self, a: list[int], b: list[int], a_ends: list[int], b_ends: list[int], sound: bool) -> None:
        groups, links, at_a, at_b, n_links, width = [], self.links, 0, 0, 0, self.width
        place = dict(zip(b_ends, range(1, len(b) + 1))) if sound else {}
        for to_a, end in enumerate(a_ends, 1):
            to_b = place.get(end)
            if to_b is None:
                continue
            if to_a == at_a + 1 and to_b == at_b + 1:
                groups.append(f"{a[at_a]}|{b[at_b]}")
                links.append(a[at_a] * width + b[at_b])
                links.append(1)
                n_links += 1
            else:
                one, other = a[at_a:to_a], b[at_b:to_b]
                groups.append(f"{','.join(map(str, one))}|{','.join(map(str, other))}")
                n_links += len(one) * len(other)
                # Long groups repeat few ids many times.
                many = len(one) * len(other) > 100
                others = Counter(other).items() if many else [(j, 1) for j in other]
                for i, times in Counter(one).items() if many else [(i, 1) for i in one]:
                    for j, more in others:
                        links.append(i * width + j)
                        links.append(times * more)
            at_a, at_b = to_a, to_b
        self.groups.append(";".join(groups).encode())
        self.sizes.extend((len(a), len(b), len(groups), n_links, sound, len(links) // 2))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, ...]]:
        """Sizes per text, digests of the groups, and links as (text, pair, occurrences)."""
        cut = [self._cut(text) if text else [] for text in texts]
        new = set().union(*cut).difference(self.number)
        if len(self.number) + len(new) > self.limit:
            self._forget()
            new = set().union(*cut)
        if new:
            self._learn(list(new))
        numbers = [list(map(self.number.__getitem__, stretches)) for stretches in cut]
        lengths = np.array(list(map(len, numbers)), np.int64)
        flat = np.fromiter((n for one in numbers for n in one), np.int64, int(lengths.sum()))
        of_text = np.repeat(np.arange(len(texts)), lengths)
        table = np.frombuffer(self.sizes, np.int64).reshape(-1, 6)
        sound = (lengths > 0) & (np.bincount(of_text[table[flat, 4] == 0], minlength=len(texts)) == 0)
        sums = np.append(np.zeros((1, 4), np.int64), np.cumsum(table[flat, :4], axis=0), axis=0)
        ends = np.cumsum(lengths)
        sizes = (sums[ends] - sums[ends - lengths]) * sound[:, None]
        digests = [
            hashlib.sha256(b";".join(map(self.groups.__getitem__, one))).hexdigest() if fine else ""
            for one, fine in zip(numbers, sound.tolist())
        ]
        # A stretch that a text repeats is expanded once, with its number of copies.
        used, copies = np.unique((of_text * len(table) + flat)[sound[of_text]], return_counts=True)
        of_text, stretch = np.divmod(used, max(len(table), 1))
        pairs = np.frombuffer(self.links, np.int64).reshape(-1, 2)
        begin = np.where(stretch > 0, table[stretch - 1, 5], 0)
        size = table[stretch, 5] - begin
        place = np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)
        return sizes, digests, (np.repeat(of_text, size), pairs[place, 0], pairs[place, 1] * np.repeat(copies, size))

    @staticmethod
    def _cut(text: str) -> list[str]:
        """Stretches of a space and the text that are tokenized independently of each other."""
        text = " " + text
        if DOUBLE_SPACE.search(text):
            return CUT.split(text)
        parts = text.replace("\n", " \n").split(" ")[1:]
        return [part if part[:1] == "\n" else " " + part for part in parts]


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One Aligner per Python worker, so that what it remembers outlives a task."""
    return Aligner(definition, model)


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(c.astype(np.int64).tobytes() for c in columns), 1)


def _unpack(stored: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(stored), np.int64).reshape(columns, -1)


def _sorted_run(number: int, parts: list[tuple]) -> pa.RecordBatch:
    """One run of aligned documents: its pairs in order with their documents."""
    ids, sizes, digests, links = zip(*parts)
    offsets = np.cumsum([0, *map(len, ids)])
    size = int(offsets[-1])
    text = np.concatenate([link[0] + offset for link, offset in zip(links, offsets)])
    pair, times = (np.concatenate([link[k] for link in links]) for k in (1, 2))
    key = pair * size + text
    order = np.argsort(key)
    key = key[order]
    firsts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    times = np.add.reduceat(times[order], firsts) if len(firsts) else times
    pair, text = np.divmod(key[firsts], size)
    pairs, documents = np.unique(pair, return_counts=True)
    columns = [pa.concat_arrays(ids), *(pa.array(column) for column in np.concatenate(sizes).T)]
    columns.append(pa.array([digest for part in digests for digest in part], pa.string()))
    names = [field.split(":")[0] for field in DOC_FIELDS.split(", ")]
    docs = pa.ListArray.from_arrays(pa.array([0, size], pa.int32()), pa.StructArray.from_arrays(columns, names))
    stored = [pa.array([x], pa.binary()) for x in (_pack(pairs, documents), _pack(text, times))]
    return pa.RecordBatch.from_arrays([pa.array([number]), docs, *stored], ["run", "docs", "pairs", "links"])


def merge_counts(width: int, runs: list[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
    """For each run, the documents of its pairs in all runs, doubled, plus 1 for an id's most frequent."""
    entries = [zip(*_unpack(stored, 2).tolist(), repeat(n)) for n, (_, stored) in enumerate(runs)]
    returned: list[list[int]] = [[] for _ in runs]
    for _, pairs in groupby(merge(*entries), lambda entry: entry[0] // width):
        pairs, totals = list(pairs), defaultdict(int)
        for pair, documents, _ in pairs:
            totals[pair] += documents
        highest = max(totals.values())
        for pair, _, n in pairs:
            returned[n].append(2 * totals[pair] + (totals[pair] == highest))
    for (run, _), totals in zip(runs, returned):
        yield run, _pack(np.array(totals, np.int64))


def token_links(docs: DataFrame, first_path: str | None = None, second_path: str | None = None) -> DataFrame:
    """One row per row of ``docs``: how its tokens correspond between two tokenizers.

    ``first_path`` names a byte-level ``tokenizers`` file, ``second_path`` a ``sentencepiece``
    model with byte fallback (by default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    TOKENIZER_DIR); both are read where the job is submitted. Columns: the tokens of
    both, the groups and links, ``groups_sha256`` (digest of ``a1,a2|b1;a3|b2,b3``),
    ``n_best`` (links whose pair occurs in as many documents as any pair of its first id) and
    ``count_sum`` (documents of each link's pair, added up). A null or empty text, or one that
    a tokenizer doesn't give back byte for byte, has no tokens: zeros and an empty digest. Null
    and repeated ids pass through; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token_links")
    with open(tokenizer_file(first_path, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(tokenizer_file(second_path, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    width = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    first_ids = max(json.loads(definition)["model"]["vocab"].values()) + 1
    shared = spark.sparkContext.broadcast((definition, model))

    def write_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, number = aligner(*shared.value).align, TaskContext.get().partitionId() << 32
        parts, held = [], 0
        for batch in batches:
            for rows in text_slices(batch):
                parts.append((rows.column("doc_id"), *align(rows.column("text").to_pylist())))
                held += rows.column("text").nbytes
                if held >= RUN_BYTES:
                    yield _sorted_run(number, parts)
                    parts, held, number = [], 0, number + 1
        if parts:
            yield _sorted_run(number, parts)

    docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(write_runs, RUN_SCHEMA).write.parquet(
        f"{folder}/runs"
    )
    runs = spark.read.parquet(f"{folder}/runs")
    total = runs.agg(F.sum(F.octet_length("pairs"))).first()[0] or 0
    ranges = min(first_ids, max(64, total // MERGE_BYTES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, stored in zip(batch.column("run").to_pylist(), batch.column("pairs")):
                pairs, documents = _unpack(stored.as_py(), 2)
                part = pairs // width * ranges // first_ids
                found, begins = np.unique(part, return_index=True)
                blocks = [_pack(pairs[a:b], documents[a:b]) for a, b in zip(begins, [*begins[1:], len(part)])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int32()), pa.array([run] * len(found), pa.int64()), pa.array(blocks, pa.binary())],
                    ["part", "run", "pairs"],
                )

    def count(group: pa.Table) -> pa.Table:
        part = group.column("part")[0]
        merged = list(merge_counts(width, list(zip(group.column("run").to_pylist(), group.column("pairs").to_pylist()))))
        found, blocks = zip(*merged)
        return pa.table({"run": found, "part": pa.array([part.as_py()] * len(found), pa.int32()), "totals": blocks})

    dealt = runs.select("run", "pairs").mapInArrow(deal, "part int, run long, pairs binary")
    counted = dealt.groupBy("part").applyInArrow(count, "run long, part int, totals binary")
    returned = counted.groupBy("run").agg(F.sort_array(F.collect_list(F.struct("part", "totals"))).alias("returned"))

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                documents = batch.column("docs")[row].values
                text, times = _unpack(batch.column("links")[row].as_py(), 2)
                found = batch.column("returned")[row].as_py() or []
                totals = np.concatenate([np.zeros(0, np.int64), *(_unpack(part["totals"], 1)[0] for part in found)])
                total = np.repeat(totals, _unpack(batch.column("pairs")[row].as_py(), 2)[1])
                best, sums = np.zeros(len(documents), np.int64), np.zeros(len(documents), np.int64)
                np.add.at(best, text, times * (total & 1))
                np.add.at(sums, text, times * (total >> 1))
                columns = [*documents.flatten(), pa.array(best), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in LINK_SCHEMA.split(", ")])

    return runs.join(returned, "run", "left").select("docs", "pairs", "links", "returned").mapInArrow(sum_up, LINK_SCHEMA)
