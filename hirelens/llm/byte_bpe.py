"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one last token: that of its own encoding. A
token can follow another exactly if the two, joined and encoded afresh, come out as the
same two tokens. So the last token of each prefix follows from those of shorter prefixes,
and a table of them stays valid under appends and is mended locally after an edit.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.batches import BoundedCache, encoded_texts, text_slices, tokenizer_file

# How texts are cut into pieces that are encoded separately, as published with the ranks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A space before anything but white space always begins a piece.
SURE_BREAK = re.compile(r" (?=\S)")
# Length of the beginnings of pieces whose tables are kept.
SHARED_BYTES = 7

DECODED_SCHEMA = "doc_id long, ids array<int>, decoded binary"


class Ranks:
    """A rank file: token bytes and ids, and which tokens may stand next to each other."""

    def __init__(self, content: bytes):
        pairs = (line.split() for line in content.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        by_id = {rank: token for token, rank in self.ids.items()}
        self.tokens = pa.array([by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary())
        self.longest = max(map(len, self.ids))
        self.beginnings = {token[:size] for token in self.ids for size in range(1, len(token) + 1)}
        self.halves: dict[bytes, tuple[bytes, ...]] = {}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}

    def split(self, token: bytes) -> tuple[bytes, ...]:
        """The parts that merging has made of a token just before it makes the token itself.

        Two parts, or one for a single byte; more if merging never gets to the token.
        """
        parts = self.halves.get(token)
        if parts is None:
            rank, parts = self.ids[token], [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                joined = [self.ids.get(a + b, rank) for a, b in zip(parts, parts[1:])]
                lowest = min(joined)
                if lowest >= rank:
                    break
                at = joined.index(lowest)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            parts = self.halves[token] = tuple(parts)
        return parts

    def can_follow(self, left: bytes, right: bytes) -> bool:
        """Whether ``left`` + ``right`` is encoded as just these two tokens.

        An empty ``left`` asks whether ``right`` alone is encoded as itself.
        Undoes the merges inside both tokens, latest first. At each point in time the two
        parts that touch must not have had an earlier merge with each other; of equal merges
        the one further left comes first.
        """
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) > 250_000:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self._can_follow(left, right)
        return known

    def _can_follow(self, left: bytes, right: bytes) -> bool:
        ids, never = self.ids, len(self.ids)
        if not left:
            return len(self.split(right)) <= 2
        if len(self.split(left)) > 2 or len(self.split(right)) > 2:
            return False
        limit = never
        while True:
            if ids.get(left + right, never) < limit:
                return False
            if len(left) > 1 and (len(right) == 1 or ids[left] > ids[right]):
                limit, left = ids[left], self.split(left)[1]
            elif len(right) > 1:
                limit, right = ids[right] + 1, self.split(right)[0]
            else:
                return True


class PrefixTable:
    """The last token of every prefix of one piece, open to appends and edits."""

    def __init__(self, ranks: Ranks, piece: bytes = b""):
        self.ranks, self.piece, self.last = ranks, b"", [b""]
        self.append(piece)

    def _extend(self, stop: int) -> None:
        """Find the last token of each further prefix, up to ``stop`` bytes."""
        ranks, piece, last = self.ranks, self.piece, self.last
        ids, beginnings, known = ranks.ids, ranks.beginnings, ranks.neighbours.get
        first = max(0, len(last) - ranks.longest)
        for end in range(len(last), stop + 1):
            while piece[first:end] not in beginnings:  # no token from here reaches this far
                first += 1
            for start in range(first, end):
                token = piece[start:end]
                if token in ids:
                    fits = known((last[start], token))
                    if fits is None:
                        fits = ranks.can_follow(last[start], token)
                    if fits:
                        break
            last.append(token)  # a single byte at least always fits

    def append(self, more: bytes) -> None:
        """Add bytes at the end; no earlier prefix changes."""
        self.piece += more
        self._extend(len(self.piece))

    def grown(self, more: bytes) -> PrefixTable:
        """A table of this piece with ``more`` bytes at its end; this one stays as it is."""
        table = PrefixTable(self.ranks)
        table.piece, table.last = self.piece, self.last.copy()
        table.append(more)
        return table

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of ``piece[start:stop]`` and mend the table behind it.

        Mending ends once as many prefixes in a row as the longest token has bytes have
        the last token they had before: all later ones depend on nothing else.
        """
        old, shift = self.last, len(new) - (stop - start)
        self.piece = self.piece[:start] + new + self.piece[stop:]
        self.last = old[: start + 1]
        same = 0
        for end in range(start + 1, len(self.piece) + 1):
            self._extend(end)
            past_edit = end > start + len(new)
            same = same + 1 if past_edit and self.last[end] == old[end - shift] else 0
            if same >= self.ranks.longest:
                self.last += old[end - shift + 1 :]
                break

    def tokens(self) -> list[bytes]:
        """The encoding, read backwards from the end."""
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end])
            end -= len(self.last[end])
        return found[::-1]


class ByteEncoder:
    """Encodes whole texts; ids travel as packed 32-bit integers."""

    def __init__(self, content: bytes):
        self.ranks = Ranks(content)
        self.pieces = regex.compile(SPLIT_PATTERN)
        # Many pieces begin alike, and the table of a beginning holds for all of them.
        self.by_beginning = BoundedCache(partial(PrefixTable, self.ranks), limit=50_000)
        self.by_piece = BoundedCache(self._encode_piece, limit=250_000)
        self.by_chunk = BoundedCache(self._encode_chunk, limit=500_000)

    def _encode_piece(self, piece: bytes) -> bytes:
        ids = self.ranks.ids
        if piece in ids:  # a piece that is a token needs no merging
            return array("i", [ids[piece]]).tobytes()
        table = self.by_beginning[piece[:SHARED_BYTES]].grown(piece[SHARED_BYTES:])
        return array("i", [ids[t] for t in table.tokens()]).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk[:1] == " " and chunk[1:].isalpha() and max(chunk) < "\u0250":
            return self.by_piece[chunk.encode()]  # a plain Latin word is one piece
        return b"".join([self.by_piece[p.encode()] for p in self.pieces.findall(chunk)])

    def encode(self, text: str) -> bytes:
        first, *rest = SURE_BREAK.split(text)
        return self.by_chunk[first] + b"".join([self.by_chunk[" " + part] for part in rest])


@lru_cache(maxsize=2)
def byte_encoder(content: bytes) -> ByteEncoder:
    """One ByteEncoder per tokenizer and Python worker, so that its caches outlive a task."""
    return ByteEncoder(content)


def _read(path: str | None) -> bytes:
    with open(tokenizer_file(path, "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_lists(packed: list[bytes]) -> pa.ListArray:
    """Arrow lists of the 32-bit integers that each element packs."""
    ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), np.int32))


def _encoded(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id and text as batches of doc_id and ids."""
    encoder = byte_encoder(content)
    for batch in batches:
        for rows in text_slices(batch):
            ids = packed_lists([encoder.encode(text.decode()) for text in encoded_texts(rows)])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id and ids with the bytes that the ids stand for."""
    tokens = byte_encoder(content).ranks.tokens
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = batch.slice(start, 1000)
            ids = rows.column("ids").fill_null([])
            # The tokens of all rows lie behind each other, so a row's bytes are one stretch.
            taken = tokens.take(ids.flatten())
            sizes = pc.fill_null(pc.binary_length(taken), 0)
            token_ends = np.cumsum(np.append(0, sizes.to_numpy()))
            row_ends = np.cumsum(np.append(0, pc.list_value_length(ids).to_numpy()))
            ends = token_ends[row_ends].astype(np.int32)
            data = taken.buffers()[2]
            texts = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), data])
            yield pa.RecordBatch.from_arrays([*rows.columns, texts], ["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and ``ids`` (array of int) for every row of ``docs``, without special tokens.

    ``path`` names a rank file (by default ``byte_bpe_50k.tiktoken`` in TOKENIZER_DIR), read
    where the job is submitted. A null or empty text has no ids; null and repeated ids pass
    through; other columns are ignored.
    """
    content = docs.sparkSession.sparkContext.broadcast(_read(path))
    source = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return source.mapInArrow(
        lambda batches: _encoded(batches, content.value), "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the column ``decoded``: the bytes that the ids stand for.

    Null ids decode to no bytes.
    """
    content = encoded.sparkSession.sparkContext.broadcast(_read(path))
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(batches, content.value), DECODED_SCHEMA
    )


def encode_and_decode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``decode_ids`` of ``encode_texts`` in one pass, so a task needs a single Python worker."""
    content = docs.sparkSession.sparkContext.broadcast(_read(path))
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, content.value), content.value), DECODED_SCHEMA
    )


def encoding_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every text; digests of both show whether a round trip is exact.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces) and
    decoded_sha256 (of the decoded bytes).
    """
    return encode_and_decode(docs, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
