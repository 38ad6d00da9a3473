"""Token counts of whole texts, by byte-pair merging that never builds token ids.

The number of tokens of a word is its number of initial symbols less the merges applied
to it. Merging keeps the symbols in a linked list and the adjacent pairs in a heap, and
repeatedly pops the pair of the lowest rank. Words repeat, so each task keeps the counts
of the words it has met in a bounded cache.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import PreTokenizedString, Tokenizer

from hirelens.llm.batches import BoundedCache, encoded_texts, text_slices, tokenizer_file

COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def tokens_after_merging(symbols: Sequence[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left once every applicable merge, lowest rank first, is done."""
    parts = list(symbols)
    following = list(range(1, len(parts) + 1))
    previous = list(range(-1, len(parts) - 1))
    heap = [
        (ranks[pair], at, pair) for at, pair in enumerate(zip(parts, parts[1:])) if pair in ranks
    ]
    heapify(heap)
    merges, end = 0, len(parts)
    while heap:
        _, left, pair = heappop(heap)
        right = following[left]
        if right >= end or (parts[left], parts[right]) != pair:
            continue  # one of the two symbols has since become part of another
        parts[left], parts[right] = pair[0] + pair[1], ""
        merges += 1
        after = following[left] = following[right]
        if after < end:
            previous[after] = left
            pair = (parts[left], parts[after])
            if pair in ranks:
                heappush(heap, (ranks[pair], left, pair))
        before = previous[left]
        if before >= 0:
            pair = (parts[before], parts[left])
            if pair in ranks:
                heappush(heap, (ranks[pair], before, pair))
    return end - merges


class TokenCounter:
    """Counts tokens as a ``tokenizers`` BPE file with word ends and dropped white space does."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.by_piece = BoundedCache(self._count_piece)
        self.by_word = BoundedCache(self._count_word, limit=1_000_000)

    def _count_piece(self, piece: str) -> int:
        return tokens_after_merging([*piece[:-1], piece[-1] + self.word_end], self.ranks)

    def _count_word(self, word: bytes) -> int:
        text = word.decode()
        found = len(self.special.findall(text))
        for part in self.special.split(text):
            if part:
                pieces = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part))
                found += sum(self.by_piece[piece] for piece, _ in pieces if piece)
        return found

    def _learn(self, words: list[bytes]) -> None:
        """Count new words in one go: the pre-tokenizer costs far more per call than per word.

        A piece belongs to the word in which it begins in the text as given.
        """
        text = b" ".join(words).decode()
        if self.special.search(text):
            return  # these words are counted one by one
        pieces = PreTokenizedString(text)
        pieces.normalize(self.normalizer.normalize)
        self.pre_tokenizer.pre_tokenize(pieces)
        counts, at, end = [0] * len(words), -1, 0
        by_piece, ends = self.by_piece, accumulate(len(word.decode()) + 1 for word in words)
        for piece, (start, _), _ in pieces.get_splits("original", "char"):
            while start >= end:
                at, end = at + 1, next(ends)
            counts[at] += by_piece[piece]
        if len(self.by_word) + len(words) > self.by_word.limit:
            self.by_word.clear()
        self.by_word.update(zip(words, counts))

    def count(self, texts: list[bytes]) -> list[int]:
        """Tokens of whole UTF-8 texts. No token spans ASCII white space."""
        split = [text.split() for text in texts]
        new = [w for w in set().union(*split).difference(self.by_word) if len(w) < 256]
        for start in range(0, len(new), 500):
            self._learn(new[start : start + 500])
        return [sum(map(self.by_word.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def token_counter(definition: str) -> TokenCounter:
    """One TokenCounter per tokenizer and Python worker, so that its caches outlive a task."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, limit: int = 2048, path: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens and whether they exceed ``limit``.

    ``path`` names a ``tokenizers`` file whose pre-tokenizer drops white space (by default
    ``word_bpe_49k.json`` in TOKENIZER_DIR); it is read where the job is submitted. A null
    text counts as empty, with 0 tokens; null and repeated ids pass through; other columns
    are ignored.
    """
    with open(tokenizer_file(path, "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(definition.value)
        for batch in batches:
            for rows in text_slices(batch):
                texts = list(encoded_texts(rows))
                counts = counter.count(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(map(len, texts), pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array([n > limit for n in counts], pa.bool_()),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, COUNT_SCHEMA)
