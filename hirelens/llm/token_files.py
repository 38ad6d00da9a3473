"""Token ids in Parquet: one list per document, in ascending order of documents.

The ids are dictionary-encoded (a vocabulary is small), the numbers beside them are
delta-encoded, and row groups are kept small. Parquet's page index then lets a reader fetch
the metadata alone, or the tokens of a range of documents, without reading the rest.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from hirelens.llm.batches import BoundedCache, encoded_texts, text_slices, tokenizer_file
from hirelens.llm.byte_bpe import packed_lists

FILE_SCHEMA = "shard int, doc_id long, shard_start long, n_tokens long, ids array<int>"
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "shard_start", "n_tokens")},
}


# Marks that can follow a word, without those that special strings are made of.
PUNCTUATION = ".,;:!?*$%#&"


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file that lower-cases, and whose tokens never span white space.

    Letters and the punctuation after them are separate for the tokenizer, so each is
    remembered by itself. A plain word goes straight to the tokenizer's merges.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.by_part = BoundedCache(self._encode_part, limit=500_000)
        self.by_word = BoundedCache(self._encode_word, limit=500_000)

    def _encode_part(self, part: str) -> bytes:
        if part.isascii() and part.isalpha():
            return array("i", [token.id for token in self.merge(part.lower())]).tobytes()
        return array("i", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(PUNCTUATION)
        if len(letters) == len(text) or not letters[-1:].isalpha():
            return self.by_part[text]
        return self.by_part[letters] + self.by_part[text[len(letters) :]]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed 32-bit ids of each UTF-8 text."""
        # Special strings are written in lower case; only there case matters.
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        return [b"".join(map(self.by_word.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One WordEncoder per tokenizer and Python worker, so that its caches outlive a task."""
    return WordEncoder(definition)


def write_token_files(
    docs: DataFrame, folder: str, end_id: int | None = None, path: str | None = None
) -> None:
    """Encode every text and write the ids to ``folder`` in ascending order of doc_id.

    ``path`` names the tokenizer (by default ``word_bpe_49k.json`` in TOKENIZER_DIR);
    ``end_id`` is appended to every document. A null text has no ids of its own. Null ids
    come first and repeated ones follow each other; other columns are not written.
    """
    with open(tokenizer_file(path, "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    ending = b"" if end_id is None else array("i", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = word_encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch):
                packed = [ids + ending for ids in encoder.encode(list(encoded_texts(rows)))]
                starts = []
                for ids in packed:
                    starts.append(start)
                    start += len(ids) // 4
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard] * len(packed), pa.int32()),
                        rows.column("doc_id"),
                        pa.array(starts, pa.int64()),
                        pa.array([len(ids) // 4 for ids in packed], pa.int64()),
                        packed_lists(packed),
                    ],
                    ["shard", "doc_id", "shard_start", "n_tokens", "ids"],
                )

    ordered = (
        docs.selectExpr("cast(doc_id as long) doc_id", "monotonically_increasing_id() place", "text")
        .repartitionByRange("doc_id", "place")  # the place splits a much repeated id
        .sortWithinPartitions("doc_id", "place")
    )
    ordered.select("doc_id", "text").mapInArrow(encode, FILE_SCHEMA).write.options(
        **FILE_OPTIONS
    ).parquet(folder)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the token files as written."""
    return spark.read.schema(FILE_SCHEMA).parquet(folder)


def with_starts(files: DataFrame) -> DataFrame:
    """``files`` with ``start``, the number of all ids before each document, in place of its shard."""
    # One row per written shard: small enough to be summed up in order by one task.
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    others = [c for c in files.columns if c not in ("shard", "doc_id", "shard_start")]
    start = (F.col("base") + F.col("shard_start")).alias("start")
    return files.join(starts, "shard").select("doc_id", start, *others)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids per document; ``start`` counts all ids before it."""
    return with_starts(stored_tokens(spark, folder))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the CRC-32 of the ids, as little-endian 32-bit integers, in place of the ids."""
    others = [c for c in tokens.columns if c != "ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [
                zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch.column("ids")
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(sums, pa.int64())], [*others, "ids_crc32"]
            )

    kept = tokens.select(*others, "ids")
    return kept.mapInArrow(check, StructType([*kept.schema.fields[:-1], StructField("ids_crc32", LongType())]))
