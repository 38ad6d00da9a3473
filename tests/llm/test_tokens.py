"""Counting, encoding and storing tokens, against the tokenizers' own libraries."""

import base64
import hashlib
import os
import random
import zlib
from array import array

import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelens.llm import byte_bpe, token_counts, token_files
from tests.llm.samples import SCHEMA, rows


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_encoding():
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    return tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def in_order(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_counts_match_the_library(spark):
    words = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    docs = spark.createDataFrame(rows(), SCHEMA).withColumn("n_tokens", F.lit("clash"))
    expected = []
    for doc_id, text, *_ in rows():
        n = len(words.encode(text or "", add_special_tokens=False).ids)
        expected.append((doc_id, len((text or "").encode()), n, n > 50))
    assert in_order(token_counts.count_tokens(docs, limit=50)) == sorted(expected, key=repr)


def test_counts_of_odd_words_learned_together():
    """Made-up texts with every kind of white space, combining marks and special strings."""
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, pick = Tokenizer.from_str(definition), random.Random(11)
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    parts = [*spaces, *" " * 30, "\u0301", "\u200b", "\ufeff", "\x00", "<|endoftext|>", "12", "km", "don't", "éclair", "e", "İ", "ﬁ", "日本"]
    parts += [f"word{n}" for n in range(40)]
    for _ in range(60):
        texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(60))) for _ in range(50)]
        if pick.random() < 0.7:
            texts = [text.replace("<|endoftext|>", "") for text in texts]
        counts = token_counts.TokenCounter(definition).count([text.encode() for text in texts])
        assert counts == [len(found.ids) for found in library.encode_batch(texts, add_special_tokens=False)]


def test_merging_stops_when_no_pair_has_a_rank():
    ranks = {("a", "b"): 0, ("ab", "c"): 1, ("b", "c"): 2}
    assert token_counts.tokens_after_merging("abcbc", ranks) == 2
    assert token_counts.tokens_after_merging("x", ranks) == 1


def test_byte_encoding_matches_the_library_and_decodes_exactly(spark):
    library = byte_encoding()
    expected = []
    for doc_id, text, *_ in rows():
        ids = library.encode_ordinary(text or "")
        digests = (" ".join(map(str, ids)).encode(), (text or "").encode())
        expected.append((doc_id, len(ids), *(hashlib.sha256(d).hexdigest() for d in digests)))
    found = byte_bpe.encoding_digests(spark.createDataFrame(rows(), SCHEMA))
    assert in_order(found) == sorted(expected, key=repr)


def test_decoding_stored_ids(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs))
    assert in_order(decoded.selectExpr("doc_id", "cast(decoded AS string)")) == sorted(
        ((doc_id, text or "") for doc_id, text, *_ in rows()), key=repr
    )


def test_decoding_rows_without_ids(spark):
    encoded = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>").coalesce(1)
    assert [bytes(row.decoded) for row in byte_bpe.decode_ids(encoded).collect()] == [b"", b""]


def test_prefix_table_survives_appends_and_edits():
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.Ranks(file.read())
    library, pick = byte_encoding(), random.Random(5)
    table = byte_bpe.PrefixTable(ranks)
    for _ in range(300):
        new = bytes(pick.choice(b"thinganderoxq") for _ in range(pick.randrange(12)))
        start = pick.randint(0, len(table.piece))
        if pick.random() < 0.4:
            table.append(new)
        else:
            table.replace(start, min(len(table.piece), start + pick.randrange(12)), new)
        if table.piece and table.piece not in ranks.ids:
            ids = [ranks.ids[token] for token in table.tokens()]
            assert ids == library.encode_ordinary(table.piece.decode())


def test_token_files_hold_every_document_in_order(spark, scratch):
    words = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5).withColumn("shard", F.lit("clash"))
    token_files.write_token_files(docs, f"{scratch}/tokens", end_id=2)
    found = token_files.with_checksums(token_files.read_token_files(spark, f"{scratch}/tokens"))
    found = sorted(found.collect(), key=lambda row: row.start)
    texts = {doc_id: text for doc_id, text, *_ in rows() if doc_id is not None}
    assert len(found) == len(rows())
    assert [row.doc_id for row in found[2:]] == sorted(d for d, *_ in rows() if d is not None)
    start = 0
    for row in found:
        assert row.start == start
        start += row.n_tokens
        if row.doc_id is not None:
            ids = [*words.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
            assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(array("I", ids)))


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    token_files.write_token_files(docs, f"{scratch}/tokens", end_id=2)
    assert token_counts.count_tokens(docs).count() == 0
    assert byte_bpe.encoding_digests(docs).count() == 0
    assert token_files.read_token_files(spark, f"{scratch}/tokens").count() == 0


def test_pieces_with_one_beginning_share_its_table():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = byte_bpe.ByteEncoder(file.read())
    pieces = [b" zqxjvwkab", b" zqxjvwkcd", b" zqxjvwk"]
    found = [encoder.by_piece[piece] for piece in pieces]
    alone = [[encoder.ranks.ids[t] for t in byte_bpe.PrefixTable(encoder.ranks, piece).tokens()] for piece in pieces]
    assert [list(array("i", ids)) for ids in found] == alone
    assert len(encoder.by_beginning) == 1
