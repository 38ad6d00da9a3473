"""Links between two tokenizers against whole texts tokenized by the libraries."""

import hashlib
import json
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from hirelens.llm import token_links
from tests.llm.samples import SCHEMA, rows


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts(seed, size):
    """Made-up texts that mix words with all kinds of white space, marks and special strings."""
    pick = random.Random(seed)
    parts = [*" \n\t\r\x0b\x85\xa0　\x1c'", "  ", "\r\n", " \n ", "   ", "don't", "Straße", "日本語", "▁", "́"]
    parts += ["a", "the", "river", "1984", "<s>", "<|endoftext|>", "🙂", ";\r", "...", "ﬁ", "\x00"] + [" word"] * 6
    return ["".join(pick.choice(parts) for _ in range(pick.randrange(25))) for _ in range(size)]


def brute_force(documents):
    first = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    alphabet = token_links._byte_alphabet()
    assert len(set(alphabet.values())) == 256
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        assert set("".join(json.load(file)["model"]["vocab"]).replace("<|endoftext|>", "")) <= set(alphabet)

    def piece_bytes(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    aligned, counts = [], Counter()
    for _, text, *_ in documents:
        groups, whole = [], f" {text}".encode()
        if text:
            a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
            a_bytes = [bytes(map(alphabet.get, first.id_to_token(i))) for i in a]
            b_bytes = list(map(piece_bytes, b))
            if b"".join(a_bytes) == whole == b"".join(b_bytes):
                ends = [set(), set()]
                for side, tokens in enumerate((a_bytes, b_bytes)):
                    ends[side] = {sum(map(len, tokens[: n + 1])) for n in range(len(tokens))}
                both, owner = sorted(ends[0] & ends[1]), defaultdict(lambda: ([], []))
                for side, (ids, tokens) in enumerate(((a, a_bytes), (b, b_bytes))):
                    at = 0
                    for i, token in zip(ids, tokens):
                        at += len(token)
                        owner[next(end for end in both if end >= at)][side].append(i)
                groups = [owner[end] for end in both]
        links = [(i, j) for one, other in groups for i in one for j in other]
        counts.update(set(links))
        aligned.append((groups, links))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for (doc_id, *_), (groups, links) in zip(documents, aligned):
        text = ";".join(f"{','.join(map(str, one))}|{','.join(map(str, other))}" for one, other in groups)
        yield (
            doc_id,
            sum(len(one) for one, _ in groups),
            sum(len(other) for _, other in groups),
            len(groups),
            len(links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
            sum(counts[link] == best[link[0]] for link in links),
            sum(counts[link] for link in links),
        )


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_links, "RUN_BYTES", 2000)
    made = [row for row in rows() if len(row[1] or "") < 5000]
    made += [(100 + n, text, None, None, 0) for n, text in enumerate(odd_texts(4, 500))]
    docs = spark.createDataFrame(made, SCHEMA).withColumnRenamed("lang", "run").repartition(3)
    found = token_links.token_links(docs)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(brute_force(made), key=repr)


def test_empty_table(spark):
    assert token_links.token_links(spark.createDataFrame([], SCHEMA)).count() == 0
