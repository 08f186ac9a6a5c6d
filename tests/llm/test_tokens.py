"""Token counts and ids against the public tokenizer libraries, and exact round trips."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from mobiscope.llm.byte_pairs import Remembered, read_ranks
from mobiscope.llm.token_counts import count_tokens
from mobiscope.llm.token_ids import decode_ids, decode_stream, encode_and_decode, encode_texts
from mobiscope.llm.token_transducer import TokenTransducer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts():
    """Made-up texts: special strings, rare white space, long runs and random characters."""
    rng = random.Random(11)
    texts = [None, "", " ", "a<|endoftext|>b <|endoftext|><|endoftext|>", "<|endoftext|", "it's we'll I'D 12 345,67"]
    texts += ["a\x1cb \x1d c", "\x85 x​᠎ y", "　  \xa0a  ", "a" * 3000, " " * 2000 + "x", "日本語" * 400]
    ranges = [(32, 127), (0xA0, 0x250), (0x370, 0x3000), (0x4E00, 0x4F00), (0x1F300, 0x1F700)]
    for _ in range(150):
        texts.append("".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(rng.randint(1, 80))))
    return texts


def corpus(spark, smallest):
    texts = [r["text"] for r in spark.read.parquet(f"{smallest}/documents.parquet").collect()]
    texts += odd_texts()
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_counts_match_library(spark, smallest):
    texts, docs = corpus(spark, smallest)
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in counted] == expected


def test_ids_match_library_and_decode_to_the_text(spark, smallest):
    texts, docs = corpus(spark, smallest)
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"):
        ranks = read_ranks(Path(tokenizer_file(name)).read_bytes())
        library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        both = decode_ids(encode_texts(docs, tokenizer_file(name)), tokenizer_file(name))
        for row, text in zip(both.orderBy("doc_id").collect(), texts):
            assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text or "")
            assert row["decoded"] == (text or "")


def test_both_ways_at_once_equals_encoding_and_decoding(spark):
    docs = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    apart = decode_ids(encode_texts(docs, ranks), ranks).orderBy("doc_id").collect()
    assert encode_and_decode(docs, ranks).select(*docs.columns, "token_ids", "decoded").orderBy("doc_id").collect() == apart


def test_pieces_encoded_together_equal_those_encoded_alone():
    """The pieces are made up: random words, runs of one sign, and an empty and a long piece."""
    rng = random.Random(5)
    pieces = ["".join(rng.choices(" aeinrstößñ日'-", k=rng.randint(1, 20))).encode() for _ in range(3000)]
    pieces += [b"", b"-" * 64, b"-" * 65, b"ab" * 3000]
    transducer = TokenTransducer(read_ranks(Path(tokenizer_file("byte_bpe_50k.tiktoken")).read_bytes()))
    together = [np.frombuffer(ids, "<u4").tolist() for ids in transducer.encode_all(pieces)]
    assert together == [transducer.encode(p) for p in pieces]


def test_prepared_results_are_at_hand_beyond_the_limit():
    asked = []
    squares = Remembered(lambda k: k * k, limit=10)
    for keys in ({1, 2, 3}, {2, 3, 4, 5}, {1, 5, 6}, set(range(20))):
        squares.prepare(keys, lambda missing: [asked.append(k) or k * k for k in missing])
        assert all(dict.get(squares, k) == k * k for k in keys)
    assert sorted(asked) == list(range(20))


def test_broken_bytes_and_split_characters_decode():
    tokens = {0: "é".encode()[:1], 1: "é".encode()[1:], 2: b"x"}
    packed = np.array([0, 1, 2] * 5000 + [0], "<u4").tobytes()
    assert "".join(decode_stream(packed, tokens)) == "éx" * 5000 + "�"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n_tokens string")
    assert count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
