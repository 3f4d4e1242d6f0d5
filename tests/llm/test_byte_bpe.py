from __future__ import annotations

import os
import random
from base64 import b64decode

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from velotrack.llm import byte_bpe
from velotrack.llm.byte_bpe import SPLIT, boundaries, decoded_bytes, encode_texts, load_ranks


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = {b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    """Made-up texts full of places where a cut could change the split."""
    rng = random.Random(5)
    parts = ["it's", " we're", "'", "  ", "\n", "\n\n ", " ", "12", "é", "ß?!", "日本", " ", "a" * 40, "...", "\x85",
             "👩‍🚀", "<|endoftext|>", "\t"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(300))) for _ in range(60)]


def test_equals_whole_texts(spark, plain, ranks_path):
    texts = odd_texts() + [None, "", " ", "x" * 500, " " * 500, "a b " * 200 + "y" * 300 + " c d" * 200]
    texts += [texts[0]] * 3
    docs = spark.createDataFrame([(i % 50, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    ranks = load_ranks(docs, ranks_path)
    for chunk, overlap in ((100, 30), (17, 9), (1 << 16, 1 << 10)):
        found = encode_texts(docs, ranks, chunk=chunk, overlap=overlap).withColumn(
            "decoded", decoded_bytes("token_ids", ranks))
        assert found.columns == ["doc_id", "text", "key", "token_ids", "decoded"]
        rows = found.collect()
        assert sorted(r.text or "" for r in rows) == sorted(t or "" for t in texts)
        for row in rows:
            assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
            assert row.decoded.decode() == (row.text or "")
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_neighbouring_chunks_agree_from_the_first_shared_boundary():
    chunk, overlap = 40, 20
    for text in odd_texts():
        whole = {m.end() for m in regex.finditer(SPLIT, text)}
        _, tail = boundaries(text[:chunk + overlap], 0, chunk, overlap)
        head, _ = boundaries(text[chunk:2 * chunk + overlap], chunk, chunk, overlap)
        assert set(tail) <= whole
        shared = set(head) & set(tail)
        assert not shared or {b for b in head if b >= min(shared)} <= whole


def test_white_space_too_long_for_the_tokenizer(plain, monkeypatch):
    text = "a  " + " \n" * 600_000 + "b"
    assert plain.decode(byte_bpe.token_ids(plain, text)) == text
    short = "a  " + " \n" * 60 + "b's"
    expected = plain.encode_ordinary(short)
    monkeypatch.setattr(byte_bpe, "LONG_SPACE", 10)
    assert byte_bpe.token_ids(plain, short) == expected
