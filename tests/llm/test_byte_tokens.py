"""Byte-level tokens against the tokenizer on whole texts, and back to the text."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from ledgerlake.llm import byte_tokens
from llm.made import landed, made_documents, odd_texts


@pytest.fixture(scope="module")
def tokenizer():
    ranks = byte_tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_tokens.RANKS_FILE))
    return tiktoken.Encoding("whole texts", pat_str=byte_tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})


def check(spark, docs, tokenizer, folder):
    docs.write.parquet(str(folder / "documents.parquet"))
    rows = byte_tokens.document_byte_tokens(spark, str(folder)).collect()
    expected = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = tokenizer.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_landed_documents(spark, tokenizer, tmp_path):
    check(spark, landed(spark, "documents"), tokenizer, tmp_path)


def test_odd_texts(spark, tokenizer, tmp_path):
    texts = odd_texts() + ["<|endoftext|> it's 'twas we'll", " \n\n  x", "漢字。" * 50_000, "a1b2" * 40_000]
    check(spark, made_documents(spark, texts), tokenizer, tmp_path)
    none = byte_tokens.decode_tokens(byte_tokens.encode_texts(made_documents(spark, []).withColumnRenamed("lang", "tokens")))
    assert none.collect() == [] and none.columns == ["doc_id", "source", "n_chars", "tokens", "decoded"]


def test_pieces_encode_like_the_whole(tokenizer):
    """Chunks of a few characters, over text with contractions, gaps, unassigned characters and no gaps at all."""
    rng = random.Random(2)
    parts = ["it's", "we'll", "'s", "'", " ", "  ", "\n", "\t\n", "12", "x", "word", "é", "漢字", "。", "!?", "\U0003134b", "՘", "\x1c", "　"]
    cut = 0
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(60)))
        pieces = byte_tokens.pieces(text, chunk=12, overlap=rng.choice([4, 8, 12]))
        cut += len(pieces) > 1
        assert "".join(pieces) == text
        assert [i for p in pieces for i in tokenizer.encode_ordinary(p)] == tokenizer.encode_ordinary(text), text
    assert cut > 1000


def test_gaps_too_long_for_the_tokenizer(tokenizer):
    ranks = tokenizer._mergeable_ranks
    encoder = byte_tokens.Encoder(ranks)
    for text in ("a" + " " * 30_000 + "b", "\n" * 25_000, " " * 21_000 + "\nb"):
        assert encoder.encode(text) == struct.pack(f"<{len(ids := tokenizer.encode_ordinary(text))}I", *ids)
    assert len(encoder.encode("a" + " " * 1_500_000 + "b")) == 4 * (1 + 1_499_999 + 1)
