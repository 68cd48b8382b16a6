"""Token counts against a search over all splits of a word."""

from __future__ import annotations

import random

from ledgerlake.llm import token_counts
from llm.made import made_documents, odd_texts


def test_counts_match_all_splits():
    rng = random.Random(1)
    pieces = {"▁", "a", "b", "c"} | {"".join(rng.choice("▁abc" if k == 0 else "abc") for k in range(rng.randrange(2, 5))) for _ in range(25)}
    scores = {p: -rng.random() * 9 for p in sorted(pieces)}
    counter = token_counts.Counter(scores)

    def splits(text):
        if not text:
            yield 0.0, 0
        for k in range(1, len(text) + 1):
            own = scores.get(text[:k], counter.byte * len(text[:k].encode()) if k == 1 else None)
            if own is not None:
                cost = 1 if text[:k] in scores else len(text[:k].encode())
                yield from ((own + s, cost + n) for s, n in splits(text[k:]))
    words = {"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 8))) for _ in range(150)}
    found = counter.counts(words)
    for w in words:
        assert found[w] == max(splits("▁" + w))[1]


def test_odd_texts(spark):
    rows = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(made_documents(spark, odd_texts()).withColumnRenamed("lang", "n_tokens")).collect()}
    assert [rows[k] for k in range(3)] == [0, 0, 0] and rows[4] == rows[5] and rows[7] % 40_000 == 0 < rows[7]
    assert token_counts.count_tokens(made_documents(spark, [])).collect() == []
