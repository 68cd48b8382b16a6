"""Periodic runs against a comparison at every distance."""

from __future__ import annotations

import random

import numpy as np

from ledgerlake.llm import number_transform, periodic_runs
from llm.made import landed, made_documents, odd_texts


def plain_runs(words):
    """Every maximal stretch with each period, smallest periods first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            start = i
            while i < len(words) - q and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(6, 4 * q):
                found.setdefault((start, length), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def check(words):
    numbers = np.array([hash(w) & (1 << 64) - 1 for w in words], np.uint64)
    assert sorted(periodic_runs.find_runs(numbers)) == plain_runs(words), words


def test_squared_differences():
    rng = np.random.default_rng(1)
    for n in (1, 2, 8, 64):
        blocks, windows = rng.integers(0, 1000, (3, n), np.uint64), rng.integers(0, 1000, (3, 2 * n - 1), np.uint64)
        windows[0, n - 1:] = blocks[0]
        expected = [[sum((int(a) - int(b)) ** 2 for a, b in zip(x, y[k:])) for k in range(n)] for x, y in zip(blocks, windows)]
        assert number_transform.squared_differences(blocks, windows).tolist() == expected


def test_runs_in_made_sequences():
    """Repeats of every period and place, repeats within repeats, and neighbours that share their ends."""
    rng = random.Random(7)
    for _ in range(1500):
        words = []
        while len(words) < rng.randrange(1, 120):
            unit = rng.choices("ab" if rng.random() < .5 else "abcdefgh", k=rng.randrange(1, 14))
            words += (unit * rng.randrange(1, 8))[:rng.randrange(1, 60)]
            if rng.random() < .2:
                words += words[-rng.randrange(1, 40):] * rng.randrange(1, 5)
        check(words)
    check(list("abc" * 5 + "a") * 5)
    check(["a"] * 70 + ["c"] + ["a"] * 70 + ["c"] + ["a"] * 70 + ["c"] + ["a"] * 70)


def test_documents(spark):
    docs = landed(spark, "documents").limit(300).withColumnRenamed("lang", "runs")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for k, r in enumerate(periodic_runs.collapse_runs(docs).collect()):
        words = (texts[r.doc_id] or "").encode().split()
        if len(words) < 1500:
            assert [tuple(x) for x in r.runs] == sorted(plain_runs(words), key=lambda x: (x[0], x[2]))
        dropped = {i for s, n, q in r.runs for i in range(s + q, s + n)}
        assert r.text.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_texts(spark):
    rows = {r.doc_id: r for r in periodic_runs.run_report(made_documents(spark, odd_texts())).collect()}
    assert len(rows) == len(odd_texts())
    assert [rows[k].n_runs for k in range(7)] == [0] * 7 and rows[0].start is None and rows[0].collapsed_sha256 == rows[1].collapsed_sha256
    assert (rows[7].start, rows[7].length, rows[7].period, rows[7].exponent_milli) == (0, 240_000, 6, 40_000_000)
    assert periodic_runs.run_report(made_documents(spark, [])).collect() == []
