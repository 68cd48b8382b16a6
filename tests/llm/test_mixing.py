"""Targets against step-by-step resharing, and how near the taken words come to them."""

from __future__ import annotations

import pytest

from ledgerlake.llm import mixing
from llm.made import landed, made_documents, odd_texts


def shared_out(sizes: dict) -> dict:
    """Targets by repeated resharing: sources above their limit are held there, the others share the rest."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    total, held = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in held]
        level = (total - sum(held.values())) / max(sum(weight[s] for s in rest), 1)
        above = {s: 2.0 * sizes[s] for s in rest if level * weight[s] > 2 * sizes[s]}
        if not above:
            return held | {s: level * weight[s] for s in rest}
        held |= above


def check(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, largest = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        largest[r.source] = max(largest.get(r.source, 0), r.size)
        assert 0 <= r.copies <= 2
    expected = shared_out(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= largest[s] / 2 + 1e-6
    assert sorted(mixing.mix(docs).collect(), key=repr) == sorted(rows, key=repr)


def test_landed_documents(spark):
    check(landed(spark, "documents"))


def test_made_sources(spark):
    texts = ["w " * (k % 17 + 1) for k in range(400)] + odd_texts()
    sources = ["a" if k % 3 else ("é", None, "Z", "b", "")[k % 5] for k in range(len(texts))]
    check(made_documents(spark, texts, sources))


def test_words_and_empty_table(spark):
    rows = {r.doc_id: r.size for r in mixing.mix(made_documents(spark, odd_texts())).collect()}
    assert [rows[k] for k in range(10)] == [len((t or "").split()) if k != 6 else 4 for k, t in enumerate(odd_texts())]
    assert mixing.mix(made_documents(spark, [])).collect() == []
    assert [r.copies for r in mixing.mix(made_documents(spark, [None, ""])).collect()] == [0, 0]


def test_long_documents_are_repeated_more_often(spark):
    """The shares of repeated documents follow odds that grow with the square root of the length."""
    lengths = (1, 4, 16, 64)
    rows = mixing.mix(made_documents(spark, ["w " * lengths[k % 4] for k in range(8000)], ["a"] * 8000)).collect()
    shares = [sum(r.copies - 1 for r in rows if r.size == n) / 2000 for n in lengths]
    words = sum(r.size * (r.copies - 1) for r in rows) / 2000
    expected = lambda level: [level * n ** 0.5 / (1 + level * n ** 0.5) for n in lengths]
    level = min((k / 1000 for k in range(1, 5000)), key=lambda c: abs(sum(n * p for n, p in zip(lengths, expected(c))) - words))
    assert shares == pytest.approx(expected(level), abs=0.04)
    assert shares == sorted(shares) and shares[3] > shares[0] + 0.3
