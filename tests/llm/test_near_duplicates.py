"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random

from ledgerlake.llm import near_duplicates
from ledgerlake.llm.components import components
from llm.made import landed, made_documents, odd_texts

FOLD = {k: k + 32 for k in range(65, 91)}


def shingles(text):
    words = [w.decode() for w in (text or "").translate(FOLD).encode().split()]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def check(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    holders = {}
    for d, s in sets.items():
        for t in s:
            holders.setdefault(t, []).append(d)
    pairs = {(a, b) for ds in holders.values() for a in ds for b in ds if a < b}
    linked = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, linked)
    rows = near_duplicates.group_documents(docs).collect()
    assert len(rows) == len(sets)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {d: (len(s), expected[d]) for d, s in sets.items()}
    return linked


def test_landed_documents(spark):
    assert check(landed(spark, "documents").withColumnRenamed("lang", "n"))


def test_edited_copies(spark):
    """Copies with few to many edits, so that similarities lie on both sides of the limit, and a passage that many share."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    passage = " ".join(word() for _ in range(40))
    texts = odd_texts()[:7]
    for size in (3, 8, 20, 60, 150):
        base = [word() for _ in range(size)]
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 12)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [f"{passage} {' '.join(word() for _ in range(rng.randrange(4, 60)))}" for _ in range(40)]
    assert check(made_documents(spark, texts))


def test_empty_table(spark):
    assert near_duplicates.group_documents(made_documents(spark, [])).collect() == []
    assert sorted(r.component_id for r in near_duplicates.group_documents(made_documents(spark, [None, ""])).collect()) == [0, 1]


def test_components(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(k, k + 1) for k in range(400, 440)] + [(500, k) for k in range(501, 540)]
    expected = smallest_reachable({n for p in pairs for n in p}, pairs)
    found = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {n: r for n, r in expected.items() if n != r}
