"""Benchmark passages against a brute-force search for every window."""

from __future__ import annotations

import re

from ledgerlake.llm import contamination
from llm.made import landed, made_documents, odd_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {k: k + 32 for k in range(65, 91)}


def plain(text, items):
    words = WORD.findall((text or "").translate(FOLD))
    hit, found = set(), set()
    at = {}
    for k, w in enumerate(words):
        at.setdefault(w, []).append(k)
    for item, other in items:
        other = WORD.findall((other or "").translate(FOLD))
        for j in range(max(1, len(other) - 9) if other else 0):
            window = other[j:j + 10]
            for k in at.get(window[0], []):
                if words[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(str(item))
    return len(words), hit, sorted(found)


def check(docs, items):
    texts = {r.doc_id: r.text for r in docs.collect()}
    known = [(r.item_id, r.text) for r in items.collect() if r.item_id is not None]
    rows = contamination.find_passages(docs, items).collect()
    assert len(rows) == docs.count()
    for r in rows:
        n, hit, found = plain(texts[r.doc_id], known)
        covered = {k for h in r.hits for k in range(h.first_word, h.last_word + 1)}
        assert (r.n_words, covered, r.hit_items) == (n, hit, found)
        for h in r.hits:
            words = WORD.findall(texts[r.doc_id][h.start:h.end].translate(FOLD))
            assert len(words) == h.last_word - h.first_word + 1
    return rows


def items_of(spark, texts):
    return spark.createDataFrame([(None if t == "no id" else k, t) for k, t in enumerate(texts)], "item_id long, text string")


def test_made_passages(spark, monkeypatch):
    passage = " ".join(f"q{k}" for k in range(14))
    docs = made_documents(spark, odd_texts() + [f"é Start, {passage.upper()}; end", passage[:-4], f"{passage} {passage}",
                                                "A, b! c d", "xa b c d"])
    items = items_of(spark, [passage, passage, "a b c d", None, "", "no id", "..."])
    rows = check(docs, items)
    assert sum(bool(r.hits) for r in rows) == 6
    monkeypatch.setattr(contamination, "PART_BYTES", 40)  # several automata give the same result
    assert sorted(check(docs, items)) == sorted(rows)


def test_landed_documents(spark):
    assert any(r.hits for r in check(landed(spark, "documents"), landed(spark, "benchmark")))


def test_empty_tables(spark):
    docs = made_documents(spark, ["a b c"])
    assert contamination.find_passages(docs.limit(0), items_of(spark, ["a"])).collect() == []
    assert contamination.find_passages(docs, items_of(spark, ["a"]).limit(0)).first().hits == []
