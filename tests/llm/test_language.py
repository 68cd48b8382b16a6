"""Held-out accuracy of language identification, and texts without a language."""

from __future__ import annotations

import os

from ledgerlake.llm import language
from llm.made import made_documents, odd_texts


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    rows = language.document_language(spark, root).collect()
    held_out = [r.lang_pred == langs[r.doc_id] for r in rows if r.held_out]
    assert len(rows) == len(langs) and sum(held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    docs = made_documents(spark, ["the cat sat on the mat"] * 3 + ["der Hund und die Katze"] * 3, langs=["en"] * 3 + ["de"] * 3)
    classifier = language.learn(docs)
    odd = made_documents(spark, [*odd_texts(), "12 34 !"]).withColumnRenamed("n_chars", "score")
    found = {r.doc_id: r.lang_pred for r in language.identify(odd, classifier).collect()}
    assert [found[k] for k in (0, 1, 2, 10)] == ["und"] * 4 and all(found[k] in ("en", "de") for k in range(3, 10))
    assert language.learn(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
    assert language.identify(docs.limit(0), classifier).collect() == []
