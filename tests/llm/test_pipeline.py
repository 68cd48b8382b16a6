"""The stages of the corpus pipeline keep clean documents and act on all others."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from llm.made import DOCUMENT, made_documents, odd_texts


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(9000)}" for _ in range(n))


def test_stages(spark, tmp_path):
    # All texts, the credential included, are made up for the test.
    item = prose(99, 20)
    texts = [prose(k) for k in range(20)] + [prose(3) + " end", prose(50) + " " + item, f"{prose(51)} token = 'abc123DEF456' {prose(52)}",
                                             *odd_texts()[:4]]
    made_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == before
        kept.append({r.doc_id for r in docs.collect()})
    clean = set(range(20))
    assert kept == [clean | {20, 21, 22}, clean | {21, 22}, clean | {22}, clean | {22}]
    texts_now = {r.doc_id: r.text for r in docs.collect()}
    assert texts_now[22] == f"{prose(51)} [secret]' {prose(52)}" and texts_now[0] == texts[0]
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mix} <= clean | {22} and all(r.copies in (1, 2) for r in mix)


def test_repeated_and_missing_ids(spark):
    text = [prose(k) for k in range(5)]
    row = lambda doc_id, t: (doc_id, t, "en", "s", len(t))
    rows = [row(1, text[1])] * 3 + [row(2, text[2]), row(2, text[3]), row(3, text[2] + " end"), row(None, text[1] + " end"),
                                    row(None, "short")] + [row(None, text[4])] * 2 + [row(None, text[0])]
    docs = spark.createDataFrame(rows, DOCUMENT)
    good = corpus_pipeline.good_documents(spark, docs, "")
    assert sorted(map(repr, good.collect())) == sorted(repr(r) for r in docs.collect() if r.text != "short")
    found = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_group(spark, good, "").collect()]
    assert sorted(found, key=repr) == sorted([(1, text[1]), (2, text[2]), (2, text[3]), (None, text[4]), (None, text[0])], key=repr)


def test_columns_that_operators_use_too(spark, tmp_path):
    """Extra columns keep their names and values through every stage."""
    extra = ("key", "secrets", "hits", "size", "suspect", "n_words", "first", "host", "target", "row", "other_1")
    docs = made_documents(spark, [prose(k) for k in range(8)] + [prose(2) + " end", None])
    for k, name in enumerate(extra):
        docs = docs.withColumn(name, F.concat_ws("-", F.lit(name), "doc_id"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(99, 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    mix = corpus_pipeline.run(spark, str(tmp_path))
    rows = mix.collect()
    assert mix.columns == [*docs.columns, "copies"]
    assert rows and all(r[name] == f"{name}-{r.doc_id}" for r in rows for name in extra)
