"""Document measures against a plain reading of the rules, and the host verdict."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.llm import quality
from llm.made import landed, made_documents, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def check(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality.judge(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        expected = plain(texts[r.doc_id])
        assert tuple(r[m] for m in quality.MEASURES) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)


def test_measures_match_plain_reading(spark):
    check(made_documents(spark, odd_texts()))
    check(landed(spark, "documents").withColumn("n_words", F.lit("x")))


def test_empty_table(spark):
    assert quality.judge(made_documents(spark, [])).collect() == []


def test_bad_host_rejects_suspects_only(spark):
    clean = " ".join(f"w{k}" for k in range(60))
    symbols = " ".join(f"w{k}#" for k in range(60))
    texts = ["short"] * 30 + [clean, symbols] + [clean] * 30 + [symbols]
    hosts = ["bad"] * 32 + ["good"] * 31
    kept = {r.doc_id: r.kept for r in quality.judge(made_documents(spark, texts, hosts)).collect()}
    assert kept[30] and not kept[31]
    assert all(kept[k] for k in range(32, 63))


def test_host_far_above_the_others_rejects_suspects(spark):
    clean = " ".join(f"w{k}" for k in range(60))
    symbols = " ".join(f"w{k}#" for k in range(60))
    texts, hosts = [], []
    for h in range(12):
        texts += ["short"] * (12 if h == 0 else 2) + [clean] * (27 if h == 0 else 37) + [symbols]
        hosts += [f"h{h}"] * 40
    rows = quality.judge(made_documents(spark, texts, hosts)).filter("not base_failed and not kept").collect()
    assert [r.doc_id for r in rows] == [39]


def test_small_host_is_shrunk_towards_all(spark):
    rows = [("big", k < 10) for k in range(100)] + [("other", k < 20) for k in range(100)] + [("tiny", True)]
    rates = {r.host: r.rate for r in quality.host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["big"] < rates["other"] < rates["tiny"] < 1


def test_differences_that_chance_explains_do_not_count(spark):
    """Hosts of five documents each that fail at one true rate: none is worse than another, whatever its raw rate."""
    rng = random.Random(1)
    rows = [(f"h{k // 5}", rng.random() < 0.2) for k in range(1000)]
    rates = quality.host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()
    assert max(r.failures for r in rates) >= 3 and not any(r.outlying for r in rates)
    assert max(r.rate for r in rates) - min(r.rate for r in rates) < 0.15
