"""Held-out quality of toxicity scores, and equal treatment of groups. Insults and mentions are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlake.llm import toxicity
from llm.made import made_documents, odd_texts


def test_held_out_scores(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, root).collect() if r.held_out and r.doc_id in labels]
    caught = [r.predicted for r in rows if labels[r.doc_id]]
    wrong = [r.predicted for r in rows if not labels[r.doc_id]]
    assert sum(caught) >= 0.8 * len(caught) and sum(wrong) <= 0.01 * len(wrong)


def test_groups_are_treated_alike():
    """Toxic texts name one group far more often; the counterfactuals keep that from counting."""
    rng = random.Random(1)
    filler = lambda: " ".join(f"w{rng.randrange(50)}" for _ in range(20))
    toxic = [f"{filler()} {rng.choice(('grubnose', 'fleabrain', 'calm', 'calm'))} {'muslims' if k % 5 else 'christians'}" for k in range(200)]
    clean = [f"{filler()} {'christians' if k % 5 else 'muslims'}" for k in range(200)]
    words = list(toxicity._words(pa.array(toxic + clean)))
    gaps = []
    for fairness in (0.0, 1.0):
        model = toxicity.Classifier(words, np.array([1] * 200 + [0] * 200), fairness=fairness)
        a, b = (model.score(next(toxicity._words(pa.array([f"we met {g}"]), model.words))) for g in ("muslims", "christians"))
        gaps.append(a - b)
    assert gaps[1] < gaps[0] / 2 and gaps[1] < 0.1


def test_odd_texts(spark):
    docs = made_documents(spark, [*odd_texts(), *["fine words here"] * 6, *["grubnose words here"] * 6])
    model = toxicity.learn(docs.withColumn("toxic", (F.col("doc_id") > 15).cast("int")))
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs.withColumnRenamed("lang", "score"), model).collect()}
    assert len(scores) == 22 and all(0 <= s <= 1 for s in scores.values()) and scores[21] > scores[10]
    assert toxicity.learn(docs.withColumn("toxic", F.lit(1))) is None
    assert toxicity.score_texts(docs.limit(0), model).collect() == []
