"""Vector codes against a plain version of the same rounds."""

from __future__ import annotations

import hashlib
import math
import random

from ledgerlake.llm import vector_codes
from llm.made import landed

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Code and error by id, and the final codebooks, one vector at a time."""
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    width = len(kept[0][1]) // parts
    whole = {r[0]: [[math.floor(4096 * x) for x in r[1][p * width:(p + 1) * width]] for p in range(parts)] for r in kept}
    books = [[whole[r[0]][p] for r in kept[:entries]] for p in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in whole.values():
                members[assign(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
    found = {i: [assign(part, book) for part, book in zip(v, books)] for i, v in whole.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def check(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    result = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    expected, books = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in result} == expected and len(result) == len(expected)
    labels = {r[0]: r[2] for r in rows}
    sums = {label: sum(expected[i][1] for i in expected if labels[i] == label) for label in set(labels.values())}
    assert all(r.label_error == sums[labels[r.vec_id]] for r in result)
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in result} == {hashlib.sha256(numbers.encode()).hexdigest()}


def test_landed_vectors(spark, tmp_path):
    check(spark, [(r.vec_id, r.embedding, r.label, "x") for r in landed(spark, "embeddings").collect()], tmp_path)


def test_one_vector_holds_half_of_the_rows(spark, tmp_path, monkeypatch):
    """Small blocks and few owners, equal distances, and vectors that cannot be used."""
    monkeypatch.setattr(vector_codes, "BLOCK", 7)
    rng = random.Random(5)
    rows = [(k, [0.5] * 16 if k % 2 else [rng.randrange(-8, 8) / 8 for _ in range(16)], k % 3 or None, "x") for k in range(600)]
    rows += [(1000, None, 1, None), (1001, [math.nan] * 16, 1, None), (1002, [math.inf] + [0.0] * 15, 1, None), (1003, [None] + [0.0] * 15, 1, None)]
    check(spark, rows, tmp_path)


def test_few_vectors_and_none(spark, tmp_path):
    check(spark, [(k, [k / 10.0] * 8, None, None) for k in range(3)], tmp_path / "few")
    empty = spark.createDataFrame([(1, None, 1, None)], SCHEMA)
    empty.write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert vector_codes.embedding_codes(spark, str(tmp_path / "none")).collect() == []


def test_other_columns_stay(spark):
    """A clashing column is replaced, a vector of another length is left out, and very large components keep finite errors."""
    rows = [(1, [0.0] * 8, 1, "old"), (1, [0.0] * 8, 1, "old"), (2, [1e30] * 8, 2, "old"), (3, [0.0] * 3, 3, "old")]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("label", "n")
    result = vector_codes.encode_vectors(vectors, vector_codes.learn_codebooks(vectors)).collect()
    assert sorted((r.vec_id, r.n, r.code) for r in result)[0] == (1, 1, "00" * 8) and len(result) == 3
    assert all(0 <= r.error < 2 ** 62 for r in result)
