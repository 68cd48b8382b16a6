"""Identify the language of texts with a string kernel.

Two texts are as similar as the share of byte n-grams (one to three bytes) that
occur in both, however often. The kernel is approximated by its values against
a set of landmark texts (Nyström), and a ridge regression per language, one
against the rest, is fitted on those values. As the kernel is linear in the
n-gram presences, landmarks and regressions fold into one matrix, and texts
are scored by matrix products over whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents, stored
from ledgerlake.llm.words import text_bytes

FEATURES = 1 << 14  # hashed n-grams
PER_LANGUAGE = 400  # labelled texts of each language that the classifier learns from
LANDMARKS = 300
RIDGE = 0.1
BATCH = 128
PIECE = 1 << 16
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_MIX = np.uint32(0x9E3779B1)


def presence(text: np.ndarray) -> np.ndarray:
    """Which hashed n-grams occur in a text, given as its UTF-8 bytes."""
    found = np.zeros(FEATURES, bool)
    for k in range(0, len(text), PIECE):
        b = _LOWER[text[k:k + PIECE + 2]]
        pair = b[:-1] << np.uint32(8) | b[1:]
        for grams in (b, pair + np.uint32(1 << 8), (pair[:-1] << np.uint32(8) | b[2:]) + np.uint32(1 << 17)):
            found[grams * _MIX >> np.uint32(18)] = True
    return found


def _presences(texts: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(texts)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield presence(data[a:b])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.packbits(x).tobytes() for x in _presences(batch.column("text"))]
        yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "grams": pa.array(rows, pa.binary())})


class Classifier:
    """Languages and the matrix that turns n-gram presences into one score per language."""

    def __init__(self, grams: np.ndarray, langs: list[str]):
        self.langs = sorted(set(langs))
        grams = grams.astype(np.float64)
        unit = grams / np.sqrt(np.maximum(grams.sum(1, keepdims=True), 1))
        order = np.random.default_rng(5).permutation(len(unit))
        landmarks = unit[order[:LANDMARKS]]
        values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
        good = values > 1e-6 * values.max()
        project = vectors[:, good] / np.sqrt(values[good])
        features = unit @ landmarks.T @ project
        target = np.array([[lang == own for lang in self.langs] for own in langs], float)
        # Every language counts alike, however many texts it has.
        weight = (1 / target.sum(0))[target.argmax(1)][:, None] * len(langs) / len(self.langs)
        fitted = np.linalg.solve(features.T @ (weight * features) + RIDGE * np.eye(features.shape[1]), features.T @ (weight * target))
        self.matrix = (landmarks.T @ project @ fitted).astype(np.float32)

    def scores(self, grams: np.ndarray) -> np.ndarray:
        """One row per text, one column per language, for a batch of presences."""
        grams = grams.astype(np.float32)
        return grams @ self.matrix / np.sqrt(np.maximum(grams.sum(1, keepdims=True), 1))


def learn(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Classifier | None:
    """A classifier from rows of ``doc_id``, ``text`` and ``lang``; rows without text or language are left out.

    It learns from at most ``per_language`` texts of each language, chosen by a
    hash of their id. Their n-gram presences, 2 KB each, go to the driver. No
    usable rows give None.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = stored(usable.select("doc_id", "lang").withColumn("turn", turn).filter(F.col("turn") <= per_language).select("doc_id"))
    rows = usable.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select("lang", "text") \
        .mapInArrow(_packed, "lang string, grams binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, bytes(r.grams)))
    grams = np.unpackbits(np.frombuffer(b"".join(bytes(r.grams) for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return Classifier(grams, [r.lang for r in rows])


def identify(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred`` and ``score`` (0 to 1).

    Only the text decides. Null texts and those without a letter are ``und``
    with score 0, and so are all texts when there is no classifier. Existing
    columns of those names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for k in range(0, len(batch), BATCH):
                texts = batch.column("text").slice(k, BATCH)
                lettered = [bool(t) and any(map(str.isalpha, t)) and model.value is not None for t in texts.to_pylist()]
                if model.value is None:
                    best = top = np.zeros(len(texts))
                else:
                    values = model.value.scores(np.array(list(_presences(texts))))
                    best, top = values.argmax(1), values.max(1).clip(0, 1)
                langs += [model.value.langs[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered)]
                scores += [s if ok else 0.0 for s, ok in zip(top.tolist(), lettered)]
            kept = {n: batch.column(n) for n in batch.schema.names if n != "text"}
            yield pa.RecordBatch.from_pydict(kept | {"lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())})

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(score, f"{kept}lang_pred string, score double")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by id, is held out of learning."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    classifier = learn(docs.select("doc_id", "text", "lang").filter(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), classifier)
