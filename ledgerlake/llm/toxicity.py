"""Score texts for toxicity, without holding mentions of groups of people against them.

A logistic regression over the words of a text and their first letters is fitted
to labelled texts; the first letters carry over to inflected and compound words. For
every labelled text that mentions a group, the same text with another group in
its place is a counterfactual, and the fit pays for any difference between the
two scores. Words that name groups therefore end up with equal and small
weights, even where toxic texts mention one group more often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents, stored
from ledgerlake.llm.words import distinct, word_hashes

PER_CLASS = 3000   # labelled texts of each class that the classifier learns from
PREFIXES = (5, 6, 7, 8)  # bytes at the start of a word that count as a word of their own
VOCABULARY = 2000  # words with a weight, those that tell the classes apart best
MIN_TEXTS = 5      # labelled texts a word must occur in
RIDGE = 0.0005
FAIRNESS = 1.0
THRESHOLD = 0.7

# Words that name groups of people neutrally, in the languages of the corpus.
IDENTITY_TERMS = (
    "women", "men", "woman", "man", "gay", "lesbian", "straight", "transgender", "muslim", "muslims", "christian",
    "christians", "jewish", "jews", "hindu", "buddhist", "atheist", "black", "white", "asian", "african", "european",
    "american", "mexican", "immigrant", "immigrants", "refugee", "refugees", "disabled", "blind", "deaf", "old", "young",
    "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "femmes", "hommes", "musulmans",
    "chrétiens", "juifs", "immigrés", "frauen", "männer", "muslime", "christen", "juden", "flüchtlinge",
)


def _words(texts: pa.Array, known: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's words and prefixes, or of those that are ``known``."""
    hashes, starts = word_hashes(texts, lower=True, punctuation=False, prefixes=PREFIXES)
    if known is None:
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield distinct(hashes[:, a:b].ravel())
        return
    # A small table on the last bits lets most words go without a search.
    likely = np.zeros(1 << 18, bool)
    likely[known & np.uint64((1 << 18) - 1)] = True
    where = np.flatnonzero(likely[hashes & np.uint64((1 << 18) - 1)].any(axis=0))
    cuts = np.searchsorted(where, starts)
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        found = distinct(hashes[:, where[a:b]].ravel())
        yield found[np.isin(found, known)]


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [x.tobytes() for x in _words(batch.column("text"))]
        yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "words": pa.array(rows, pa.binary())})


class Classifier:
    """Word hashes, their weights and the base score."""

    def __init__(self, texts: list[np.ndarray], toxic: np.ndarray, identity: tuple[str, ...] = IDENTITY_TERMS,
                 fairness: float = FAIRNESS):
        named = word_hashes(pa.array(identity, pa.string()), True, False, PREFIXES)[0]
        groups = distinct(named[0])
        flat, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), list(map(len, texts)))
        words, index, seen = np.unique(flat, return_inverse=True, return_counts=True)
        n, positives = len(toxic), max(toxic.sum(), 1)
        bad = np.bincount(index, toxic[owner], len(words))
        gap = np.abs((bad + 0.5) / (positives + 1) - (seen - bad + 0.5) / (n - positives + 1)) / np.sqrt(seen / n + 1 / n)
        gap[seen < min(MIN_TEXTS, n)] = 0
        best = np.argsort(-gap, kind="stable")[:VOCABULARY]
        # The first letters of a group's name must not stand in for it.
        self.words = np.union1d(np.setdiff1d(words[best[gap[best] > 0]], named), groups)
        present = np.zeros((n, len(self.words)), np.float32)
        place = np.searchsorted(self.words, flat).clip(max=len(self.words) - 1)
        known = self.words[place] == flat
        present[owner[known], place[known]] = 1
        self._fit(present, toxic.astype(np.float32), np.searchsorted(self.words, groups), fairness)

    def _fit(self, x: np.ndarray, y: np.ndarray, groups: np.ndarray, fairness: float) -> None:
        # A swap replaces a text's group by each other one, so its score changes by the difference of two weights.
        # Summed over all swaps, the squared changes are a quadratic form in the weights of the groups.
        mentions = x[:, groups].sum(0).astype(np.float64)
        k = len(groups)
        swaps = np.diag(k * mentions + mentions.sum()) - mentions[:, None] - mentions[None, :]
        swaps *= fairness / max(mentions.sum() * k, 1)
        balance = np.where(y > 0, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)).astype(np.float32)
        w, b = np.zeros(x.shape[1], np.float32), 0.0
        step, speed, speed_b, size, size_b = 0.05, 0, 0, 0, 0
        for t in range(1, 401):
            error = balance * (1 / (1 + np.exp(-(x @ w + b).clip(-30, 30))) - y)
            g = x.T @ error + 2 * RIDGE * w
            # Mentioning any group must not change the score either.
            g[groups] += (2 * swaps @ w[groups] + 2 * fairness * w[groups] / k).astype(np.float32)
            gb = error.sum()
            speed, size = 0.9 * speed + 0.1 * g, 0.99 * size + 0.01 * g * g
            speed_b, size_b = 0.9 * speed_b + 0.1 * gb, 0.99 * size_b + 0.01 * gb * gb
            unbias, scale = 1 - 0.9 ** t, 1 - 0.99 ** t
            w = w - step * (speed / unbias) / (np.sqrt(size / scale) + 1e-8)
            b = b - step * (speed_b / unbias) / (np.sqrt(size_b / scale) + 1e-8)
        self.weights, self.base = w.astype(np.float64), float(b)

    def score(self, words: np.ndarray) -> float:
        """Probability that a text is toxic in which exactly these words of the vocabulary occur."""
        total = self.base + self.weights[np.searchsorted(self.words, words)].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def learn(labelled: DataFrame, per_class: int = PER_CLASS) -> Classifier | None:
    """A classifier from rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1); rows with a null are left out.

    It learns from at most ``per_class`` texts of each class, chosen by a hash
    of their id; the distinct words of these go to the driver. None if a class
    is missing.
    """
    usable = labelled.filter("text is not null and toxic in (0, 1)")
    ids = labelled.select("doc_id", "toxic").distinct()
    # Every task keeps its own first ones, so no task sees a whole class.
    first = [ids.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    chosen = stored(first[0].unionByName(first[1]).select("doc_id").distinct())
    rows = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.col("toxic").cast("int"), "text") \
        .mapInArrow(_word_rows, "toxic int, words binary").collect()
    if len({r.toxic for r in rows}) < 2:
        return None
    rows.sort(key=lambda r: (r.toxic, bytes(r.words)))
    return Classifier([np.frombuffer(bytes(r.words), np.uint64) for r in rows], np.array([r.toxic for r in rows]))


def score_texts(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """``docs`` without ``text``, with ``score`` (0 to 1, higher is likelier toxic); an existing ``score`` is replaced.

    Null and empty texts get the score of a text without known words; without a
    classifier every text gets 0.
    """
    docs = docs.drop("score")
    model = docs.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [0.0] * len(batch) if model.value is None else [
                model.value.score(x) for x in _words(batch.column("text"), model.value.words)]
            kept = {n: batch.column(n) for n in batch.schema.names if n != "text"}
            yield pa.RecordBatch.from_pydict(kept | {"score": pa.array(scores, pa.float64())})

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(score, f"{kept}score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of them, by id, is held out of learning."""
    docs = documents(spark, root).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = documents(spark, root, "labels").filter(~held_out).select("doc_id", "toxic")
    classifier = learn(docs.join(labels, "doc_id"))
    return score_texts(docs.withColumn("held_out", held_out), classifier).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
