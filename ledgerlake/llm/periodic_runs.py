"""Find stretches of a text that repeat a passage over and over, and keep the passage once.

A run of period q is at least four periods long, so it contains a whole block of
any aligned division into blocks no longer than q, and the same block again q
words later. For block lengths 1, 2, 4 ... an exact convolution gives the squared
differences between each block and the words that follow; where they vanish, the
block occurs again, and the distance is a possible period. Comparing words from
there on in both directions gives the whole run.

Most blocks of ordinary text hold a word that does not come again soon enough,
or lie in a run that is already known; they need no convolution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.number_transform import PRIME, squared_differences
from ledgerlake.llm.words import word_hashes

SHORTEST = 6     # words of a run at least
PERIODS = 4      # periods of a run at least
AT_ONCE = 1 << 18  # values convolved together; bounds the working memory

RUNS = "array<struct<start: long, length: long, period: long>>"


def _until_next(words: np.ndarray) -> np.ndarray:
    """Distance from every word to its next occurrence, very large for the last one."""
    order = np.argsort(words, kind="stable")
    distance = np.full(len(words), np.iinfo(np.int64).max)
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    distance[order[again]] = order[again + 1] - order[again]
    return distance


def _alike(words: np.ndarray, i: int, j: int, step: int) -> int:
    """How many words from ``i`` and from ``j`` on, i < j, are equal, going forwards (``step`` 1) or backwards (-1)."""
    most, count, size = (len(words) - j if step > 0 else i + 1), 0, 32
    while count < most:
        size = min(2 * size, most - count)
        x, y = ((words[i + count:i + count + size], words[j + count:j + count + size]) if step > 0 else
                (words[i - count - size + 1:i - count + 1][::-1], words[j - count - size + 1:j - count + 1][::-1]))
        different = x != y
        if different.any():
            return count + int(different.argmax())
        count += size
    return count


def _recurrences(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and distance for each occurrence of a block again, from ``size`` to ``2 * size - 1`` words on."""
    values = np.concatenate((words % np.uint64(PRIME), np.zeros(3 * size, np.uint64)))
    found = [(np.empty(0, np.int64),) * 2]
    step = max(1, AT_ONCE // (2 * size))
    for k in range(0, len(starts), step):
        some = starts[k:k + step]
        block, shift = np.nonzero(squared_differences(values[some[:, None] + np.arange(size)],
                                                      values[some[:, None] + np.arange(size, 3 * size - 1)]) == 0)
        found.append((some[block], shift + size))
    return tuple(map(np.concatenate, zip(*found)))


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run among ``words``, given as 64-bit numbers, by start and period."""
    runs: list[tuple[int, int, int]] = []
    farthest, size = _until_next(words), 1  # of each block, the longest distance from a word to its next occurrence
    while PERIODS * size <= len(words) and len(farthest):
        starts = np.flatnonzero(farthest < 2 * size) * size
        known = np.array(sorted((s, s + n) for s, n, _ in runs) or [(len(words), 0)])
        ends = np.concatenate(([0], np.maximum.accumulate(known[:, 1])))  # how far runs reach that start up to here
        reach = ends[np.searchsorted(known[:, 0], starts, "right")]
        starts = starts[reach < starts + 3 * size - 1]
        if len(starts):
            blocks, distances = _recurrences(words, starts, size)
            # Within a run of a smaller period, the distance is only a multiple of that.
            new = ends[np.searchsorted(known[:, 0], blocks, "right")] < blocks + distances + size
            runs += _extended(words, blocks[new], distances[new], size)
        pairs = len(farthest) // 2
        farthest = np.maximum(farthest[:2 * pairs:2], farthest[1:2 * pairs:2])
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _extended(words: np.ndarray, blocks: np.ndarray, distances: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """The runs that blocks belong to with a copy of themselves so many words on."""
    order = np.lexsort((blocks, distances))
    blocks, distances = blocks[order], distances[order]
    limits = np.flatnonzero(np.diff(distances, prepend=-1, append=-1))
    for first, last in zip(limits[:-1].tolist(), limits[1:].tolist()):
        period, k = int(distances[first]), first
        while k < last:
            at = int(blocks[k])
            end = at + _alike(words, at, at + period, 1)
            k += 1
            if end - at < size:
                continue  # equal only in the remainders that were convolved
            start = at + 1 - _alike(words, at, at + period, -1)
            if end + period - start >= max(SHORTEST, PERIODS * period):
                yield start, end + period - start, period
            k = max(k, first + int(np.searchsorted(blocks[first:last], end - size, "right")))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` collapsed and its ``runs``; an existing column of that name is replaced.

    Words are runs of characters other than ASCII white space. ``runs`` lists
    start, length in words and period of every stretch of at least six words and
    four periods, by start and period. Words after the first period of a run are
    dropped, and the rest joined by single spaces. Null and empty texts become
    empty, with no runs. Rows are treated one by one, repeated or not.
    """
    docs = docs.drop("runs")
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, starts = word_hashes(batch.column("text"))
            texts, found = [], []
            for text, first, last in zip(batch.column("text"), starts[:-1].tolist(), starts[1:].tolist()):
                runs = find_runs(hashes[first:last])
                words = (text.as_py() or "").encode().split()
                if runs:
                    keep = np.ones(len(words), bool)
                    for start, length, period in runs:
                        keep[start + period:start + length] = False
                    words = [words[k] for k in np.flatnonzero(keep).tolist()]
                texts.append(b" ".join(words).decode())
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
            columns = {n: batch.column(n) for n in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string()), "runs": pa.array(found, kind)})

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(collapse, f"{kept}runs {RUNS}")


def run_report(docs: DataFrame) -> DataFrame:
    """Per ``doc_id``: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return collapse_runs(docs.select("doc_id", "text")).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), (-F.col("longest.length")).alias("length"),
        F.col("longest.period").alias("period"), F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
