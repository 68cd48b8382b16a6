"""Quality rules per document, made stricter for hosts whose documents often fail them.

Each document gets its own measures and two verdicts: ``base_failed`` breaks a
hard rule, ``suspect`` breaks a stricter one. Failures are then counted per
host. A host's failure rate is shrunk towards the corpus with a beta prior
fitted to all hosts, so a few bad pages do not condemn a small host. On hosts
whose shrunk rate is too high, in itself or against the prior, suspect documents
are rejected as well; clean documents stay whatever their host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents, stored
from ledgerlake.llm.words import SPACES, text_windows, word_hashes

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SUSPECT_REPEAT_PERCENT = 10
SUSPECT_SYMBOLS_PER_WORD = 0.5
MAX_HOST_RATE = 0.5
OUTLYING = 2  # standard deviations of the prior above its mean from which a host's rate is too high as well

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(windows: np.ndarray, width: int = 5) -> int:
    """Words inside windows that occur at least twice among ``windows``, consecutive from the text's first word."""
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    begins = np.flatnonzero(np.isin(windows, twice))
    return int(np.minimum(np.diff(begins), width).sum()) + width


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, starts = word_hashes(batch.column("text"))
        n_words, rows = np.diff(starts), []
        for text, n, runs in zip(batch.column("text"), n_words.tolist(), text_windows(hashes, starts, 5)):
            text = text.as_py() or ""
            lines = [x for x in text.split("\n") if x.strip(SPACES)]
            rows.append((len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                         len(lines) - len(set(lines)), repeated_words(runs) if n >= 5 else 0))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        others = {name: batch.column(name) for name in batch.schema.names}
        yield pa.RecordBatch.from_pydict(others | dict(zip(MEASURES, (n_words.astype(np.int64), *columns))))


def _measure_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _measure(batches):
        yield batch.select([name for name in batch.schema.names if name != "text"])


def measure(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Every column, ``text`` only if asked for, and the number of words, their characters, symbols, repeated lines and repeated words.

    Words are runs of characters other than ASCII white space; null or empty
    texts have none, and every measure is 0. Repeated lines hold a word and
    equal an earlier line. Repeated words lie in five-word windows that occur
    twice or more in the text.
    """
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if with_text or f.name != "text")
    return docs.mapInArrow(_measure if with_text else _measure_only, f"{kept}, " + ", ".join(f"{m} long" for m in MEASURES))


def _with_verdicts(measured: DataFrame) -> DataFrame:
    """Add what the text alone decides: ``base_failed`` and ``suspect``."""
    n, repeats = F.col("n_words"), F.col("n_repeat_words")
    return measured.withColumn("base_failed", (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)) \
        .withColumn("suspect", F.col("base_failed") | (100 * repeats > SUSPECT_REPEAT_PERCENT * n)
                    | (F.col("n_symbols") > SUSPECT_SYMBOLS_PER_WORD * n) | (2 * F.col("n_dup_lines") > n))


def host_rates(judged: DataFrame) -> DataFrame:
    """Documents, failures, shrunk failure ``rate`` and ``outlying`` per host, from rows of ``host`` and boolean ``failed``.

    The prior is the beta distribution whose mean and variance match the rates
    of all hosts, less the variance that chance alone gives hosts of their
    sizes. Where chance explains all of it, every host has the mean rate and
    none is outlying. A null host is a host of its own. No rows give no rates.
    """
    hosts = stored(judged.groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures")))
    rate = F.col("failures") / F.col("docs")
    mean, variance, per_doc = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("docs"))).first()
    if mean is None:
        return hosts.withColumn("rate", F.lit(None).cast("double")).withColumn("outlying", F.lit(False))
    variance -= mean * (1 - mean) * per_doc
    if variance <= 0:
        return hosts.withColumn("rate", F.lit(mean)).withColumn("outlying", F.lit(False))
    strength = max(mean * (1 - mean) / variance - 1, 0.0)
    limit = mean + OUTLYING * variance ** 0.5
    return hosts.withColumn("rate", (F.col("failures") + F.lit(mean * strength)) / (F.col("docs") + F.lit(strength))) \
        .withColumn("outlying", F.col("rate") > limit)


def judge(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Measures, ``base_failed``, ``suspect``, ``host_rate`` and ``kept`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``host``; other
    columns are ignored. Repeated rows are judged alike. Texts of fewer than
    ten words, null ones included, fail.
    """
    judged = stored(_with_verdicts(measure(docs.select("doc_id", "text", F.col(host).alias("host")))))
    rates = host_rates(judged.select("host", F.col("base_failed").alias("failed"))).select(
        F.col("host").alias("rated"), F.col("rate").alias("host_rate"), "outlying")
    return judged.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left").withColumn(
        "kept", ~F.col("base_failed") & ~(F.col("suspect") & F.coalesce((F.col("host_rate") > max_host_rate) | F.col("outlying"), F.lit(False)))) \
        .drop("rated", "outlying")


def good_documents(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their measures.

    Columns with a measure's name are replaced. Only suspect texts can meet the
    hosts that are judged too bad; all others pass where they are read.
    """
    failed = _with_verdicts(measure(docs.select("text", F.col(host).alias("host")))).select("host", F.col("base_failed").alias("failed"))
    bad = stored(host_rates(failed).filter((F.col("rate") > max_host_rate) | F.col("outlying")).select(F.col("host").alias("bad")))
    passed = _with_verdicts(measure(docs.drop(*MEASURES, "suspect", "base_failed"), with_text=True)).filter("not base_failed")
    doubtful = passed.filter("suspect").join(bad, F.col(host).eqNullSafe(F.col("bad")), "left_anti")
    return passed.filter("not suspect").unionByName(doubtful).drop("base_failed", "suspect")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document; its source stands for the host."""
    return judge(documents(spark, root)).select("doc_id", *MEASURES, "base_failed", "kept", "suspect", "host_rate")
