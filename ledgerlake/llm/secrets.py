"""Find credentials in texts: by fixed patterns, and by formats learnt from what those patterns find.

The values that the patterns find are labelled credentials. A bounded sample of
them gives one probabilistic automaton per kind (see ``secret_formats``). Every
other long string of a text is scored by all automata and reported when it
follows one of the formats as well as the labelled values do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.secret_formats import Format
from ledgerlake.llm.storage import documents

# Per kind: pattern, group with the value, fewest characters of the value, and a quick test that a text can match.
PATTERNS = {
    "assign": (re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6,
               lambda t: "=" in t or ":" in t),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20, lambda t: "AKIA" in t),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24, lambda t: True),
}
KINDS = (*PATTERNS, "format")  # in this order where spans begin together

EXAMPLES = 400      # labelled values per kind that the automata learn from
MIN_LENGTH = 20     # shortest string scored by format
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_LENGTH},}}")

SPANS = "array<struct<kind: string, start: int, end: int>>"


def fixed_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of every match of the fixed patterns, by start and kind."""
    found = [(kind, *m.span(), m[group]) for kind, (pattern, group, least, possible) in PATTERNS.items() if possible(text)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(kind, value) for text in batch.column("text").to_pylist() if text for kind, _, _, value in fixed_spans(text)]
        yield pa.RecordBatch.from_pydict({"kind": pa.array([k for k, _ in found], pa.string()),
                                          "value": pa.array([v for _, v in found], pa.string())})


def learn_formats(docs: DataFrame, examples: int = EXAMPLES) -> dict[str, tuple[Format, float]]:
    """Per kind the automaton of its labelled values and the likelihood that nearly all of them reach.

    At most ``examples`` distinct values per kind are used, chosen by hash over
    all documents. Kinds without any give no automaton.
    """
    values = docs.select("text").mapInArrow(_values, "kind string, value string").distinct()
    formats = {}
    for kind in PATTERNS:
        rows = values.filter(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(examples).collect()
        known = [r.value[:200] for r in rows]
        if known:
            # The limit comes from values that the automaton has not seen.
            fitted = Format(known[::2])
            scores = sorted(map(fitted.likelihood, known[1::2] or known))
            formats[kind] = fitted, scores[len(scores) // 50]
    return formats


def find_secrets(docs: DataFrame, formats: dict[str, tuple[Format, float]] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (code points, end exclusive) of every credential.

    Spans are sorted by start, then kind. Those of kind ``format`` follow a
    learnt format and overlap no other span. Null and empty texts have none. An
    existing column ``secrets`` is replaced. ``formats`` defaults to those
    learnt from ``docs``.
    """
    docs = docs.drop("secrets")
    learnt = docs.sparkSession.sparkContext.broadcast(learn_formats(docs) if formats is None else formats)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t, learnt.value)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names} | {"secrets": pa.array(found, kind)})

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scan, f"{kept}, secrets {SPANS}")


def all_spans(text: str | None, formats: dict[str, tuple[Format, float]]) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns and of strings that follow a learnt format."""
    if not text:
        return []
    spans = [s[:3] for s in fixed_spans(text)]
    fixed = list(spans)
    for m in CANDIDATE.finditer(text):
        value = m[0]
        if not any(map(str.isdigit, value)) or not any(map(str.isalpha, value)):
            continue
        if any(a < m.end() and m.start() < b for _, a, b in fixed):
            continue
        if any(f.likelihood(value) >= least for f, least in formats.values()):
            spans.append(("format", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mark``; overlapping spans are replaced as one."""
    text, spans = F.col("text"), F.col("secrets")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))
    joined = F.aggregate(spans, start, lambda acc, s: F.struct(
        F.when(s["start"] >= acc["done"], F.concat(acc["text"], F.substring(text, acc["done"] + 1, s["start"] - acc["done"]), F.lit(mark)))
        .otherwise(acc["text"]).alias("text"), F.greatest(acc["done"], s["end"]).alias("done")))
    clean = F.when(F.size("secrets") == 0, text).otherwise(F.concat(joined["text"], F.substring(text, joined["done"] + 1, F.length(text))))
    return find_secrets(docs).withColumn("text", clean).drop("secrets")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number of credentials of each kind in every document, and where they stand."""
    found = find_secrets(documents(spark, root).select("doc_id", "text"))
    spans = F.col("secrets")
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(listed(F.filter(spans, lambda x: x["kind"] != "format")), 256).alias("base_sha256"), listed(spans).alias("spans"))
