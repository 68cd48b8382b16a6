"""Find passages of benchmark items inside documents.

All windows of all items form one Aho-Corasick automaton over word numbers.
Each document is normalised, turned into word numbers and scanned once, so the
cost does not depend on the number of items. Hits are mapped back to character
offsets of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents

WINDOW = 10
# UTF-8 text of the items that one automaton holds; larger sets are scanned for part by part.
PART_BYTES = 32 << 20

# A word is a run of digits, letters a-z and characters beyond ASCII, after folding A-Z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLDED = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
                for b in range(256))

HITS = "array<struct<start: int, end: int, first_word: int, last_word: int>>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_FOLDED).split() if text else []


class Scanner:
    """The automaton of some items' windows."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.owners: list[tuple[int, list[str]]] = []
        found = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for k in range(max(1, len(words) - window + 1) if words else 0):
                found[tuple(words[k:k + window])].add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for k, (words, owners) in enumerate(found.items()):
            self.automaton.add_word(words, k)
            self.owners.append((len(words), sorted(owners)))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, hit word ranges (first, last), merged and in order, and the items found."""
        words = words_of(text)
        ranges, items = [], set()
        if self.owners and words:
            for last, k in self.automaton.iter(tuple(map(self.numbers.get, words, [0] * len(words)))):
                size, owners = self.owners[k]
                items.update(owners)
                ranges.append((last - size + 1, last))
        return len(words), merged(ranges), items


def merged(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching ranges of words as one, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _parts(items: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """Items in lists of at most PART_BYTES of text each, one list at a time on the driver."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // PART_BYTES + 1
    for part in range(n):
        own = items if n == 1 else items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == part)
        yield [(i, t) for i, t in own.select(F.col("item_id").cast("string"), "text").collect() if i is not None]


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``hit_items``.

    A hit covers every word that lies in an occurrence of ``window`` consecutive
    words of an item; an item with fewer words must occur whole. ``hits`` gives
    character offsets in the original text (end exclusive) and word positions;
    ``hit_items`` the items' ids as sorted strings. Null or wordless texts have
    no hits; items without words or id are never found; repeated items count
    once. Columns of ``docs`` with those names are replaced.
    """
    docs = docs.drop("n_words", "hits", "hit_items")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    schema = f"{kept}, n_words long, hits {HITS}, hit_items array<string>"
    out = docs
    for part in _parts(items):
        scanner = docs.sparkSession.sparkContext.broadcast(part)
        out = out.mapInArrow(_scan(scanner, window), schema)
    return out


def _scan(part, window: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(part.value, window)
        for batch in batches:
            earlier = batch.column("hits") if "hits" in batch.schema.names else None
            counts, hits, items = [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                n, ranges, found = scanner.scan(text)
                if earlier is not None:
                    ranges = merged(ranges + [(h["first_word"], h["last_word"]) for h in earlier[k].as_py()])
                    found |= set(batch.column("hit_items")[k].as_py())
                spans = [m.span() for m in WORD.finditer(text)] if ranges else []
                counts.append(n)
                hits.append([{"start": spans[a][0], "end": spans[b][1], "first_word": a, "last_word": b} for a, b in ranges])
                items.append(sorted(found))
            kept = {n: batch.column(n) for n in batch.schema.names if n not in ("n_words", "hits", "hit_items")}
            span = pa.struct([(n, pa.int32()) for n in ("start", "end", "first_word", "last_word")])
            yield pa.RecordBatch.from_pydict(kept | {"n_words": pa.array(counts, pa.int64()), "hits": pa.array(hits, pa.list_(span)),
                                                     "hit_items": pa.array(items, pa.list_(pa.string()))})
    return scan


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document also stands in the benchmark, and a digest of the items found."""
    found = find_passages(documents(spark, root).select("doc_id", "text"), documents(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["last_word"] - h["first_word"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
