"""Link documents whose sets of word shingles are at least 75 % alike, and group what is linked.

Two sets that are that much alike must share tokens among the first quarter of
both, whatever order all tokens are put in. Documents are filtered by several
such orders before any pair is compared in full:

1. By token hash. This order needs no statistics, so it can filter the whole
   corpus: documents that share too few of their first tokens with any other
   document have no partner.
2. By how many of the remaining documents hold a token, rarest first. Common
   passages come last and link nothing by themselves.
3. The same with ties in another order. A pair must pass all of them.

Equal sets are one set from the start. Large groups of near copies are not
expanded into pairs: in each round the sets that share a token are compared
with a typical one of them only, and what is already connected is left out.
Sets still apart after that are compared with every candidate that can be alike
enough, so no link between two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.storage import documents, passing_tables, stored
from ledgerlake.llm.words import distinct, text_windows, word_hashes

WIDTH = 5
ROUNDS = 2       # comparisons with typical sets before the exhaustive one
FILTER_BITS = 26  # size of the filter for documents that may have a partner, as a power of two: 8 MB


def needed(n):
    """Fewest tokens that a set of n shares with one at least 75 % alike."""
    return n - n // 4


def surplus(n):
    """Tokens beyond the first quarter that are indexed as well; as many must be shared."""
    return n // 12 + 1


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int]]:
    """Sorted shingle hashes of each text and an identifier of the whole set."""
    hashes, starts = word_hashes(batch.column("text"), lower=True)
    for windows in text_windows(hashes, starts, WIDTH):
        tokens = distinct(windows)
        yield tokens.view(np.int64), xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(t), s if len(t) else None) for t, s in _sets(batch)]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n": pa.array([n for n, _ in rows], pa.int64()),
                                          "set_id": pa.array([s for _, s in rows], pa.int64())})


def _first_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = {s: t for t, s in _sets(batch) if len(t)}  # copies within a batch count once
        parts = [t[:len(t) - needed(len(t)) + surplus(len(t))] for t in sets.values()]
        sizes = list(map(len, parts))
        yield pa.RecordBatch.from_pydict({
            "token": pa.array(np.concatenate(parts) if parts else [], pa.int64()),
            "set_id": pa.array(np.repeat(np.array(list(sets), np.int64), sizes)),
            "n": pa.array(np.repeat(np.array(list(map(len, sets.values())), np.int64), sizes))})


def _possible_sets(docs: DataFrame) -> DataFrame:
    """``set_id``, ``n`` and ``tokens`` of every set that may have a partner, and of few others."""
    bucket = Window.partitionBy("token")
    sharing = docs.mapInArrow(_first_tokens, "token long, set_id long, n long") \
        .withColumn("low", F.min("set_id").over(bucket)).withColumn("high", F.max("set_id").over(bucket)) \
        .filter("low <> high").groupBy("set_id", "n").agg(F.count("*").alias("shared")) \
        .filter(F.col("shared") >= F.floor((F.col("n") - F.floor(F.col("n") / 4)) / 12) + 1)
    # Their ids as a filter of fixed size. It lets some others pass, more the more there are, but loses none.
    place = F.pmod("set_id", F.lit(1 << FILTER_BITS)) + 1
    parts = sharing.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = docs.sparkSession.sparkContext.broadcast({r.part - 1: bytes(r.bits) for r in parts})

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for tokens, s in _sets(batch):
                part, bit = divmod(s % (1 << FILTER_BITS), 1 << 15)
                if len(tokens) and part in bits.value and bits.value[part][bit >> 3] >> (bit & 7) & 1:
                    found[s] = tokens
            yield pa.RecordBatch.from_pydict({"set_id": pa.array(list(found), pa.int64()),
                                              "n": pa.array(list(map(len, found.values())), pa.int64()),
                                              "tokens": pa.array(list(found.values()), pa.list_(pa.int64()))})

    return docs.mapInArrow(full, "set_id long, n long, tokens array<long>").dropDuplicates(["set_id"])


def _ordered(sets: DataFrame) -> DataFrame:
    """Sets that may have a partner, with their tokens that other sets hold too.

    ``shared`` has all of them, rarest first; ``first`` says how many belong to
    the first quarter of the set, and ``by_tie`` has those of the last order.
    ``own`` counts the tokens that no other set holds, and ``typical`` is the
    mean number of sets that hold a token.
    """
    first = F.floor(F.col("n") / 4) + 1 - F.col("own")
    shared = sets.select("set_id", "n", F.explode("tokens").alias("token")) \
        .withColumn("held", F.count("*").over(Window.partitionBy("token")).cast("int")).filter("held > 1") \
        .groupBy("set_id", "n").agg(F.collect_list(F.struct("held", "token")).alias("shared"), F.sum("held").alias("held")) \
        .withColumn("own", F.col("n") - F.size("shared")).withColumn("first", first.cast("int")).filter("first > 0")
    other = F.transform("shared", lambda t: F.struct(t["held"], F.xxhash64(t["token"]).alias("tie"), t["token"].alias("token")))
    return shared.select("set_id", "n", "own", "first", (F.col("held") / F.col("n")).alias("typical"), F.array_sort("shared")["token"].alias("shared"),
                         F.slice(F.array_sort(other), F.lit(1), F.col("first"))["token"].alias("by_tie"))


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are at least 75 % alike."""
    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n"), F.col("shared").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("shared").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").filter(100 * common >= 75 * (F.col("n") + F.col("m") - common)).select("a", "b")


def _possible(one: str, other: str) -> F.Column:
    """Whether two sets can be 75 % alike if neither shares its tokens ``before`` a common one."""
    n, m = F.col(f"{one}.n"), F.col(f"{other}.n")
    common = F.least(n - F.col(f"{one}.before"), m - F.col(f"{other}.before"))
    return 100 * common >= 75 * (n + m - common)


def _buckets(sets: DataFrame, roots: DataFrame | None) -> DataFrame:
    """First tokens of all sets in the second order, of those tokens only that sets of different components share."""
    if roots is None:
        rows = sets.withColumn("root", F.col("set_id"))
    else:
        rows = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    rows = rows.select(F.posexplode(F.slice("shared", F.lit(1), F.col("first"))).alias("place", "token"), "set_id", "root", "n", "own", "typical") \
        .withColumn("before", F.col("own") + F.col("place")).drop("place", "own")
    open_tokens = rows.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("token")
    return rows.join(open_tokens, "token")


def _typical_pairs(buckets: DataFrame, sets: DataFrame, step: int) -> DataFrame:
    """For every set the one typical set of another component that it shares most tokens with.

    The typical set of a token is the one whose tokens most others hold, each
    time from another part of the sets where there is a choice. Sets of its own
    component meet the most typical set of the others.
    """
    order = F.struct((F.pmod(F.xxhash64("set_id"), F.lit(4)) != step).alias("later"), (-F.col("typical")).alias("typical"), "set_id")
    best = buckets.groupBy("token", "root").agg(F.min(order).alias("best"))
    first = best.groupBy("token").agg(F.min(F.struct("best", "root")).alias("first"))
    second = best.join(first, "token").filter(F.col("root") != F.col("first.root")).groupBy("token").agg(F.min("best").alias("second"))
    met = buckets.join(first.join(second, "token"), "token").select(
        F.col("set_id").alias("a"), F.when(F.col("root") == F.col("first.root"), F.col("second.set_id"))
        .otherwise(F.col("first.best.set_id")).alias("b"))
    chosen = met.groupBy("a", "b").count().groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    return _passing(chosen, sets)


def _remaining_pairs(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of different components that share a first token.

    Each token's largest component is only met by the sets outside it, so the
    work follows the number of sets still apart. A pair counts at its first
    common token; later ones have more tokens before them and only repeat it.
    """
    sizes = buckets.groupBy("token", "root").count().groupBy("token").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    rows = buckets.join(sizes, "token").select("token", "set_id", "root", "n", "before", (F.col("root") != F.col("main")).alias("apart"))
    x, y = rows.filter("apart").alias("x"), rows.alias("y")
    pairs = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.root") != F.col("y.root"))
                   & (~F.col("y.apart") | (F.col("x.set_id") < F.col("y.set_id"))) & _possible("x", "y"))
    return _passing(pairs.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct(), sets)


def _passing(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that share first tokens in the last order too and whose sizes can be alike enough."""
    x, y = (sets.select("set_id", "n", F.col("own").alias("before"), "by_tie").alias(name) for name in "xy")
    return pairs.join(x, F.col("a") == F.col("x.set_id")).join(y, F.col("b") == F.col("y.set_id")) \
        .filter(_possible("x", "y") & F.arrays_overlap("x.by_tie", "y.by_tie")).select("a", "b")


def group_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    A text's set holds its distinct runs of five words, A-Z folded; a text of
    fewer words is one run. Documents are linked when their common shingles are
    at least 75 % of all that the two have. ``component_id`` is the smallest
    ``doc_id`` that links lead to. Null and wordless texts have no shingles and
    stand alone. No rows give no rows.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    profile = stored(docs.mapInArrow(_profile, f"doc_id {kind}, n long, set_id long"))
    links = roots = None
    with passing_tables(docs.sparkSession) as kept:
        with passing_tables(docs.sparkSession) as brief:
            sets = kept(_ordered(brief(_possible_sets(docs.select("text")))))
        for step in range(ROUNDS + 1):
            with passing_tables(docs.sparkSession) as brief:
                buckets = brief(_buckets(sets, roots))
                if buckets.isEmpty():
                    break
                pairs = _remaining_pairs(buckets, sets) if step == ROUNDS else _typical_pairs(buckets, sets, step)
                found = kept(_alike(brief(pairs), sets))
            links = found if links is None else links.union(found)
            roots = components(links)
            links = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    if roots is None:
        grouped = profile.withColumn("root", F.col("set_id"))
    else:
        grouped = profile.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = grouped.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies that every document belongs to."""
    return group_documents(documents(spark, root))
