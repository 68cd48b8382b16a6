"""Mix sources to target sizes with whole documents, by Pareto order sampling.

Every source gets a target number of words. A document that should appear 1.3
times on average appears once for certain and may appear once more. The
extra copies are drawn by order sampling: each document's random odds are
divided by the odds of its inclusion, and the lowest ranks are taken until the
source's remaining words are used up. The sample therefore has a fixed size,
unlike independent draws, and is the same on every run.

Documents of one source have unequal odds, which grow with the square root of
their length: long texts, which teach a model to use distant context, are
repeated more often, and the last ones to be fitted in are mostly short. Only the ratio
of the odds matters for the order. Their level follows from the words to be taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents, stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2
SLICES = 1024  # intervals that each unit of rank is counted in; only a source's interval at its limit is ordered row by row


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn. Together
    they get ``share`` times all words, divided by weight; no source gets more
    than ``max_repeats`` times its own size, and what it leaves goes to the
    others by weight until none is above. Sorting sources by size over weight
    puts those at their limit first, so one running sum finds the level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_need = Window.orderBy("need", "turn", "source")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (F.lit(share) * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ranked = sources.withColumn("turn", turn).withColumn("weight", weight).withColumn("limit", limit) \
        .withColumn("need", F.col("limit") / F.col("weight")).withColumn("level", level)
    open_level = F.min(F.when(F.col("need") > F.col("level"), F.struct("need", "level"))).over(whole)["level"]
    return ranked.withColumn("open", open_level).select(
        "source", "source_size",
        F.when(F.col("open").isNull() | (F.col("need") <= F.col("open")), F.col("limit"))
        .otherwise(F.col("open") * F.col("weight")).alias("target"))


def pareto_rank(key: F.Column, inclusion_odds: F.Column, seed: int) -> F.Column:
    """Logarithm of random odds over inclusion odds; the same key always draws the same number."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.ln(draw) - F.ln(1 - draw) - F.ln(inclusion_odds)


def _ranked(rows: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Rows with their source's numbers, certain copies, rank (``open``) and the slice of ranks it lies in."""
    repeats = F.col("target") / F.greatest("source_size", F.lit(1))
    part = repeats - F.floor(repeats)
    return rows.join(targets, F.col("source").eqNullSafe(F.col("of")), "left").drop("of") \
        .withColumn("certain", F.floor(repeats)) \
        .withColumn("open", F.when((F.col("size") > 0) & (part > 0), pareto_rank(F.col("doc_id"), F.sqrt("size"), seed))) \
        .withColumn("slice", F.floor(F.col("open") * SLICES))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
        seed: int = 7) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` has ``doc_id``, ``source`` and ``text``; its other columns are kept
    unless they have one of the new names. ``size`` is the number of words (runs
    of characters other than ASCII white space); a null or empty text has none
    and no copies. A null source is a source of its own. A source's taken words
    differ from its target by half a document at most. ``doc_id`` decides the
    draw, so rows that repeat an id share it. No rows give no rows.

    Texts are never shuffled: they only meet small tables, one row per source
    and one per document at a source's limit.
    """
    added = ("size", "source_size", "target", "copies")
    docs = docs.drop(*added)
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long"))
    sizes = stored(sized.select("doc_id", "source", "size"))
    targets = stored(source_targets(sizes, weights, share, max_repeats)).withColumnRenamed("source", "of")
    ranked = _ranked(sizes, targets, seed)
    remaining = F.col("target") - F.col("certain") * F.col("source_size")
    slices = ranked.filter("slice is not null").groupBy("source", "slice").agg(
        F.sum("size").alias("words"), F.first(remaining).alias("remaining"))
    reached = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    # The slice in which each source reaches its target, and the words still open there.
    limits = stored(slices.withColumn("reached", reached).filter(F.col("reached") >= F.col("remaining")).groupBy("source").agg(
        F.min_by(F.struct("slice", (F.col("remaining") - F.col("reached") + F.col("words")).alias("words")), "slice").alias("limit"))
        .select(F.col("source").alias("of"), F.col("limit.slice").alias("last"), F.col("limit.words").alias("left")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("open", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    at_limit = stored(ranked.join(limits, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("last")))
                      .withColumn("running", running).filter(F.col("running") - F.col("size") / 2 < F.col("left"))
                      .select("doc_id").distinct().withColumn("fits", F.lit(True)))
    extra = F.when(F.col("slice").isNull(), 0).when(F.col("last").isNull() | (F.col("slice") < F.col("last")), 1) \
        .when((F.col("slice") == F.col("last")) & F.col("fits"), 1).otherwise(0)
    kept = [f"`{c}`" for c in docs.columns]
    return _ranked(sized.select(F.struct(*kept).alias("row"), "doc_id", "source", "size"), targets, seed) \
        .join(limits, F.col("source").eqNullSafe(F.col("of")), "left").join(at_limit, "doc_id", "left").select(
            "row.*", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("certain") + extra).otherwise(0).cast("int").alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    return mix(documents(spark, root).select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
