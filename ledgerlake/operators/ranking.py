"""Global dense ranking without funnelling every row through one task.

A window with no partition clause sends all rows to a single partition. Here
the distinct values are range-partitioned and sorted, so their order is that of
the partitions and of the rows inside each. A value's place is its row number in
its partition plus the sizes of the partitions before. Only those sizes (one row
per partition) are broadcast, and no value reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import state_root

# ``monotonically_increasing_id`` holds the partition above this many bits and the row number below.
ROW_BITS = 33


def dense_rank_desc(df: DataFrame, value: str, rank_col: str = "rank", buckets: int | None = None,
                    checkpoint: bool = True, within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rank_col``: 1 + the number of distinct ``value``s strictly greater (nulls unranked).

    Ranks are global, or counted among the rows that agree in the ``within``
    columns. ``buckets`` is the number of ranges, by default that of shuffle partitions.

    The input is read twice (distinct values and the final join), so it is
    checkpointed first: an expensive lineage such as a valuation over the whole
    ledger runs once. Callers whose input is already a stored table pass
    ``checkpoint=False``. The numbered values are always stored, since another
    evaluation could cut the ranges elsewhere.
    """
    state_root(df.sparkSession)
    if checkpoint:
        df = df.checkpoint(eager=True)
    order = [*map(F.col, within), F.col(value).desc()]
    distinct = df.select(*within, value).filter(F.col(value).isNotNull()).distinct()
    ranges = distinct.repartitionByRange(*([buckets] if buckets else []), *order).sortWithinPartitions(*order)
    numbered = ranges.withColumn("_id", F.monotonically_increasing_id()).select(
        *within, value, F.shiftright("_id", ROW_BITS).alias("_range"),
        F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("_row")).checkpoint(eager=True)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbered.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    ranked = numbered.join(F.broadcast(offsets), "_range").withColumn("_place", F.col("_before") + F.col("_row"))
    if within:
        ranked = ranked.join(ranked.groupBy(*within).agg(F.min("_place").alias("_first")), [*within])
    else:
        ranked = ranked.withColumn("_first", F.lit(0))
    ranks = ranked.select(*within, value, (F.col("_place") - F.col("_first") + 1).cast("int").alias(rank_col))
    return df.join(ranks, [*within, value], "left").select(*df.columns, rank_col)
