"""Holdings kept current from a stream of ledger changes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlake.operators import changes as C
from ledgerlake.streaming.folded import FOLD_EVERY, FoldedTable
from ledgerlake.streaming.jobs import run_stream
from ledgerlake.streaming.store import BatchStore

SPAN = 4096  # event numbers that share one state entry


def with_numbers(ranges: list[tuple[int, int]], numbers: Iterable[int]) -> list[tuple[int, int]]:
    """``ranges`` (first and last number, in order, with gaps between them) with more numbers added."""
    merged: list[list[int]] = []
    for first, last in sorted([*ranges, *((n, n) for n in numbers)]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return [tuple(r) for r in merged]


def first_deliveries(rows: DataFrame, number: str, within: str) -> DataFrame:
    """Streaming ``rows`` without those of event numbers that came before.

    An event may have several rows, told apart by ``within``; they come
    together. The numbers seen are kept as ranges. Where all numbers of a span
    have come, one range is left, so the state grows with the gaps and not with
    the events. Rows without a number are dropped.
    """
    def unseen(_, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ranges = list(zip(*state.get)) if state.exists else []
        batch = pd.concat([f.drop(columns="_span") for f in frames], ignore_index=True).drop_duplicates([number, within])
        known = pd.Series(False, index=batch.index)
        for first, last in ranges:
            known |= batch[number].between(first, last)
        batch = batch[~known]
        if len(batch):
            firsts, lasts = zip(*with_numbers(ranges, batch[number].tolist()))
            state.update((list(firsts), list(lasts)))
            yield batch

    spans = rows.filter(F.col(number).isNotNull()).withColumn("_span", F.floor(F.col(number) / SPAN))
    return spans.groupBy("_span").applyInPandasWithState(
        unseen, rows.schema, "firsts array<long>, lasts array<long>", "append", GroupStateTimeout.NoTimeout)


class HoldingsStream:
    """Holdings kept current from a stream of ledger changes.

    Each ``seq`` counts once, however often it is delivered. A micro-batch
    writes the summed deltas of the holdings that it touches; the holdings
    themselves are a :class:`FoldedTable` over them. A holding is absent when
    its newest event is a delete that left exactly zero.
    """

    ROWS = T.StructType([
        T.StructField("user_id", T.StringType()), T.StructField("token_symbol", T.StringType()),
        T.StructField("total_amount", T.DecimalType(38, 18)), T.StructField("deleted", T.BooleanType()),
        T.StructField("position", T.LongType())])

    def __init__(self, spark: SparkSession, state_dir: str, base_holdings: DataFrame, fold_every: int = FOLD_EVERY):
        self.store = BatchStore(spark, state_dir)
        base = base_holdings.select("user_id", "token_symbol", "total_amount", F.lit(False).alias("deleted"), F.lit(-1).cast("long").alias("position"))
        self.holdings = FoldedTable(self.store, "holdings", self.ROWS, self._merged, base, fold_every)

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id", "token_symbol").agg(
            F.sum("total_amount").cast("decimal(38,18)").alias("total_amount"), F.max_by("deleted", "position").alias("deleted"),
            F.max("position").alias("position"))

    def deltas(self, changes: DataFrame) -> DataFrame:
        """One row per image that an event touches, each event once."""
        rows = C.holding_deltas(changes, deduplicate=False).drop("changed_at")
        return first_deliveries(rows, "seq", "step")

    def handle(self, deltas: DataFrame, batch_id: int) -> None:
        self.store.begin()
        self.holdings.add(self._merged(deltas.select("user_id", "token_symbol", F.col("delta").alias("total_amount"),
                                                     (F.col("kind") == "del").alias("deleted"), C.event_position().alias("position"))), batch_id)
        self.store.commit(batch_id)

    def run(self, changes: DataFrame, checkpoint: str, trigger: dict | None = None):
        return run_stream(self.deltas(changes), self.handle, checkpoint, trigger)

    def current(self) -> DataFrame:
        """Published holdings, without keys whose newest event deleted them to zero."""
        return self.holdings.read().filter("not deleted or total_amount <> 0").select("user_id", "token_symbol", "total_amount")
