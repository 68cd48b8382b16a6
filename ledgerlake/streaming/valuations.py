"""Portfolios revalued and ranked every time prices land, from what changed since the last time.

A batch of prices moves a user's total by the price differences of the tokens
that the user holds, and by what came in or went out since. So a batch reads
the holders of repriced tokens, the changes of balances, and the part of the
value history that has just turned 24 hours old. Exact totals, current prices
and the values that gains are measured against are kept from batch to batch.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.money import pct_gain, product_parts, round_parts, sum_parts
from ledgerlake.operators import prices as P
from ledgerlake.operators import valuation as V
from ledgerlake.operators.joins import checked_broadcast
from ledgerlake.operators.ranking import dense_rank_desc
from ledgerlake.plans.prices import new_price_rows
from ledgerlake.schemas import SCHEMAS, USD
from ledgerlake.session import state_root
from ledgerlake.streaming.folded import FoldedTable
from ledgerlake.streaming.store import BatchStore

DAY = timedelta(hours=24)


def _columns(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


S, TS = T.StringType(), T.TimestampType()
PRICES, HISTORY = SCHEMAS["token_prices"], SCHEMAS["portfolio_values"]
SNAPSHOT = _columns(snapshot_at=TS, user_id=S, rank=T.IntegerType(), total_value_usd=USD, pct_gain_24h=USD)
LATEST = _columns(user_id=S, total_value_usd=USD, pct_gain_24h=USD, calculated_at=TS)
# Kept from one batch to the next: when it was, each token's price, exact totals in two parts, and baselines of the gains.
CLOCK = _columns(as_of=TS, balances=T.LongType())
QUOTES = _columns(token_symbol=S, price_usd=USD, fetched_at=TS)
TOTALS = _columns(user_id=S, _hi=T.DecimalType(38, 10), _lo=T.DecimalType(38, 28))
BASELINES = _columns(user_id=S, baseline=USD, calculated_at=TS)


def fixed_balances(spark: SparkSession, state_dir: str, holdings: DataFrame) -> FoldedTable:
    """Holdings that do not change while prices land, stored once."""
    schema = _columns(user_id=S, token_symbol=S, total_amount=T.DecimalType(38, 18))
    store = BatchStore(spark, state_dir)
    table = FoldedTable(store, "holdings", schema, lambda rows: rows, holdings)
    store.begin()
    table.add(spark.createDataFrame([], schema), 0)
    store.commit(0)
    return table


class ValuationStream:
    """Values, gains and a leaderboard snapshot for each micro-batch that brings new price rows.

    The valuation time is the batch's latest fetch time; a late batch is valued
    a microsecond after the previous snapshot, so every snapshot has a time of
    its own. Totals equal a full valuation at that time. ``balances`` has
    ``user_id``, ``token_symbol`` and ``total_amount`` and may change between
    batches; a user whose holdings are all gone stays valued, at 0.
    """

    def __init__(self, spark: SparkSession, state_dir: str, balances: FoldedTable, tokens: DataFrame,
                 token_prices: DataFrame, portfolio_values: DataFrame):
        state_root(spark)
        self.store = BatchStore(spark, state_dir)
        self.balances, self.tokens = balances, tokens
        self.token_prices = token_prices.select(*PRICES.names)
        self.portfolio_values = portfolio_values.select(*HISTORY.names)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.store.begin()
        first, last = batch.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        if last is not None:
            self._value(batch, batch_id, first, last)
        self.store.commit(batch_id)

    def _value(self, batch: DataFrame, batch_id: int, first: datetime, last: datetime) -> None:
        before = self.store.newest("clock", CLOCK, batch_id).first()
        as_of = last if before is None or before.as_of < last else before.as_of + timedelta(microseconds=1)
        stored = self.token_prices.unionByName(self.store.appended("prices", batch_id, PRICES)).filter(F.col("fetched_at").between(first, last))
        fresh = new_price_rows(batch, self.tokens).join(stored, ["token_symbol", "fetched_at"], "left_anti") \
            .groupBy("token_symbol", "fetched_at").agg(F.max("price_usd").alias("price_usd"), F.first("source").alias("source"))
        self.store.write("prices", fresh.select(*PRICES.names), batch_id)
        fresh = self.store.current("prices", batch_id)
        if fresh.isEmpty():
            return
        balances_at = self.balances.store.committed()
        self.store.write("clock", batch.sparkSession.createDataFrame([(as_of, balances_at)], CLOCK), batch_id)
        self.store.write("quotes", self._quotes(fresh, batch_id, before, as_of), batch_id)
        self.store.write("totals", self._totals(batch_id, before, balances_at), batch_id)
        self.store.write("baselines", self._baselines(batch_id, before, as_of), batch_id)
        totals, baselines = (self.store.current(n, batch_id) for n in ("totals", "baselines"))
        values = totals.select("user_id", round_parts(F.col("_hi"), F.col("_lo")).alias("total_value_usd"))
        gains = values.join(baselines, "user_id", "left").select("user_id", "total_value_usd", pct_gain("total_value_usd", "baseline").alias("pct_gain_24h"))
        self.store.write("snapshots", dense_rank_desc(gains, "total_value_usd", checkpoint=False).select(F.lit(as_of).alias("snapshot_at"), *SNAPSHOT.names[1:]), batch_id)
        self.store.write("history", values.select("user_id", "total_value_usd", F.lit(None).cast(USD).alias("total_value_change_24h"),
                                                  F.lit(as_of).alias("calculated_at")), batch_id)
        merged = V.merge_latest(self._latest(batch_id, before), values, as_of)
        renewed = F.when(F.col("baseline").isNull(), F.col("pct_gain_24h")).otherwise(pct_gain("total_value_usd", "baseline"))
        self.store.write("latest", merged.join(baselines.drop("calculated_at"), "user_id", "left")
                         .select("user_id", "total_value_usd", renewed.alias("pct_gain_24h"), "calculated_at"), batch_id)

    def _quotes(self, fresh: DataFrame, batch_id: int, before: Row | None, as_of: datetime) -> DataFrame:
        """The newest price of each token: those of the last batch, or one that has come or come into force since."""
        stored = self.token_prices if before is None else self.token_prices.filter(F.col("fetched_at") > before.as_of)
        rows = stored.unionByName(fresh).select(*QUOTES.names)
        if before is not None:
            rows = rows.unionByName(self.store.newest("quotes", QUOTES, batch_id))
        return P.latest_prices(rows, as_of).select(*QUOTES.names)

    def _totals(self, batch_id: int, before: Row | None, balances_at: int) -> DataFrame:
        """Exact totals: the last ones, moved by price differences and by changed balances."""
        prices = self.store.current("quotes", batch_id).select("token_symbol", F.col("price_usd").alias("new"))
        zero = F.lit(0).cast(USD)
        if before is None:
            repriced, moved = prices.withColumn("step", F.col("new")), []
        else:
            old = self.store.newest("quotes", QUOTES, batch_id).select("token_symbol", F.col("price_usd").alias("old"))
            repriced = prices.join(old, "token_symbol", "left").withColumn("step", (F.col("new").cast("decimal(19,10)") - F.coalesce("old", zero)
                                                                                    .cast("decimal(19,10)")).cast("decimal(19,10)")).filter("step <> 0")
            changed = self.balances.changes(before.balances, balances_at).join(checked_broadcast(old), "token_symbol", "left")
            moved = [self._parts(changed, "old"), self.store.newest("totals", TOTALS, batch_id)]
        steps = checked_broadcast(repriced.select("token_symbol", "step"))
        held = self.balances.read()
        # Everyone who holds anything has a total from the first valuation on; later ones need the holders of repriced tokens only.
        rows = self._parts(held.join(steps, "token_symbol", "left" if before is None else "inner"), "step")
        for more in moved:
            rows = rows.unionByName(more)
        return rows.groupBy("user_id").agg(*sum_parts(F.col("_hi"), F.col("_lo")))

    @staticmethod
    def _parts(rows: DataFrame, price: str) -> DataFrame:
        hi, lo = product_parts("total_amount", price)
        return rows.select("user_id", hi.alias("_hi"), lo.alias("_lo"))

    def _baselines(self, batch_id: int, before: Row | None, as_of: datetime) -> DataFrame:
        """Per user the newest stored value that is at least 24 hours old: the last one, or one that has turned so old since."""
        due = F.col("calculated_at") <= F.lit(as_of - DAY)
        if before is not None:
            due &= F.col("calculated_at") > F.lit(before.as_of - DAY)
        history = self.portfolio_values.unionByName(self.store.appended("history", batch_id, HISTORY)).filter(due)
        rows = history.select("user_id", F.col("total_value_usd").alias("baseline"), "calculated_at")
        if before is not None:
            rows = rows.unionByName(self.store.newest("baselines", BASELINES, batch_id))
        return rows.groupBy("user_id").agg(F.max_by("baseline", "calculated_at").alias("baseline"), F.max("calculated_at").alias("calculated_at"))

    def _latest(self, batch_id: int, before: Row | None) -> DataFrame:
        stored = self.store.newest("latest", LATEST, batch_id) if before is not None else \
            V.latest_values(self.portfolio_values).withColumnRenamed("total_value_change_24h", "pct_gain_24h")
        return stored.select("user_id", F.col("total_value_usd").alias("old_value"), "pct_gain_24h", F.col("calculated_at").alias("old_at"))

    def latest_values(self) -> DataFrame:
        """Everyone's newest value with its gain, whenever they were last valued."""
        return self.store.newest("latest", LATEST)

    def current_board(self) -> DataFrame:
        """Rows of the newest snapshot written by the stream."""
        return self.store.newest("snapshots", SNAPSHOT)
