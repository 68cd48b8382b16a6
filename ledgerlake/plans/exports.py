"""Export jobs: pick pending requests, build holdings documents, serve requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import exports as X
from ledgerlake.operators import ledger as L
from ledgerlake.operators import prices as P
from ledgerlake.operators import valuation as V
from ledgerlake.operators.joins import checked_broadcast
from ledgerlake.plans import DEFAULT_AS_OF
from ledgerlake.sources.tables import Tables


def _positions(spark: SparkSession, root: str, users: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, root)
    ledger = L.valid_ledger(t.transactions)
    if users is not None:
        ledger = ledger.join(users, "user_id", "left_semi")
    return V.value_positions(L.compute_holdings(ledger), P.latest_prices(t.token_prices))


def pending_exports(spark: SparkSession, root: str) -> DataFrame:
    """The ten oldest pending export requests."""
    return X.pending_batch(Tables(spark, root).export_requests, 10).select("id", "user_id", "format", "created_at")


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Each user's holdings as a CSV document."""
    return X.csv_documents(Tables(spark, root).users, _positions(spark, root))


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """Each user's holdings as a JSON document."""
    return X.json_documents(Tables(spark, root).users, _positions(spark, root))


def fulfil_exports(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, batch_size: int = 10) -> DataFrame:
    """Serve the oldest pending requests with inline data URLs of their users' documents.

    Only the served users' ledger rows are valued: the batch (at most
    ``batch_size`` users) is broadcast into a semi join ahead of the holdings
    aggregate.
    """
    t = Tables(spark, root)
    batch = X.pending_batch(t.export_requests, batch_size)
    served = checked_broadcast(batch.select("user_id").distinct(), max_rows=max(batch_size, 1))
    positions = _positions(spark, root, served)
    users = served.select(F.col("user_id").alias("id"))
    return X.serve(batch, X.csv_documents(users, positions), X.json_documents(users, positions), as_of).drop("user_id")
