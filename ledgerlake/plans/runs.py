"""Jobs that write their results: land the clean ledger, refresh prices, run a valuation cycle,
import uploads, serve exports and purge users.

Each takes the landed tables of ``root`` and a :class:`Warehouse` of outputs,
writes every output of the run and publishes them together at the end. A run
reads what earlier committed runs published (appended prices, the current
holdings and latest values). A run that failed left nothing visible and can be
repeated under its id; a published run is finished, and repeating it does nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.ids import uuid_from
from ledgerlake.functions.ledger import signed_amount
from ledgerlake.operators import changes as C
from ledgerlake.operators import exports as X
from ledgerlake.operators import imports as I
from ledgerlake.operators import ledger as L
from ledgerlake.operators import prices as P
from ledgerlake.operators import tenancy as Tn
from ledgerlake.operators import valuation as V
from ledgerlake.operators.leaderboard import snapshot
from ledgerlake.plans import DEFAULT_AS_OF, DEFAULT_PURGE_BEFORE
from ledgerlake.plans.history import restate_value_history
from ledgerlake.plans.prices import new_price_rows
from ledgerlake.schemas import HOLDINGS, SCHEMAS, USD
from ledgerlake.sources import uploads as U
from ledgerlake.sources.file_records import file_records, listed_files
from ledgerlake.sources.sink import Run, Warehouse
from ledgerlake.sources.tables import Tables

PRICES = SCHEMAS["token_prices"]
VALUES = SCHEMAS["portfolio_values"]
LATEST = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("total_value_usd", USD),
                       T.StructField("pct_gain_24h", USD), T.StructField("calculated_at", T.TimestampType())])
MIDNIGHT_VALUES = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("as_of", T.TimestampType()), T.StructField("total_value_usd", USD)])
RESTATEMENTS = T.StructType([*MIDNIGHT_VALUES.fields[:2], T.StructField("new_value_usd", USD)])
UPLOAD_IDS = T.StructType([T.StructField("upload_id", T.StringType())])
LEDGER = T.StructType([*SCHEMAS["transactions"].fields, T.StructField("signed_amount", T.DecimalType(38, 18))])


class Live(Tables):
    """The landed tables without the rows of users purged from the warehouse."""

    def __init__(self, spark: SparkSession, root: str, out: Warehouse):
        super().__init__(spark, root)
        self.out = out

    def __getattr__(self, name: str) -> DataFrame:
        return self.out.without_purged(name, super().__getattr__(name))


def _own_runs(job: Callable) -> Callable:
    """Run ids are the job's own, and each id takes effect once: a job already published under it returns at once."""
    @wraps(job)
    def run(spark: SparkSession, root: str, out: Warehouse, run_id: str, *args, **kwargs) -> None:
        own = f"{job.__name__}-{run_id}"
        if not out.has_run(own):
            job(spark, root, out, own, *args, **kwargs)
    return run


def _current_holdings(spark: SparkSession, root: str, out: Warehouse) -> DataFrame:
    """Published holdings, or before any job published some those of the landed ledger."""
    current = out.read_latest("holdings", HOLDINGS)
    return L.compute_holdings(L.valid_ledger(Live(spark, root, out).transactions)) if current is None else current


def _all(out: Warehouse, table: str, schema: T.StructType, exclude_run: str) -> DataFrame:
    rows = out.read_all(table, T.StructType([*schema.fields, T.StructField("run", T.StringType())]))
    return rows.filter(F.col("run") != F.lit("r" + exclude_run)).drop("run")


def _appended(out: Warehouse, run_id: str) -> DataFrame:
    """Ledger rows added by earlier runs, without those of uploads taken back since."""
    undone = _all(out, "undone_uploads", UPLOAD_IDS, run_id).distinct()
    return _all(out, "ledger_appended", LEDGER, run_id).join(undone, F.col("source_file_id") == F.col("upload_id"), "left_anti")


def _current_ledger(t: Live, out: Warehouse) -> DataFrame:
    """The newest ledger version, or else the landed ledger, with the rows added since."""
    columns = SCHEMAS["transactions"].names
    previous = out.read_latest("ledger_mirror", LEDGER)
    ledger = (t.transactions if previous is None else previous).select(*columns)
    # Imports and direct inserts since then; rows the ledger version already has are equal in id. Earlier ones are
    # in that version, unless an event deleted them.
    appended = out.read_since("ledger_appended", LEDGER, "ledger_mirror")
    return ledger.unionByName(appended.join(ledger.select("id"), "id", "left_anti").select(*columns))


@_own_runs
def land_clean_ledger(spark: SparkSession, root: str, out: Warehouse, run_id: str) -> None:
    """Write the clean ledger and, once each, the invalid rows with every rule they break."""
    tx = Live(spark, root, out).transactions
    run = out.start(run_id)
    run.write("ledger", L.clean_ledger(tx))
    run.write("ledger_quarantine", L.quarantine(tx))
    run.write("ledger_violations", L.violations(tx))
    run.publish()


@_own_runs
def publish_holdings(spark: SparkSession, root: str, out: Warehouse, run_id: str, as_of: datetime = DEFAULT_AS_OF) -> None:
    """Write the holdings table recomputed from the whole ledger."""
    run = out.start(run_id)
    holdings = L.compute_holdings(L.valid_ledger(Live(spark, root, out).transactions))
    run.write("holdings", holdings.withColumn("updated_at", F.lit(as_of)))
    run.publish()


def _fresh_prices(spark: SparkSession, root: str, out: Warehouse, run_id: str) -> DataFrame:
    """New price rows whose key no landed or earlier appended price has; ties keep the greater price."""
    t = Live(spark, root, out)
    known = (t.token_prices.select("token_symbol", "fetched_at")
             .unionByName(_all(out, "token_prices", PRICES, run_id).select("token_symbol", "fetched_at")))
    return (new_price_rows(t.price_payloads, t.tokens)
            .groupBy("token_symbol", "fetched_at").agg(F.max("price_usd").alias("price_usd"),
                                                       F.first("source").alias("source"))
            .join(known, ["token_symbol", "fetched_at"], "left_anti")
            .select(*[f.name for f in PRICES.fields]))


@_own_runs
def refresh_price_history(spark: SparkSession, root: str, out: Warehouse, run_id: str) -> None:
    """Append new price rows, partitioned by date; a rerun over the same responses appends nothing."""
    run = out.start(run_id)
    run.write("token_prices", _fresh_prices(spark, root, out, run_id).withColumn("date", F.to_date("fetched_at")),
              ("date",))
    run.publish()


def _latest_values(spark: SparkSession, root: str, out: Warehouse) -> DataFrame:
    """The published latest-value table, or before any valuation the newest landed values."""
    latest = out.read_latest("portfolio_values_latest", LATEST)
    if latest is None:
        stored = V.latest_values(Live(spark, root, out).portfolio_values)
        latest = stored.select("user_id", "total_value_usd", F.col("total_value_change_24h").alias("pct_gain_24h"),
                               "calculated_at")
    return latest


def _new_at(out: Warehouse, table: str, rows: DataFrame, time_col: str, as_of: datetime, run_id: str) -> DataFrame:
    """``rows`` of users without a row at ``as_of`` in a growing table, so a repeated run adds no key twice."""
    key = T.StructType([T.StructField("user_id", T.StringType()), T.StructField(time_col, T.TimestampType())])
    stored = _all(out, table, key, run_id).filter(F.col(time_col) == F.lit(as_of)).select("user_id")
    return rows.join(stored, "user_id", "left_anti")


def _value(spark: SparkSession, root: str, out: Warehouse, run: Run, run_id: str, as_of: datetime) -> DataFrame:
    """Write new prices, the values of all current holdings and the latest-value table; returns the values."""
    t = Live(spark, root, out)
    run.write("token_prices", _fresh_prices(spark, root, out, run_id).withColumn("date", F.to_date("fetched_at")),
              ("date",))
    appended = spark.read.schema(PRICES).parquet(run.path("token_prices")).select(*PRICES.names)
    prices = (t.token_prices.unionByName(_all(out, "token_prices", PRICES, run_id)).unionByName(appended))
    history = t.portfolio_values.unionByName(_all(out, "portfolio_values", VALUES, run_id))
    holdings = _current_holdings(spark, root, out)
    values = V.with_gain(V.value_portfolios(holdings, P.latest_prices(prices, as_of)), history, as_of)
    run.write("valuations", values.withColumn("calculated_at", F.lit(as_of)))
    values = spark.read.parquet(run.path("valuations"))
    run.write("portfolio_values", _new_at(out, "portfolio_values", values, "calculated_at", as_of, run_id).select(
        "user_id", "total_value_usd", F.lit(None).cast(USD).alias("total_value_change_24h"),
        "calculated_at", F.to_date("calculated_at").alias("date")), ("date",))
    stored = _latest_values(spark, root, out).select("user_id", F.col("total_value_usd").alias("old_value"), "pct_gain_24h",
                                                     F.col("calculated_at").alias("old_at"))
    merged = V.merge_latest(stored, values.select("user_id", "total_value_usd"), as_of)
    run.write("portfolio_values_latest", V.refresh_gains(merged, history, as_of))
    return values


def _rank(out: Warehouse, run: Run, run_id: str, values: DataFrame, as_of: datetime) -> None:
    board = snapshot(values.select("user_id", "total_value_usd", "pct_gain_24h"), as_of, checkpoint=False)
    run.write("leaderboard_snapshots", _new_at(out, "leaderboard_snapshots", board, "snapshot_at", as_of, run_id)
              .withColumn("date", F.to_date("snapshot_at")), ("date",))


@_own_runs
def valuation_cycle(spark: SparkSession, root: str, out: Warehouse, run_id: str, as_of: datetime = DEFAULT_AS_OF) -> None:
    """Record new prices, revalue every portfolio, then rank the valued users, in that order, published together."""
    run = out.start(run_id)
    _rank(out, run, run_id, _value(spark, root, out, run, run_id, as_of), as_of)
    run.publish()


@_own_runs
def revalue_portfolios(spark: SparkSession, root: str, out: Warehouse, run_id: str, as_of: datetime = DEFAULT_AS_OF) -> None:
    """Record new prices, append the values of all current holdings and renew the latest values with their gains."""
    run = out.start(run_id)
    _value(spark, root, out, run, run_id, as_of)
    run.publish()


@_own_runs
def snapshot_leaderboard(spark: SparkSession, root: str, out: Warehouse, run_id: str, as_of: datetime = DEFAULT_AS_OF) -> None:
    """Rank everyone in the latest-value table, whenever they were last valued."""
    run = out.start(run_id)
    _rank(out, run, run_id, _latest_values(spark, root, out), as_of)
    run.publish()


def full_cycle(spark: SparkSession, root: str, out: Warehouse, run_id: str, as_of: datetime = DEFAULT_AS_OF) -> None:
    """All jobs in order: imports, ledger changes, values, leaderboard and exports. Each publishes its own outputs,
    so a stopped cycle can be run again under the same id."""
    for job in (import_uploads, apply_change_feed, revalue_portfolios, snapshot_leaderboard, serve_exports):
        job(spark, root, out, run_id, as_of)


def _import(spark: SparkSession, root: str, out: Warehouse, run_id: str, as_of: datetime, files: DataFrame,
            read: Callable[[DataFrame], DataFrame]) -> None:
    """Import the files that no earlier run has; ``read`` turns them into records."""
    t = Live(spark, root, out)
    earlier = _appended(out, run_id)
    known_files = _all(out, "csv_uploads", UPLOAD_IDS, run_id).distinct()
    files = files.join(known_files, "upload_id", "left_anti")
    ledger = t.transactions.select("user_id", "external_tx_id").unionByName(earlier.select("user_id", "external_tx_id"))
    flagged = I.flag_poison(I.checked(read(files)), t.tokens)
    run = out.start(run_id)
    run.write("csv_uploads", I.outcomes(files, flagged, ledger, as_of))
    run.write("ledger_appended", I.inserted_rows(flagged, ledger, as_of).drop("record_no"))
    inserted = spark.read.parquet(run.path("ledger_appended"))
    previous = out.read_latest("holdings", HOLDINGS)
    if previous is None:
        previous = L.compute_holdings(L.valid_ledger(t.transactions.unionByName(earlier.drop("signed_amount"))))
    deltas = inserted.select("user_id", "token_symbol", F.col("signed_amount").alias("total_amount"))
    holdings = (previous.select("user_id", "token_symbol", "total_amount").unionByName(deltas)
                .groupBy("user_id", "token_symbol").agg(F.sum("total_amount").cast("decimal(38,18)")
                                                        .alias("total_amount")))
    run.write("holdings", holdings.withColumn("updated_at", F.lit(as_of)))
    run.write("audit_logs", C.creation_records(inserted, as_of))
    run.publish()


@_own_runs
def import_uploads(spark: SparkSession, root: str, out: Warehouse, run_id: str, as_of: datetime = DEFAULT_AS_OF) -> None:
    """Import every landed upload: outcomes, appended ledger rows, updated holdings and CREATE audit rows.

    Files and keys already imported by an earlier committed run count as
    known, so a rerun over the same files inserts nothing new.
    """
    _import(spark, root, out, run_id, as_of, Live(spark, root, out).upload_files, U.records)


@_own_runs
def import_files(spark: SparkSession, root: str, out: Warehouse, run_id: str, manifest: DataFrame,
                 as_of: datetime = DEFAULT_AS_OF) -> None:
    """Import CSV files named in a manifest of ``(user_id, path)`` as ``import_uploads`` does landed bodies.

    Files are read in parts, so one very large file is spread over many tasks.
    """
    files = out.without_purged("upload_files", listed_files(spark, manifest))
    _import(spark, root, out, run_id, as_of, files, lambda new: file_records(spark, new))


@_own_runs
def undo_uploads(spark: SparkSession, root: str, out: Warehouse, run_id: str, uploads: DataFrame,
                 as_of: datetime = DEFAULT_AS_OF) -> None:
    """Take back imported uploads, named by ``upload_id``, as if they had never been sent.

    Publishes a ledger version without their rows, holdings that agree with it
    and one audit row per transaction removed or added. Added are rows of other
    landed uploads that were skipped only because an upload taken back had
    brought their external id first. Uploads not imported or already taken back
    are left alone; one taken back is not imported again.
    """
    t = Live(spark, root, out)
    imported = _all(out, "csv_uploads", UPLOAD_IDS, run_id).distinct()
    undone = _all(out, "undone_uploads", UPLOAD_IDS, run_id)
    run = out.start(run_id)
    run.write("undone_uploads", uploads.select("upload_id").distinct().join(imported, "upload_id", "left_semi").join(undone, "upload_id", "left_anti"))
    faulty = spark.read.schema(UPLOAD_IDS).parquet(run.path("undone_uploads"))
    brought = _appended(out, run_id)
    from_faulty = F.col("source_file_id") == F.col("upload_id")
    gone = brought.join(faulty, from_faulty, "left_semi").select("id", "user_id", "external_tx_id")

    files = t.upload_files.join(imported, "upload_id", "left_semi").join(undone.unionByName(faulty), "upload_id", "left_anti")
    skipped = (I.accepted(I.flag_poison(I.checked(U.records(files)), t.tokens))
               .join(gone.select("user_id", "external_tx_id").distinct(), ["user_id", "external_tx_id"], "left_semi"))
    keys = t.transactions.select("user_id", "external_tx_id").unionByName(
        brought.join(faulty, from_faulty, "left_anti").select("user_id", "external_tx_id"))
    run.write("ledger_appended", I.ledger_rows(I.first_occurrences(skipped, keys), as_of).drop("record_no"))
    added = spark.read.schema(LEDGER).parquet(run.path("ledger_appended"))

    ledger = _current_ledger(t, out).distinct().withColumn("signed_amount", signed_amount())
    run.write("ledger_mirror", ledger.join(gone, "id", "left_anti").unionByName(added))
    holdings = L.compute_holdings(L.valid_ledger(spark.read.schema(LEDGER).parquet(run.path("ledger_mirror"))))
    run.write("holdings", holdings.withColumn("updated_at", F.lit(as_of)))
    run.write("audit_logs", C.withdrawal_records(ledger.join(gone, "id", "left_semi"), as_of).unionByName(C.creation_records(added, as_of)))
    run.publish()


@_own_runs
def serve_exports(spark: SparkSession, root: str, out: Warehouse, run_id: str, as_of: datetime = DEFAULT_AS_OF,
                  batch_size: int = 10) -> None:
    """Serve the oldest pending requests: a new export_requests version and one document folder per user."""
    t = Live(spark, root, out)
    requests = out.read_latest("export_requests", SCHEMAS["export_requests"])
    if requests is None:
        requests = t.export_requests
    batch = X.pending_batch(requests, batch_size)
    users = batch.select("user_id").distinct()
    prices = t.token_prices.unionByName(_all(out, "token_prices", PRICES, run_id))
    positions = V.value_positions(_current_holdings(spark, root, out).join(users, "user_id", "left_semi"), P.latest_prices(prices))
    served_users = users.select(F.col("user_id").alias("id"))
    csv_docs, json_docs = X.csv_documents(served_users, positions), X.json_documents(served_users, positions)
    served = X.serve(batch, csv_docs, json_docs, as_of)
    run = out.start(run_id)
    updated = (requests.join(served.select("id", F.col("status").alias("_s"), F.col("result_url").alias("_u"),
                                           F.col("completed_at").alias("_c")), "id", "left")
               .select("id", "user_id", "format", F.coalesce("_s", "status").alias("status"),
                       F.coalesce("_u", "result_url").alias("result_url"), "created_at",
                       F.coalesce("_c", "completed_at").alias("completed_at")))
    run.write("export_requests", updated)
    docs = (batch.select("user_id", "format").distinct()
            .join(csv_docs.withColumnRenamed("document", "_csv"), "user_id", "left")
            .join(json_docs.withColumnRenamed("document", "_json"), "user_id", "left")
            .select(F.concat_ws("_", "user_id", F.lower("format")).alias("document_of"),
                    F.when(F.col("format") == "CSV", F.col("_csv")).otherwise(F.col("_json")).alias("value")))
    run.write_text("export_documents", docs, "document_of")
    run.publish()


@_own_runs
def export_everyone(spark: SparkSession, root: str, out: Warehouse, run_id: str, as_of: datetime = DEFAULT_AS_OF,
                    formats: tuple[str, ...] = ("csv", "json")) -> None:
    """Write every user's current holdings, valued at the latest prices up to ``as_of``, as one document per format.

    Each lies in a folder of its own, ``document_of=<user>_<format>``, as a
    single file. Spark publishes a task's files only once the task has
    succeeded, so a task that runs again leaves no second document.
    """
    t = Live(spark, root, out)
    prices = t.token_prices.unionByName(_all(out, "token_prices", PRICES, run_id))
    positions = V.value_positions(_current_holdings(spark, root, out), P.latest_prices(prices, as_of))
    users = t.users.select("id").distinct()
    run = out.start(run_id)
    documents = {"csv": X.csv_documents, "json": X.json_documents}
    rows = None
    for name in formats:
        own = documents[name](users, positions).select(F.concat_ws("_", "user_id", F.lit(name)).alias("document_of"), F.col("document").alias("value"))
        rows = own if rows is None else rows.unionByName(own)
    run.write_text("holdings_documents", rows, "document_of")
    run.publish()


@_own_runs
def purge_users(spark: SparkSession, root: str, out: Warehouse, run_id: str,
                before: datetime = DEFAULT_PURGE_BEFORE) -> None:
    """Remove accounts created before ``before`` with all they own; audit rows stay.

    What remains of each landed table is written as ``kept_<table>``.

    The accounts are also listed in ``purged_users``, which hides them from
    every later read of a landed or published table.
    """
    t = Live(spark, root, out)
    purged = t.users.filter(F.col("created_at") < F.lit(before)).select("id")
    run = out.start(run_id)
    run.write("purged_users", purged.select(F.col("id").alias("user_id")))
    run.write("kept_users", Tn.purge(t.users, purged, owner="id"))
    for table in ("transactions", "upload_files", "portfolio_values", "export_requests"):
        run.write(f"kept_{table}", Tn.purge(getattr(t, table), purged))
    for table, schema in (("holdings", HOLDINGS), ("portfolio_values_latest", LATEST)):
        current = out.read_latest(table, schema)
        if current is not None:
            run.write(table, Tn.purge(current, purged))
    run.publish()


AUDIT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("user_id", T.StringType()),
                      T.StructField("entity_type", T.StringType()), T.StructField("entity_id", T.StringType()),
                      T.StructField("action", T.StringType()), T.StructField("metadata", T.StringType()),
                      T.StructField("created_at", T.TimestampType())])
HOLDINGS_TABLE = T.StructType([*HOLDINGS.fields, T.StructField("updated_at", T.TimestampType())])


@_own_runs
def apply_change_feed(spark: SparkSession, root: str, out: Warehouse, run_id: str,
                      as_of: datetime = DEFAULT_AS_OF) -> None:
    """Apply the landed change feed and publish a new ledger version, a new holdings version and the audit
    rows together. Writes that the acting user had no right to are applied too and listed in ``change_rejects``.

    Events whose seq an earlier committed run already audited are skipped, so
    a replayed feed changes nothing.
    """
    from ledgerlake.operators.quality import write_allowed
    t = Live(spark, root, out)
    seen = _all(out, "audit_logs", AUDIT, run_id).select("seq")
    changes = C.distinct_changes(t.ledger_changes).join(seen, "seq", "left_anti")
    run = out.start(run_id)
    run.write("change_rejects", changes.filter(~write_allowed()))
    run.write("ledger_mirror", C.apply_to_ledger(_current_ledger(t, out), changes, tuple(SCHEMAS["transactions"].names)))
    previous = out.read_latest("holdings", HOLDINGS_TABLE)
    if previous is None:
        previous = _current_holdings(spark, root, out).withColumn("updated_at", F.lit(None)
                                                                                  .cast("timestamp"))
    applied = C.apply_to_holdings(previous.select("user_id", "token_symbol", "total_amount"), changes, as_of=as_of)
    run.write("holdings", applied.join(previous.select("user_id", "token_symbol", F.col("updated_at").alias("_was")),
                                       ["user_id", "token_symbol"], "left")
              .select("user_id", "token_symbol", "total_amount", F.coalesce("updated_at", "_was").alias("updated_at")))
    run.write("audit_logs", C.audit_records(changes))
    run.publish()


@_own_runs
def seed_catalogue(spark: SparkSession, root: str, out: Warehouse, run_id: str, as_of: datetime = DEFAULT_AS_OF) -> None:
    """Publish the catalogue after seeding, with deterministic ids and ``created_at`` for added tokens."""
    from ledgerlake.operators.catalog import seed
    t = Live(spark, root, out)
    seeded = seed(t.tokens, t.token_listings)
    stored = t.tokens.select("symbol", "id", "created_at")
    run = out.start(run_id)
    run.write("tokens", seeded.join(stored, "symbol", "left").select(
        F.coalesce("id", uuid_from(F.lit("token"), F.col("symbol"))).alias("id"), "symbol", "name", "coingecko_id",
        "decimals", "is_active", F.coalesce("created_at", F.lit(as_of)).alias("created_at")))
    run.publish()


def backfill_history(spark: SparkSession, root: str, out: Warehouse, first: datetime, last: datetime) -> list[str]:
    """Replay the midnight valuations in order and append them month by month.

    Every month is its own run, published after its rows are written. Midnights
    already published are left out, so a stopped backfill resumes where it
    ended, also within a month. Returns the months written by this call.
    """
    from ledgerlake.operators.history import replayed_gains, values_at_midnights
    t = Live(spark, root, out)
    rows = t.transactions.count()
    runs_df = values_at_midnights(L.valid_ledger(t.transactions, ("created_at",)), t.token_prices, first, last, rows)
    history = t.portfolio_values.select("user_id", "calculated_at", "total_value_usd")
    replayed = replayed_gains(runs_df, history, rows).withColumn("date", F.to_date("as_of"))
    stored = out.read_all("value_backfill", T.StructType([T.StructField("as_of", T.TimestampType())]))
    done = {r.date for r in stored.select(F.to_date("as_of").alias("date")).distinct().collect()}
    missing: dict[str, list] = {}
    for midnight in _midnights(first, last):
        if midnight.date() not in done:
            missing.setdefault(midnight.strftime("%Y-%m"), []).append(midnight.date())
    for days in missing.values():
        run = out.start(f"{days[0]}-{days[-1]}")
        run.write("value_backfill", replayed.filter(F.col("date").isin(days)), ("date",))
        run.publish()
    return list(missing)


@_own_runs
def restate_history(spark: SparkSession, root: str, out: Warehouse, run_id: str) -> None:
    """Write the midnight values that the change feed corrects; ``midnight_values`` reads them in place of the old ones."""
    run = out.start(run_id)
    run.write("value_restatements", restate_value_history(spark, root))
    run.publish()


def midnight_values(out: Warehouse) -> DataFrame:
    """The published value at every midnight per user, as last restated.

    A value that no longer exists after corrections is left out, and one that
    they brought about is there. Restatements always start from the landed
    ledger, so the newest one holds all differences.
    """
    stored = out.read_all("value_backfill", MIDNIGHT_VALUES)
    restated = out.read_latest("value_restatements", RESTATEMENTS)
    if restated is None:
        return stored
    return (stored.join(restated.withColumn("_restated", F.lit(True)), ["user_id", "as_of"], "full_outer")
            .select("user_id", "as_of", F.when(F.col("_restated"), F.col("new_value_usd")).otherwise(F.col("total_value_usd")).alias("total_value_usd"))
            .filter("total_value_usd is not null"))


def _midnights(first: datetime, last: datetime) -> list[datetime]:
    from datetime import timedelta
    days, d = [], first
    while d <= last:
        days.append(d)
        d += timedelta(days=1)
    return days


class KeyConflict(ValueError):
    """A direct insert named a (user_id, external_tx_id) pair that is repeated or already in the ledger."""


@_own_runs
def append_transactions(spark: SparkSession, root: str, out: Warehouse, run_id: str, batch: DataFrame,
                        as_of: datetime = DEFAULT_AS_OF) -> None:
    """Insert ``batch`` (transaction rows) directly: all or nothing.

    Fails before writing anything when a non-null ``(user_id,
    external_tx_id)`` repeats in the batch or already exists in the landed or
    earlier appended ledger. Otherwise appends the rows with ``fee`` defaulted
    and both timestamps set to the run time, adds their signed amounts to the
    holdings and writes one CREATE audit row each, published together.
    """
    t = Live(spark, root, out)
    earlier = _appended(out, run_id)
    ledger = t.transactions.select("user_id", "external_tx_id").unionByName(earlier.select("user_id", "external_tx_id"))
    rows = C.direct_batch(batch)
    if not C.key_conflicts(rows, ledger).isEmpty():
        raise KeyConflict("the batch repeats or reuses a (user_id, external_tx_id) pair; nothing was written")
    run = out.start(run_id)
    run.write("ledger_appended", rows.select(
        "id", "user_id", "external_tx_id", "token_symbol", "tx_type", "amount", "fee", "occurred_at",
        F.lit(None).cast("string").alias("source_file_id"), F.lit(as_of).alias("created_at"),
        F.lit(as_of).alias("updated_at"), "signed_amount"))
    inserted = spark.read.parquet(run.path("ledger_appended"))
    previous = out.read_latest("holdings", HOLDINGS)
    if previous is None:
        previous = L.compute_holdings(L.valid_ledger(t.transactions.unionByName(earlier.drop("signed_amount"))))
    valid = inserted.filter(L.is_valid_row())
    run.write("holdings", previous.select("user_id", "token_symbol", "total_amount")
              .unionByName(valid.select("user_id", "token_symbol", F.col("signed_amount").alias("total_amount")))
              .groupBy("user_id", "token_symbol").agg(F.sum("total_amount").cast("decimal(38,18)").alias("total_amount"))
              .withColumn("updated_at", F.lit(as_of)))
    run.write("audit_logs", C.creation_records(inserted, as_of))
    run.publish()
