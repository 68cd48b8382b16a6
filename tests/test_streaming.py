"""Streaming jobs equal their batch counterparts for any split of the input, across a restart."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir
from ledgerlake.operators.ledger import compute_holdings, valid_ledger
from ledgerlake.operators.prices import latest_prices
from ledgerlake.operators.ranking import dense_rank_desc
from ledgerlake.operators.valuation import value_portfolios, with_gain
from ledgerlake.plans import changes, imports, prices
from ledgerlake.schemas import SCHEMAS
from ledgerlake.sources.tables import Tables
from ledgerlake.streaming import jobs
from ledgerlake.streaming.holdings import HoldingsStream, with_numbers
from ledgerlake.streaming.uploads import UploadImportStream
from ledgerlake.streaming.valuations import SNAPSHOT, ValuationStream, fixed_balances


def land(spark, df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in shuffled order, as files would arrive."""
    df.orderBy(F.rand(seed)).repartition(parts).write.mode("append").parquet(folder)


def stream_of(spark, table, folder):
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(folder)


def run_twice(spark, table, source, make_job, handler_of=None):
    """Land half the input and run; land the rest (repeating some rows) and resume from the checkpoint."""
    work = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint, state = (os.path.join(work, p) for p in ("landing", "checkpoint", "state"))
    first, second = source.randomSplit([0.5, 0.5], seed=3)
    for rows, seed in ((first, 1), (second.unionByName(first.limit(20)), 2)):
        land(spark, rows, landing, 3, seed)
        job = make_job(state)
        if handler_of is None:
            job.run(stream_of(spark, table, landing), checkpoint)
        else:
            jobs.run_stream(stream_of(spark, table, landing), handler_of(job), checkpoint)
    return job


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stream_holdings_equals_batch(spark, dataset):
    root = data_dir(dataset)
    t = Tables(spark, root)
    base = compute_holdings(valid_ledger(t.transactions))
    job = run_twice(spark, "ledger_changes", t.ledger_changes, lambda state: HoldingsStream(spark, state, base, fold_every=4))
    expected = changes.apply_holding_changes(spark, root)
    assert_same_rows(job.current().collect(), expected.collect())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stream_ledger_mirror_equals_batch(spark, dataset):
    root = data_dir(dataset)
    t = Tables(spark, root)
    job = run_twice(spark, "ledger_changes", t.ledger_changes,
                    lambda state: jobs.LedgerMirrorStream(spark, state, t.transactions))
    assert_same_rows(job.current().collect(), changes.apply_ledger_changes(spark, root).collect())


def test_stream_audit_log_equals_batch(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    job = run_twice(spark, "ledger_changes", t.ledger_changes, lambda state: jobs.AuditStream(spark, state))
    assert_same_rows(job.current().collect(), changes.audit_changes(spark, root).collect())


def test_stream_price_history_equals_batch(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    job = run_twice(spark, "price_payloads", t.price_payloads,
                    lambda state: jobs.PriceHistoryStream(spark, state, t.tokens))
    assert_same_rows(job.current().collect(), prices.refresh_prices(spark, root).collect())


def test_seen_numbers_fold_into_ranges():
    ranges = with_numbers([], [5, 3, 4, 9])
    assert ranges == [(3, 5), (9, 9)]
    assert with_numbers(ranges, [6, 8, 7, 4]) == [(3, 9)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stream_import_uploads_equals_batch(spark, dataset):
    """Newest files first, some of them twice, across a restart: all written outputs are those of the batch import."""
    root = data_dir(dataset)
    t = Tables(spark, root)
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    files = t.upload_files.withColumn("late", F.percent_rank().over(Window.orderBy(F.desc("created_at"), "upload_id")))
    for low, high in ((0, 0.3), (0.2, 0.6), (0.6, 1.1)):
        land(spark, files.filter((F.col("late") >= low) & (F.col("late") < high)).drop("late"), landing, 2, 1)
        job = UploadImportStream(spark, f"{work}/state", t.tokens, t.transactions, fold_every=2)
        job.run(stream_of(spark, "upload_files", landing), f"{work}/checkpoint")
    outcomes = imports.upload_outcomes(spark, root).drop("completed_at")
    assert_same_rows(job.outcomes().select(*outcomes.columns).collect(), outcomes.collect())
    rows = imports.new_ledger_rows(spark, root).persist()
    assert_same_rows(job.ledger_rows().select(*rows.columns).collect(), rows.collect())
    both = valid_ledger(t.transactions).select("user_id", "token_symbol", "signed_amount").unionByName(
        rows.select("user_id", "token_symbol", "signed_amount"))
    assert_same_rows(job.holdings().collect(), compute_holdings(both).collect())
    audit = job.audit_rows()
    withdrawn = audit.filter("action = 'DELETE'").select("entity_id")
    standing = audit.join(withdrawn, "entity_id", "left_anti")
    expected = imports.upload_audit_rows(spark, root)
    assert_same_rows(standing.select(*expected.columns).collect(), expected.collect())


def test_an_older_file_takes_its_transactions_back(spark):
    """All rows are made up for this test."""
    tokens = spark.createDataFrame([(s, s, s, s, 18, True, datetime(2025, 1, 1)) for s in ("AAA", "BBB")], SCHEMAS["tokens"])
    old = ("t0", "u1", "known", "AAA", "BUY", Decimal(5), None, datetime(2025, 1, 1), None, datetime(2025, 1, 1), datetime(2025, 1, 1))
    ledger = spark.createDataFrame([old], SCHEMAS["transactions"])
    head = "external_tx_id,token_symbol,tx_type,amount,occurred_at\n"
    line = lambda key, token, amount: f"{key},{token},BUY,{amount},2025-02-01T00:00:00Z\n"
    newer = ("f2", "u1", "b.csv", datetime(2025, 3, 2), head + line("x", "BBB", 7) + line("known", "AAA", 9) + line("", "AAA", 1))
    older = ("f1", "u1", "a.csv", datetime(2025, 3, 1), head + line("x", "AAA", 2) + line("x", "AAA", 3))
    work = tempfile.mkdtemp(prefix="stream-")
    expected = [{("AAA", 6), ("BBB", 7)}, {("AAA", 8)}, {("AAA", 8)}]
    for files, balances in zip(([newer], [older], [newer, older]), expected):
        land(spark, spark.createDataFrame(files, SCHEMAS["upload_files"]), f"{work}/landing", 1, 1)
        job = UploadImportStream(spark, f"{work}/state", tokens, ledger)
        job.run(stream_of(spark, "upload_files", f"{work}/landing"), f"{work}/checkpoint")
        assert {(r.token_symbol, int(r.total_amount)) for r in job.holdings().collect()} == balances
    assert {r.upload_id: r.inserted_rows for r in job.outcomes().collect()} == {"f1": 1, "f2": 1}
    assert sorted((r.action, r.source_file_id, r.record_no) for r in job.audit_rows().collect()) == [
        ("CREATE", "f1", 1), ("CREATE", "f2", 1), ("CREATE", "f2", 3), ("DELETE", "f2", 1)]


def test_stream_valuations_equal_full_ones(spark):
    """The last of many small steps gives the values, ranks, gains and latest values of one valuation of everything."""
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    holdings = compute_holdings(valid_ledger(t.transactions)).persist()
    balances = fixed_balances(spark, tempfile.mkdtemp(prefix="balances-"), holdings)
    job = run_twice(spark, "price_payloads", t.price_payloads,
                    lambda state: ValuationStream(spark, state, balances, t.tokens, t.token_prices, t.portfolio_values), lambda j: j.handle)
    board = job.current_board()
    newest = board.agg(F.max("snapshot_at")).first()[0]
    seen = t.token_prices.unionByName(job.store.appended_all("prices", SCHEMAS["token_prices"]))
    values = value_portfolios(holdings, latest_prices(seen, newest))
    history = t.portfolio_values.unionByName(job.store.appended_all("history", SCHEMAS["portfolio_values"]))
    expected = dense_rank_desc(with_gain(values, history, newest), "total_value_usd", checkpoint=False)
    columns = ["user_id", "rank", "total_value_usd", "pct_gain_24h"]
    assert_same_rows(board.select(columns).collect(), expected.select(columns).collect())
    latest = {r.user_id: r for r in job.latest_values().collect()}
    assert all(latest[r.user_id].total_value_usd == r.total_value_usd for r in board.collect())
    assert all(latest[r.user_id].pct_gain_24h == r.pct_gain_24h for r in board.filter("pct_gain_24h is not null").collect())


def test_valuations_follow_prices_and_balances(spark):
    """A late batch, a batch that repeats prices, and a purchase in between. All rows are made up for this test."""
    tokens = spark.createDataFrame([(s, s, "Token", f"token-{s.lower()}", 18, True, datetime(2025, 1, 1)) for s in ("AAA", "BBB")], SCHEMAS["tokens"])
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("token_prices", "portfolio_values")}
    held = spark.sql("SELECT 'u1' AS user_id, 'AAA' AS token_symbol, CAST(2 AS DECIMAL(38,18)) AS total_amount")
    stream = HoldingsStream(spark, tempfile.mkdtemp(prefix="balances-"), held)
    buy = lambda k: spark.sql(f"SELECT {k}L AS seq, 'u1' AS user_id, 'BBB' AS token_symbol, CAST({k} AS DECIMAL(38,18)) AS delta, 'add' AS kind, 0 AS step")
    stream.handle(buy(1), 0)
    job = ValuationStream(spark, tempfile.mkdtemp(prefix="stream-"), stream.holdings, tokens, empty["token_prices"], empty["portfolio_values"])
    body = lambda a, b: f'{{"token-aaa": {{"usd": {a}}}, "token-bbb": {{"usd": {b}}}}}'
    for batch, (day, hour, text) in enumerate([(1, 12, body(5, 1)), (1, 11, body(7, 7)), (1, 12, body(5, 1)), (2, 13, body(6, 1))]):
        if batch == 3:
            stream.handle(buy(4), 1)
        job.handle(spark.createDataFrame([(datetime(2025, 6, day, hour), text)], SCHEMAS["price_payloads"]), batch)
    snapshots = job.store.appended_all("snapshots", SNAPSHOT).orderBy("snapshot_at").collect()
    assert [int(r.total_value_usd) for r in snapshots] == [11, 11, 17]  # 2 x 5 + 1, unmoved by late prices, then 2 x 6 + 5
    assert [r.pct_gain_24h and round(float(r.pct_gain_24h), 2) for r in snapshots] == [None, None, 54.55]
    assert [(int(r.total_value_usd), r.pct_gain_24h) for r in job.latest_values().collect()] == [(17, snapshots[2].pct_gain_24h)]
