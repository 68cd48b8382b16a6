"""Corrections after the fact: uploads taken back, values restated and transactions counted twice."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import TABLES, assert_same_rows, data_dir, duck
from ledgerlake.functions.money import times
from ledgerlake.operators.imports import undone_rows
from ledgerlake.operators.quality import likely_repeats
from ledgerlake.plans import history, imports, ledger, reference_sql, runs
from ledgerlake.schemas import HOLDINGS
from ledgerlake.sources.sink import Warehouse

DATASETS = ("sf0.001", "odd")
FAULTY = "created_at >= timestamp'2025-06-01 00:00:00' and created_at < timestamp'2025-07-01 00:00:00'"


def without_faulty(spark, root, folder):
    """The landed tables as they would be had the faulty uploads never been sent."""
    for table in TABLES:
        if table != "upload_files":
            os.symlink(f"{root}/{table}.parquet", f"{folder}/{table}.parquet")
    spark.read.parquet(f"{root}/upload_files.parquet").filter(f"not ({FAULTY})").write.parquet(f"{folder}/upload_files.parquet")
    return str(folder)


@pytest.mark.parametrize("dataset", DATASETS)
def test_undone_rows_are_the_difference_of_two_imports(spark, dataset, tmp_path):
    root = data_dir(dataset)
    columns = ("source_file_id", "record_no", "user_id", "token_symbol", "signed_amount")
    before, after = ({tuple(r) for r in imports.new_ledger_rows(spark, folder).select(*columns).collect()}
                     for folder in (root, without_faulty(spark, root, tmp_path)))
    got = imports.undo_uploads(spark, root).select("action", *columns).collect()
    assert before - after
    assert_same_rows(got, [("REMOVED", *r) for r in before - after] + [("ADDED", *r) for r in after - before])


def test_next_upload_with_the_same_external_id_steps_in(spark):
    # Upload rows made up for this test.
    at = (lambda day: datetime(2025, 1, day, tzinfo=timezone.utc))
    rows = [("bad", 1, "u", "x", at(1)), ("good", 1, "u", "x", at(2)), ("good", 2, "u", "x", at(2)), ("later", 1, "u", "x", at(3)),
            ("bad", 2, "u", None, at(1)), ("good", 3, "u", None, at(2)), ("bad", 3, "u", "known", at(1)), ("good", 4, "u", "y", at(2)), ("worse", 1, "u", "y", at(3))]
    df = spark.createDataFrame(rows, "source_file_id string, record_no int, user_id string, external_tx_id string, created_at timestamp")
    stored = spark.createDataFrame([("u", "known")], "user_id string, external_tx_id string")
    got = undone_rows(df, stored, F.col("source_file_id").isin("bad", "worse")).select("source_file_id", "record_no", "action").collect()
    assert_same_rows(got, [("bad", 1, "REMOVED"), ("good", 1, "ADDED"), ("bad", 2, "REMOVED")])


@pytest.mark.parametrize("dataset", DATASETS)
def test_uploads_taken_back_leave_no_trace_in_ledger_and_holdings(spark, dataset, tmp_path_factory):
    root, new = data_dir(dataset), (lambda: Warehouse(spark, str(tmp_path_factory.mktemp("wh"))))
    out, clean = new(), new()
    runs.import_uploads(spark, root, out, "1")
    runs.import_uploads(spark, without_faulty(spark, root, tmp_path_factory.mktemp("landed")), clean, "1")
    faulty = spark.read.parquet(f"{root}/upload_files.parquet").filter(FAULTY).select("upload_id")
    columns = [f.name for f in runs.LEDGER.fields if f.name not in ("signed_amount", "fee")]

    def state():
        return (out.read_latest("ledger_mirror", runs.LEDGER).select(*columns).collect(),
                [r for r in out.read_latest("holdings", HOLDINGS).collect()], out.read_all("audit_logs", runs.AUDIT).collect())
    runs.undo_uploads(spark, root, out, "1", faulty)
    rows, holdings, audit = state()
    landed = spark.read.parquet(f"{root}/transactions.parquet").select(*columns).distinct()
    assert_same_rows(rows, landed.unionByName(clean.read_all("ledger_appended", runs.LEDGER).select(*columns)).collect())
    assert_same_rows(holdings, clean.read_latest("holdings", HOLDINGS).collect())
    moved = imports.undo_uploads(spark, root).groupBy("action").count().collect()
    deleted = sum(r.action == "DELETE" for r in audit)
    assert deleted == sum(r["count"] for r in moved if r.action == "REMOVED")

    runs.undo_uploads(spark, root, out, "2", faulty)
    runs.import_uploads(spark, root, out, "2")
    runs.apply_change_feed(spark, data_dir_without_changes(spark, root, tmp_path_factory.mktemp("quiet")), out, "3")
    for got, expected in zip(state(), (rows, holdings, audit)):
        assert_same_rows(got, expected)


def data_dir_without_changes(spark, root, folder):
    for table in TABLES:
        if table != "ledger_changes":
            os.symlink(f"{root}/{table}.parquet", f"{folder}/{table}.parquet")
    spark.read.parquet(f"{root}/ledger_changes.parquet").limit(0).write.parquet(f"{folder}/ledger_changes.parquet")
    return str(folder)


def restated(root):
    """Values of the landed and of the corrected ledger, compared."""
    con = duck(root)
    sql = reference_sql("value_history_at_midnights")
    con.execute(f"CREATE TABLE old AS {sql}")
    con.execute("""CREATE TABLE corrected AS WITH decided AS (
                     SELECT coalesce(new.id, old.id) AS id, arg_max(op, seq) AS op, arg_max(new, seq) AS img FROM ledger_changes
                     WHERE coalesce(new.id, old.id) IS NOT NULL AND (op = 'DELETE' OR new.id IS NOT NULL) GROUP BY 1)
                   SELECT id, user_id, token_symbol, tx_type, amount, created_at FROM transactions WHERE id NOT IN (SELECT id FROM decided)
                   UNION ALL SELECT id, img.user_id, img.token_symbol, img.tx_type, img.amount, img.created_at FROM decided WHERE op <> 'DELETE'""")
    con.execute("CREATE OR REPLACE VIEW transactions AS SELECT * FROM corrected")
    con.execute(f"CREATE TABLE new AS {sql}")
    return con.sql("""SELECT user_id, as_of, old.total_value_usd, new.total_value_usd, coalesce(new.total_value_usd, 0) - coalesce(old.total_value_usd, 0)
                      FROM old FULL JOIN new USING (user_id, as_of)
                      WHERE as_of <= TIMESTAMP '2025-08-11' AND old.total_value_usd IS DISTINCT FROM new.total_value_usd""").fetchall()


def test_stored_history_takes_restated_values(spark, tmp_path):
    root, out = data_dir("sf0.001"), Warehouse(spark, str(tmp_path))
    runs.backfill_history(spark, root, out, history.SPAN_FIRST, history.RESTATED_LAST)
    before = {(r.user_id, r.as_of): r.total_value_usd for r in runs.midnight_values(out).collect()}
    changes = history.restate_value_history(spark, root).collect()
    runs.restate_history(spark, root, out, "1")
    after = {(r.user_id, r.as_of): r.total_value_usd for r in runs.midnight_values(out).collect()}
    assert changes and before != after
    expected = before | {(r.user_id, r.as_of): r.new_value_usd for r in changes}
    assert after == {k: v for k, v in expected.items() if v is not None}


@pytest.mark.parametrize("dataset", DATASETS)
def test_repeats_are_rows_that_no_external_id_tells_apart(spark, dataset):
    root = data_dir(dataset)
    columns = ("user_id", "token_symbol", "tx_type", "amount", "occurred_at", "external_tx_id", "signed_amount")
    stored = ledger.clean_ledger_extract(spark, root).select(*columns).collect()
    found = defaultdict(list)
    for *alike, external, signed in stored + imports.new_ledger_rows(spark, root).select(*columns).collect():
        found[tuple(alike)].append((external, signed))
    expected = []
    for alike, rows in found.items():
        ids = {e for e, _ in rows if e is not None}
        repeats = len(rows) - (len(ids) or 1)
        if repeats:
            expected.append((*alike, len(rows), len(ids), repeats, repeats * rows[0][1]))
    assert_same_rows(imports.double_counted_transactions(spark, root).collect(), expected)


def test_repeats_of_made_up_rows(spark):
    at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    ids = {"A": ["x", "y"], "B": ["x", None, None], "C": [None, None, None], "D": [None]}
    rows = [("u", token, "SELL", Decimal("2.5"), at, e, Decimal("-2.5")) for token, found in ids.items() for e in found]
    df = spark.createDataFrame(rows, "user_id string, token_symbol string, tx_type string, amount decimal(38,18), occurred_at timestamp,"
                                     "external_tx_id string, signed_amount decimal(38,18)")
    got = {r.token_symbol: (r.entries, r.external_ids, r.repeats, r.excess_amount) for r in likely_repeats(df).collect()}
    assert got == {"B": (3, 1, 2, -5), "C": (3, 0, 2, -5)}


def test_whole_multiples_keep_every_place(spark):
    quantity = "-1234567890123456.123456789012345678"
    df = spark.sql(f"select cast('{quantity}' as decimal(38,18)) q, 7L n")
    assert str(df.select(times("q", "n")).first()[0]) == "-8641975230864192.864197523086419746"
