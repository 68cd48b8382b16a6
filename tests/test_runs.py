"""Jobs that write outputs: published results equal the queries, and reruns add nothing twice."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from support import assert_same_rows, data_dir
from ledgerlake.plans import exports, governance, imports, ledger, prices, runs
from ledgerlake.schemas import HOLDINGS, SCHEMAS
from ledgerlake.sources.sink import PURGED, Warehouse


def test_clean_ledger_and_quarantine_split_every_id(spark):
    root = data_dir("odd")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    runs.land_clean_ledger(spark, root, out, "1")
    clean = out.read_latest("ledger", SCHEMAS["transactions"])
    assert_same_rows(clean.collect(), ledger.clean_ledger_extract(spark, root).drop("signed_amount").collect())
    bad = out.read_latest("ledger_quarantine", SCHEMAS["transactions"])
    ids = {r.id for r in spark.read.parquet(f"{root}/transactions.parquet").select("id").distinct().collect()}
    clean_ids = [r.id for r in clean.select("id").collect()]
    bad_ids = [r.id for r in bad.select("id").collect()]
    assert len(clean_ids) == len(set(clean_ids)) and len(bad_ids) == len(set(bad_ids))
    assert set(clean_ids) | set(bad_ids) == ids and not set(clean_ids) & set(bad_ids)


def test_price_refresh_appends_once(spark):
    root = data_dir("sf0.01")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    runs.refresh_price_history(spark, root, out, "1")
    first = out.read_all("token_prices", SCHEMAS["token_prices"]).collect()
    runs.refresh_price_history(spark, root, out, "2")
    again = out.read_all("token_prices", SCHEMAS["token_prices"]).collect()
    assert len(first) > 0 and sorted(map(repr, first)) == sorted(map(repr, again))
    runs.refresh_price_history(spark, root, out, "1")
    retried = out.read_all("token_prices", SCHEMAS["token_prices"]).collect()
    assert sorted(map(repr, retried)) == sorted(map(repr, first))


def test_valuation_cycle_publishes_the_board(spark):
    root = data_dir("sf0.01")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    runs.valuation_cycle(spark, root, out, "1")
    expected = prices.run_valuation_cycle(spark, root)
    board = out.read_all("leaderboard_snapshots", expected.schema)
    assert_same_rows(board.select(*expected.columns).collect(), expected.collect())


def test_import_publishes_outcomes_and_rerun_inserts_nothing(spark):
    root = data_dir("sf0.01")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    runs.import_uploads(spark, root, out, "1")
    schema = imports.import_uploads(spark, root).schema
    outcomes = out.read_all("csv_uploads", schema)
    assert_same_rows(outcomes.collect(), imports.import_uploads(spark, root).collect())
    appended = out.read_all("ledger_appended", SCHEMAS["transactions"])
    assert appended.count() == outcomes.agg(F.sum("inserted_rows")).first()[0]
    holdings = out.read_latest("holdings", HOLDINGS)
    runs.import_uploads(spark, root, out, "2")
    assert out.read_all("ledger_appended", SCHEMAS["transactions"]).count() == appended.count()
    assert_same_rows(out.read_latest("holdings", HOLDINGS).collect(), holdings.collect())


def test_exports_serve_the_pending_batch(spark):
    root = data_dir("sf0.01")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    runs.serve_exports(spark, root, out, "1")
    served = {r.id: r for r in exports.fulfil_exports(spark, root).collect()}
    after = {r.id: r for r in out.read_latest("export_requests", SCHEMAS["export_requests"]).collect()}
    landed = {r.id: r for r in spark.read.parquet(f"{root}/export_requests.parquet").collect()}
    assert set(after) == set(landed)
    for k, row in after.items():
        if k in served:
            assert (row.status, row.result_url) == ("READY", served[k].result_url)
        else:
            assert row == landed[k]


def test_every_user_gets_one_document_of_each_format(spark):
    import glob
    root = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="wh-")
    runs.export_everyone(spark, root, Warehouse(spark, folder), "1")
    expected = {f"{r.user_id}_{name}": r.document for name, query in (("csv", exports.export_csv), ("json", exports.export_json))
                for r in query(spark, root).collect()}
    found = {}
    for path in glob.glob(f"{folder}/holdings_documents/run=*/attempt=*/document_of=*/part-*"):
        with open(path, encoding="utf-8", newline="") as file:
            name = path.split("document_of=")[1].split("/")[0]
            assert name not in found
            found[name] = file.read()
    assert len(found) == len(expected) > 0
    assert {k: v.removesuffix("\n") for k, v in found.items()} == {k: v.removesuffix("\n") for k, v in expected.items()}


def test_purge_keeps_null_owners_and_drops_purged(spark):
    root = data_dir("odd")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    runs.purge_users(spark, root, out, "1")
    counts = {r.table_name: r for r in governance.purge_users(spark, root).collect()}
    for table in ("users", "transactions", "upload_files", "portfolio_values", "export_requests"):
        kept = out.read_latest(f"kept_{table}", SCHEMAS[table]).count()
        assert kept == counts[table].rows_kept, table


def test_change_feed_run_matches_the_batch_jobs_and_replays_as_no_op(spark):
    from ledgerlake.operators.changes import LEDGER_COLUMNS
    from ledgerlake.plans import changes
    root = data_dir("odd")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    runs.apply_change_feed(spark, root, out, "1")
    mirror = out.read_latest("ledger_mirror", runs.LEDGER).select(*LEDGER_COLUMNS, "signed_amount")
    assert_same_rows(mirror.collect(), changes.apply_ledger_changes(spark, root).collect())
    holdings = out.read_latest("holdings", HOLDINGS)
    assert_same_rows(holdings.collect(), changes.apply_holding_changes(spark, root).collect())
    audit = out.read_all("audit_logs", runs.AUDIT)
    assert_same_rows(audit.collect(), changes.audit_changes(spark, root).collect())
    runs.apply_change_feed(spark, root, out, "2")
    assert out.read_all("audit_logs", runs.AUDIT).count() == audit.count()
    assert_same_rows(out.read_latest("holdings", HOLDINGS).collect(), holdings.collect())


def test_backfill_resumes_after_completed_months(spark):
    from datetime import datetime, timezone
    from ledgerlake.plans import history
    root = data_dir("sf0.01")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first, last = datetime(2025, 7, 25, tzinfo=timezone.utc), datetime(2025, 8, 5, tzinfo=timezone.utc)
    schema = history.backfill_value_history(spark, root, first, last).schema
    assert runs.backfill_history(spark, root, out, first, datetime(2025, 7, 31, tzinfo=timezone.utc)) == ["2025-07"]
    assert runs.backfill_history(spark, root, out, first, datetime(2025, 8, 2, tzinfo=timezone.utc)) == ["2025-08"]
    assert runs.backfill_history(spark, root, out, first, last) == ["2025-08"]
    assert runs.backfill_history(spark, root, out, first, last) == []
    got = out.read_all("value_backfill", schema)
    assert_same_rows(got.collect(), history.backfill_value_history(spark, root, first, last).collect())


def test_seeded_catalogue_keeps_stored_ids(spark):
    root = data_dir("sf0.01")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    runs.seed_catalogue(spark, root, out, "1")
    tokens = out.read_latest("tokens", SCHEMAS["tokens"])
    assert_same_rows(tokens.select("symbol", "name", "coingecko_id", "decimals", "is_active").collect(),
                     prices.seed_tokens(spark, root).collect())
    stored = {r.symbol: r.id for r in spark.read.parquet(f"{root}/tokens.parquet").collect()}
    assert all(r.id == stored[r.symbol] for r in tokens.collect() if r.symbol in stored)


def test_manifest_files_import_like_landed_bodies(spark):
    import os
    from ledgerlake.sources.uploads import from_files, records
    root = data_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="files-")
    landed = spark.read.parquet(f"{root}/upload_files.parquet").orderBy("upload_id").limit(12).collect()
    manifest = []
    for f in landed:
        path = os.path.join(folder, f"{f.upload_id}.csv")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(f.body)
        manifest.append((f.upload_id, f.user_id, path, f.created_at))
    df = spark.createDataFrame(manifest, "upload_id string, user_id string, path string, created_at timestamp")
    got = records(from_files(spark, df)).drop("created_at")
    expected = records(spark.createDataFrame([tuple(f) for f in landed], SCHEMAS["upload_files"])).drop("created_at")
    assert_same_rows(got.collect(), expected.collect())


def test_direct_insert_is_all_or_nothing(spark):
    import pytest
    from ledgerlake.plans import changes
    root = data_dir("sf0.01")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    batch = changes.inserted_images(spark, root)
    expected = changes.append_transactions(spark, root)
    if expected.count() == 0:
        with pytest.raises(runs.KeyConflict):
            runs.append_transactions(spark, root, out, "1", batch)
        assert out.read_latest("holdings", HOLDINGS) is None
    else:
        runs.append_transactions(spark, root, out, "1", batch)
        assert out.read_all("ledger_appended", SCHEMAS["transactions"]).count() == expected.count()
    clash = batch.limit(1).unionByName(batch.limit(1)).withColumn("external_tx_id", F.lit("same"))
    with pytest.raises(runs.KeyConflict):
        runs.append_transactions(spark, root, out, "2", clash)


def test_jobs_share_one_warehouse_and_run_id(spark):
    """The same sequence of jobs twice: nothing replaces another job's rows, and imports reach the values."""
    root = data_dir("sf0.001")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for run_id in ("1", "2"):
        runs.import_uploads(spark, root, out, run_id)
        runs.valuation_cycle(spark, root, out, run_id)
        runs.serve_exports(spark, root, out, run_id)
        runs.apply_change_feed(spark, root, out, run_id)
    appended = out.read_all("ledger_appended", runs.LEDGER)
    created = out.read_all("audit_logs", runs.AUDIT).filter("seq is null")
    assert appended.count() == created.count() > 0
    valued = {r.user_id for r in out.read_latest("portfolio_values_latest", runs.LATEST).collect()}
    assert {r.user_id for r in out.read_latest("holdings", HOLDINGS).collect()} <= valued | {None}


def test_full_cycle_matches_the_report_and_repeats_nothing(spark):
    from ledgerlake.plans import cycle
    root = data_dir("sf0.001")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    expected = cycle.run_full_cycle(spark, root)
    rows = expected.collect()
    for run_id in ("1", "2"):
        runs.full_cycle(spark, root, out, run_id)
        assert_same_rows(out.read_all("leaderboard_snapshots", expected.schema).collect(), rows)
        history = out.read_all("portfolio_values", runs.VALUES)
        assert history.count() == history.select("user_id", "calculated_at").distinct().count() > 0


def published(out):
    """Every row that readers see of the tables that imports, inserts, the feed and exports write."""
    grown = {t: out.read_all(t, s) for t, s in (("ledger_appended", runs.LEDGER), ("audit_logs", runs.AUDIT), ("csv_uploads", runs.UPLOAD_IDS))}
    replaced = {t: out.read_latest(t, s) for t, s in (("holdings", HOLDINGS), ("ledger_mirror", runs.LEDGER), ("portfolio_values_latest", runs.LATEST),
                                                      ("export_requests", SCHEMAS["export_requests"]))}
    return {t: sorted(map(repr, rows.collect())) for t, rows in (grown | replaced).items() if rows is not None}


def test_jobs_repeated_under_their_id_change_nothing(spark):
    """A cycle stopped after the import goes on under its id; then every job runs a second time."""
    root = data_dir("sf0.001")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    runs.import_uploads(spark, root, out, "1")
    imported = published(out)
    runs.import_uploads(spark, root, out, "1")
    assert published(out) == imported and imported["holdings"]
    runs.full_cycle(spark, root, out, "1")
    row = out.read_all("ledger_appended", SCHEMAS["transactions"]).orderBy("id").first()
    batch = spark.createDataFrame([("direct", row.user_id, "direct-2", *row[3:])], SCHEMAS["transactions"])
    runs.append_transactions(spark, root, out, "1", batch)
    done = published(out)
    assert len(done) == 7 and done["holdings"] != imported["holdings"]
    runs.full_cycle(spark, root, out, "1")
    runs.append_transactions(spark, root, out, "1", batch)
    assert published(out) == done


def test_purged_users_stay_away(spark):
    root = data_dir("sf0.001")
    out = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    runs.full_cycle(spark, root, out, "1")
    runs.purge_users(spark, root, out, "1")
    runs.full_cycle(spark, root, out, "2")
    purged = {r.user_id for r in out.read_all("purged_users", PURGED).collect()}
    assert purged
    owned = ("leaderboard_snapshots", "portfolio_values", "ledger_appended", "csv_uploads")
    for rows in (*(out.read_all(t, PURGED) for t in owned),
                 *(out.read_latest(t, PURGED) for t in ("holdings", "portfolio_values_latest", "export_requests", "ledger_mirror"))):
        found = {r.user_id for r in rows.collect()}
        assert found and not found & purged
