"""Hand-built cases: a sample upload and its variants, price responses, valuation, gains, ranks and exports.

All rows below are made up for the tests.
"""

from __future__ import annotations

import base64
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from ledgerlake.operators import exports as X
from ledgerlake.operators import imports as I
from ledgerlake.operators import valuation as V
from ledgerlake.operators.leaderboard import current_board, snapshot
from ledgerlake.schemas import HOLDINGS, SCHEMAS
from ledgerlake.sources import payloads as PL
from ledgerlake.sources import uploads as U

T0 = datetime(2024, 10, 1, tzinfo=timezone.utc)
HEADER = "external_tx_id,token_symbol,tx_type,amount,occurred_at"
SAMPLE = [
    "k-71,USDC,TRANSFER_IN,1250.75,2024-11-19T07:31:44Z",
    "k-72,ETH,STAKE,3.0625,2024-11-23T18:02:09Z",
    "k-75,USDC,TRANSFER_OUT,418.5,2024-12-04T22:47:30Z",
]


@pytest.fixture(scope="module")
def tokens(spark):
    rows = [("t1", "BTC", "Bitcoin", "bitcoin", 8, True, T0), ("t2", "ETH", "Ethereum", "ethereum", 18, True, T0),
            ("t3", "USDC", "USD Coin", "usd-coin", 6, True, T0), ("t4", "OLD", "Retired", "old-coin", 18, False, T0)]
    return spark.createDataFrame(rows, SCHEMAS["tokens"])


def import_files(spark, tokens, bodies, ledger_rows=(), user="u1"):
    files = spark.createDataFrame(
        [(f"f{i}", user, f"f{i}.csv", T0 + timedelta(minutes=i), body) for i, body in enumerate(bodies)],
        SCHEMAS["upload_files"])
    ledger = spark.createDataFrame(list(ledger_rows), "user_id string, external_tx_id string")
    flagged = I.flag_poison(I.checked(U.records(files)), tokens)
    out = I.outcomes(files, flagged, ledger)
    return {r.upload_id: r for r in out.collect()}


def test_sample_upload_completes(spark, tokens):
    r = import_files(spark, tokens, ["\n".join([HEADER, *SAMPLE])])["f0"]
    assert (r.status, r.total_rows, r.processed_rows, r.invalid_rows, r.inserted_rows) == ("COMPLETED", 3, 3, 0, 3)


def test_upload_variants(spark, tokens):
    reordered = "occurred_at , amount,tx_type,token_symbol,external_tx_id\n" + "\n".join(
        f' {t} ,"{a}",{ty}, {s},{i}' for i, s, ty, a, t in (row.split(",") for row in SAMPLE))
    bodies = [
        HEADER,                                                          # header only
        reordered,                                                       # same as the sample
        "\n".join([HEADER, *SAMPLE, "tx4,,,0,soon"]),                    # one bad row
        "\n".join([HEADER, "a,BTC,BUY,-1,2024-10-01", "b,BTC,BUY,abc,2024-10-01", "c,BTC,BUY,,2024-10-01"]),
        "\n".join([HEADER, *SAMPLE, "tx5,BTC,buy,1,2024-10-01"]),        # lower-case type poisons the file
        "\n".join([HEADER, *SAMPLE, "tx6,DOGE,BUY,1,2024-10-01"]),       # unknown token poisons the file
        "\n".join([HEADER, *SAMPLE, "tx7,BTC"]),                         # too few fields
    ]
    out = import_files(spark, tokens, bodies)
    got = {k: (r.status, r.total_rows, r.processed_rows, r.invalid_rows) for k, r in out.items()}
    assert got == {"f0": ("COMPLETED", 0, 0, 0), "f1": ("COMPLETED", 3, 3, 0), "f2": ("PARTIAL", 4, 3, 1),
                   "f3": ("FAILED", 3, 0, 3), "f4": ("FAILED", 4, 0, 1), "f5": ("FAILED", 4, 0, 1),
                   "f6": ("FAILED", 4, 0, 1)}
    assert [e.errors for e in out["f2"].errors] == [["token_symbol missing", "tx_type missing", "amount invalid",
                                                     "occurred_at invalid"]]
    assert all(out[k].inserted_rows == 0 and out[k].errors[-1].fatal for k in ("f4", "f5", "f6"))


def test_repeated_imports_and_keys(spark, tokens):
    body = "\n".join([HEADER, *SAMPLE])
    known = [("u1", "k-71"), ("u1", "k-72"), ("u1", "k-75")]
    assert import_files(spark, tokens, [body], known)["f0"].inserted_rows == 0
    assert import_files(spark, tokens, [body], known, user="u2")["f0"].inserted_rows == 3
    twice = "\n".join([HEADER, "dup,BTC,BUY,1,2024-10-01", "dup,BTC,BUY,2,2024-10-01",
                       ",BTC,BUY,1,2024-10-01", ",BTC,BUY,1,2024-10-01"])
    files = spark.createDataFrame([("f0", "u1", "f0.csv", T0, twice)], SCHEMAS["upload_files"])
    rows = I.first_occurrences(I.normalized(I.checked(U.records(files))),
                               spark.createDataFrame([], "user_id string, external_tx_id string"))
    kept = sorted(((r.external_tx_id or "", r.amount) for r in rows.collect()))
    assert kept == [("", Decimal(1)), ("", Decimal(1)), ("dup", Decimal(1))]


def test_price_responses(spark, tokens):
    body = '{"bitcoin":{"usd":60000},"ethereum":{"usd":2500},"usd-coin":{},"other":{"usd":1},"old-coin":{"usd":3}}'
    odd = ['{"bitcoin":{"usd":null}}', "null", "5", None]
    payloads = spark.createDataFrame([(T0, b) for b in [body, *odd]], SCHEMAS["price_payloads"])
    from ledgerlake.plans.prices import matched_quotes
    got = sorted((r.token_symbol, r.price_usd) for r in matched_quotes(payloads, tokens).collect())
    assert got == [("BTC", Decimal("60000.0000000000")), ("ETH", Decimal("2500.0000000000"))]
    assert PL.quotes(payloads.filter("body <> '" + body + "'")).count() == 0


def holdings(spark, rows):
    return spark.createDataFrame([(u, t, Decimal(a)) for u, t, a in rows], HOLDINGS)


def prices(spark, rows):
    return spark.createDataFrame([(t, Decimal(p), "coingecko", at) for t, p, at in rows], SCHEMAS["token_prices"])


def test_exact_valuation(spark):
    from ledgerlake.operators.prices import latest_prices
    h = holdings(spark, [("a", "BTC", "0.004"), ("a", "ETH", "0.2"), ("b", "USDC", "5"),
                         ("c", "BTC", "0.123456789012345678"), ("d", "X", "0.5"), ("d", "Y", "0.5")])
    p = latest_prices(prices(spark, [("BTC", "1", T0), ("BTC", "60000", T0 + timedelta(hours=1)),
                                     ("ETH", "2500", T0), ("X", "0.0000000001", T0), ("Y", "0.0000000001", T0)]))
    totals = {r.user_id: r.total_value_usd for r in V.value_portfolios(h, p).collect()}
    assert totals["a"] == Decimal("740") and totals["b"] == 0 and totals["d"] == Decimal("0.0000000001")
    c_price = latest_prices(prices(spark, [("BTC", "60000.1234567891", T0)]))
    c_value = V.value_portfolios(h.filter("user_id = 'c'"), c_price).first().total_value_usd
    assert c_value == Decimal("7407.4225823195")
    positions = {(r.user_id, r.token_symbol): r.value_usd for r in V.value_positions(h, p).collect()}
    assert positions[("b", "USDC")] is None


def test_gain_against_history(spark):
    as_of = datetime(2024, 10, 3, 12, tzinfo=timezone.utc)
    day = datetime(2024, 10, 2, tzinfo=timezone.utc)
    history = [("a", "800", day + timedelta(hours=11)), ("a", "700", day + timedelta(hours=12)),
               ("a", "900", day + timedelta(hours=12, seconds=1)), ("b", "800", as_of - timedelta(days=30)),
               ("c", "800", as_of - timedelta(hours=23)), ("d", "0", day), ("e", "-10", day)]
    hist = spark.createDataFrame([(u, Decimal(v), None, t) for u, v, t in history], SCHEMAS["portfolio_values"])
    values = spark.createDataFrame([(u, Decimal(740)) for u in "abcde"], "user_id string, total_value_usd decimal(38,10)")
    got = {r.user_id: r.pct_gain_24h for r in V.with_gain(values, hist, as_of).collect()}
    assert got == {"a": Decimal("5.714286"), "b": Decimal("-7.5"), "c": None, "d": None, "e": None}


def test_ranks_and_current_board(spark):
    latest = spark.createDataFrame([(u, Decimal(v), None) for u, v in
                                    [("a", 740), ("b", 740), ("c", 100), ("d", 0), ("e", -5)]],
                                   "user_id string, total_value_usd decimal(38,10), pct_gain_24h decimal(38,10)")
    t1, t2 = T0, T0 + timedelta(hours=1)
    board = snapshot(latest, t2)
    assert {r.user_id: r.rank for r in board.collect()} == {"a": 1, "b": 1, "c": 2, "d": 3, "e": 4}
    older = snapshot(latest.filter("user_id <> 'e'").union(
        spark.createDataFrame([("z", Decimal(1), None)], latest.schema)), t1)
    both = board.unionByName(older)
    assert sorted(r.user_id for r in current_board(both).collect()) == ["a", "b", "c", "d", "e"]


def test_export_documents(spark):
    users = spark.createDataFrame([("a",), ("n",)], "id string")
    positions = spark.createDataFrame(
        [("a", "BTC", Decimal("0.004"), Decimal("60000"), Decimal("240")), ("a", "USDC", Decimal("5"), None, None)],
        "user_id string, token_symbol string, total_amount decimal(38,18), price_usd decimal(38,10), "
        "value_usd decimal(38,10)")
    csv = {r.user_id: r.document for r in X.csv_documents(users, positions).collect()}
    assert csv["a"] == ('"token_symbol","total_amount","value_usd"\n'
                        '"BTC","0.004000000000000000","240.0000000000"\n'
                        '"USDC","5.000000000000000000",')
    assert csv["n"] == '"token_symbol","total_amount","value_usd"'
    js = {r.user_id: r.document for r in X.json_documents(users, positions).collect()}
    assert js["a"] == ('[{"token_symbol":"BTC","total_amount":"0.004000000000000000","value_usd":"240.0000000000"},'
                       '{"token_symbol":"USDC","total_amount":"5.000000000000000000","value_usd":null}]')
    assert js["n"] == "[]"
    requests = spark.createDataFrame([("r1", "a", "CSV", "PENDING", None, T0, None)], SCHEMAS["export_requests"])
    served = X.serve(requests, X.csv_documents(users, positions), X.json_documents(users, positions), T0).first()
    assert served.result_url.startswith("data:text/csv;base64,")
    assert base64.b64decode(served.result_url.split(",", 1)[1]).decode() == csv["a"]


def test_tenancy_scoping_and_write_checks(spark):
    from ledgerlake.operators import quality as Q
    from ledgerlake.operators import tenancy as Tn

    def img(tx_id, user):
        return (tx_id, user, None, "BTC", "BUY", Decimal(1), Decimal(0), T0, None, T0, T0, Decimal(1))

    tx = spark.createDataFrame([img("1", "A")[:11], img("2", "B")[:11], img("3", None)[:11]], SCHEMAS["transactions"])
    assert [r.id for r in Tn.scope(tx, "A").collect()] == ["1"]
    assert sorted(r.id for r in Tn.scope(tx, spark.createDataFrame([("A",), ("B",)], "id string")).collect()) == ["1", "2"]
    changes = spark.createDataFrame([
        (1, "INSERT", None, img("4", "A"), T0, "A"),          # own insert: allowed
        (2, "INSERT", None, img("5", "B"), T0, "A"),          # insert for another user: denied
        (3, "UPDATE", img("1", "A"), img("1", "B"), T0, "A"),  # hands the row to B: denied
        (4, "DELETE", img("1", "A"), None, T0, None),         # no actor: denied
        (5, "UPDATE", img("3", None), img("3", "A"), T0, "A"),  # no owner before: denied
    ], SCHEMAS["ledger_changes"])
    got = {r.seq: r.allowed for r in changes.select("seq", Q.write_allowed().alias("allowed")).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False}
    purged = spark.createDataFrame([("A",)], "id string")
    assert sorted((r.id for r in Tn.purge(tx, purged).collect())) == ["2", "3"]


def test_trade_prices_carry_across_buckets(spark):
    from ledgerlake.operators.history import prices_at_trades
    at = datetime(2025, 1, 1, 10, tzinfo=timezone.utc)
    ticks = prices(spark, [("BTC", "1", at), ("BTC", "2", at + timedelta(seconds=30)), ("ETH", "9", at)])
    trades = spark.createDataFrame([
        ("BTC", at + timedelta(seconds=30), Decimal(1)),   # same instant as a tick: that tick counts
        ("BTC", at + timedelta(seconds=10), Decimal(1)),
        ("BTC", at + timedelta(minutes=5), Decimal(1)),    # carried from an earlier bucket
        ("BTC", at - timedelta(seconds=1), Decimal(1)),    # before any tick
        ("ETH", at + timedelta(hours=3), Decimal(1)),
    ], "token_symbol string, occurred_at timestamp, amount decimal(38,18)")
    for bucket in ("minute", "hour"):
        got = sorted((r.token_symbol, r.occurred_at, r.price_usd) for r in
                     prices_at_trades(trades, ticks, bucket).collect())
        def naive(d):
            return d.astimezone(timezone.utc).replace(tzinfo=None)
        assert got == [("BTC", naive(at - timedelta(seconds=1)), None),
                       ("BTC", naive(at + timedelta(seconds=10)), Decimal("1.0000000000")),
                       ("BTC", naive(at + timedelta(seconds=30)), Decimal("2.0000000000")),
                       ("BTC", naive(at + timedelta(minutes=5)), Decimal("2.0000000000")),
                       ("ETH", naive(at + timedelta(hours=3)), Decimal("9.0000000000"))]
