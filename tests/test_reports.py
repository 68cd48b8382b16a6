"""Reports over time against plain loops over the same rows."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import cache
from math import prod

import pytest

from support import assert_same_rows, data_dir, duck
from ledgerlake.operators.lots import realized_gains
from ledgerlake.plans import changes, history, imports, leaderboard

INFLOWS = {"BUY", "TRANSFER_IN", "AIRDROP", "UNSTAKE"}
TYPES = INFLOWS | {"SELL", "TRANSFER_OUT", "STAKE"}
DATASETS = ("sf0.001", "odd")


@pytest.fixture(autouse=True)
def exact():
    with localcontext() as context:
        context.prec = 80
        yield


def usd(x):
    return x.quantize(Decimal("1e-10"), ROUND_HALF_UP)


def ledger_of(root):
    rows = duck(root).sql("""SELECT DISTINCT id, user_id, token_symbol, tx_type, amount, timezone('UTC', occurred_at) AS t
                             FROM transactions WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL AND amount > 0""").fetchall()
    return [r for r in rows if r[3] in TYPES]


def prices_of(root):
    found = defaultdict(list)
    for token, price, t in duck(root).sql("SELECT DISTINCT token_symbol, price_usd, timezone('UTC', fetched_at) FROM token_prices ORDER BY 3").fetchall():
        found[token].append((t, price))
    return found


def price_at(prices, token, t):
    return next((p for at, p in reversed(prices[token]) if at <= t), None)


def matched_sales(ledger, prices):
    """Sell from a queue of lots, one trade at a time."""
    lots, out = defaultdict(list), []
    for id_, user, token, kind, amount, t in sorted((r for r in ledger if r[3] in ("BUY", "SELL")), key=lambda r: (r[5], r[3], r[0])):
        price, queue = price_at(prices, token, t), lots[user, token]
        if kind == "BUY":
            queue.append([amount, price])
            continue
        used, need = [], amount
        while queue and need:
            take = min(need, queue[0][0])
            used.append((take, queue[0][1]))
            need, queue[0][0] = need - take, queue[0][0] - take
            if not queue[0][0]:
                queue.pop(0)
        matched = amount - need
        proceeds = Decimal(0) if not matched else None if price is None else usd(matched * price)
        cost = None if any(p is None for _, p in used) else usd(sum((q * p for q, p in used), Decimal(0)))
        out.append((id_, user, token, t, amount, matched, proceeds, cost,
                    None if proceeds is None or cost is None else proceeds - cost))
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_realized_gains_match_a_queue_of_lots(spark, dataset):
    root = data_dir(dataset)
    assert_same_rows(history.realized_gains(spark, root).collect(), matched_sales(ledger_of(root), prices_of(root)))


def test_sales_use_oldest_lots_and_never_later_ones(spark):
    # Trades and prices made up for this test.
    at = (lambda day: datetime(2025, 1, day, tzinfo=timezone.utc))
    trades = [("a", "SELL", "1", 1, "9"), ("b", "BUY", "2", 2, "10"), ("c", "BUY", "3", 3, "20"), ("d", "SELL", "4", 4, "30"),
              ("e", "SELL", "5", 5, "30"), ("f", "BUY", "1", 6, None), ("g", "SELL", "1", 6, "7")]
    rows = [(i, "u", "T", k, Decimal(a), at(d), None if p is None else Decimal(p)) for i, k, a, d, p in trades]
    df = spark.createDataFrame(rows, "id string, user_id string, token_symbol string, tx_type string, amount decimal(38,18),"
                                     "occurred_at timestamp, price_usd decimal(38,10)")
    got = {r.id: (r.matched_amount, r.proceeds_usd, r.cost_usd, r.gain_usd) for r in realized_gains(df).collect()}
    assert got == {"a": (0, 0, 0, 0), "d": (4, 120, 60, 60), "e": (1, 30, 20, 10), "g": (1, 7, None, None)}


@pytest.mark.parametrize("dataset", DATASETS)
def test_monthly_statements_match_values_at_each_month_start(spark, dataset):
    root = data_dir(dataset)
    prices, by_user, end = prices_of(root), defaultdict(list), datetime(2025, 9, 1)
    for _, user, token, kind, amount, t in ledger_of(root):
        if t < end:
            by_user[user].append((t, token, amount if kind in INFLOWS else -amount))

    def price(token, t):
        return price_at(prices, token, t) or (prices[token][0][1] if prices[token] and prices[token][0][0] > t else Decimal(0))
    expected = []
    for user, rows in by_user.items():
        start, opening = min(rows)[0].replace(day=1, hour=0, minute=0, second=0, microsecond=0), Decimal(0)
        while start < end:
            after = (start + timedelta(days=32)).replace(day=1)
            held = defaultdict(Decimal)
            for t, token, signed in rows:
                if t < after:
                    held[token] += signed
            closing = usd(sum((q * price(token, after) for token, q in held.items()), Decimal(0)))
            flow = usd(sum((s * price(token, t) for t, token, s in rows if start <= t < after), Decimal(0)))
            expected.append((user, start.date(), opening, flow, closing - opening - flow, closing))
            start, opening = after, closing
    assert_same_rows(history.monthly_statements(spark, root).collect(), expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_monthly_growth_is_the_product_of_daily_factors(spark, dataset):
    root = data_dir(dataset)
    prices, by_user = prices_of(root), defaultdict(list)
    for _, user, token, kind, amount, t in ledger_of(root):
        by_user[user].append((t, token, amount if kind in INFLOWS else -amount))

    @cache
    def price(token, t):
        found = price_at(prices, token, t)
        return found if found is not None else prices[token][0][1] if prices[token] else Decimal(0)
    expected = []
    for user, rows in by_user.items():
        rows.sort()
        held, months, day, n = defaultdict(Decimal), defaultdict(list), datetime(2025, 3, 1), 0
        while n < len(rows) and rows[n][0] < day:
            held[rows[n][1]] += rows[n][2]
            n += 1
        while day < datetime(2025, 9, 1):
            after, moves = day + timedelta(days=1), []
            start = usd(sum((q * price(token, day) for token, q in held.items()), Decimal(0)))
            while n < len(rows) and rows[n][0] < after:
                t, token, signed = rows[n]
                held[token] += signed
                moves.append(signed * price(token, t))
                n += 1
            end = usd(sum((q * price(token, after) for token, q in held.items()), Decimal(0)))
            begun = start + usd(sum((m for m in moves if m > 0), Decimal(0)))
            ended = end + usd(-sum((m for m in moves if m < 0), Decimal(0)))
            if begun > 0 and ended > 0:
                months[day.date().replace(day=1)].append(float(ended / begun))
            day = after
        expected += [(user, month, len(factors), prod(factors)) for month, factors in months.items()]
    assert_same_rows(history.portfolio_performance(spark, root).collect(), expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_daily_holders_carry_balances_forward(spark, dataset):
    root = data_dir(dataset)
    by_day = defaultdict(list)
    for _, user, token, kind, amount, t in ledger_of(root):
        by_day[t.date()].append((token, user, amount if kind in INFLOWS else -amount))
    held, expected, day = defaultdict(lambda: defaultdict(Decimal)), [], min(by_day, default=date.max)
    while day <= max(by_day, default=date.min):
        for token, user, signed in by_day[day] if day in by_day else ():
            held[token][user] += signed
        expected += [(token, day, sum(b != 0 for b in users.values()), sum(users.values())) for token, users in held.items()]
        day += timedelta(days=1)
    assert_same_rows(history.holdings_by_token_daily(spark, root).collect(), expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_leaderboard_history_ranks_within_each_snapshot(spark, dataset):
    root = data_dir(dataset)
    expected = duck(root).sql("""SELECT timezone('UTC', calculated_at), user_id, dense_rank() OVER (PARTITION BY calculated_at
                                 ORDER BY total_value_usd DESC), total_value_usd FROM portfolio_values""").fetchall()
    got = leaderboard.leaderboard_history(spark, root)
    assert_same_rows(got.collect(), expected)
    newest = got.agg({"snapshot_at": "max"}).first()[0]
    board = leaderboard.current_leaderboard(spark, root).select("snapshot_at", "user_id", "rank", "total_value_usd")
    assert_same_rows([r for r in got.collect() if r.snapshot_at == newest], board.collect())


@pytest.mark.parametrize("dataset", DATASETS)
def test_open_versions_are_the_changed_ledger(spark, dataset):
    root = data_dir(dataset)
    versions = changes.transaction_history(spark, root)
    columns = ("id", "user_id", "external_tx_id", "token_symbol", "tx_type", "amount", "occurred_at")
    assert_same_rows(versions.filter("to_seq is null").select(*columns).collect(),
                     changes.apply_ledger_changes(spark, root).select(*columns).collect())
    by_id = defaultdict(list)
    for r in versions.collect():
        by_id[r.id].append((r.version, r.from_seq, r.to_seq))
    for found in by_id.values():
        found.sort()
        assert [v for v, *_ in found] == list(range(1, len(found) + 1))
        assert all(to is not None and to <= start for (_, _, to), (_, start, _) in zip(found, found[1:]))


@pytest.mark.parametrize("dataset", DATASETS)
def test_each_inserted_upload_row_has_one_audit_row(spark, dataset):
    root = data_dir(dataset)
    rows = imports.upload_audit_rows(spark, root).collect()
    assert len({r.entity_id for r in rows}) == len(rows) == sum(r.inserted_rows for r in imports.import_uploads(spark, root).collect())
    images = [json.loads(r.metadata, parse_float=Decimal)["new"] for r in rows]
    assert all((i["id"], i["user_id"], i["source_file_id"]) == (r.entity_id, r.user_id, r.source_file_id) for i, r in zip(images, rows))


def test_repeated_members_of_a_response_keep_the_last_one(spark):
    # Responses made up for this test.
    from ledgerlake.sources.payloads import quotes
    bodies = ['{"a": {"usd": 1}, "a": {"usd": 2, "usd": 3}}', '{"a": {"usd": 4}, "a": {}}']
    rows = spark.createDataFrame([(datetime(2025, 1, 1, tzinfo=timezone.utc), b) for b in bodies], "fetched_at timestamp, body string")
    assert [r.price_usd for r in quotes(rows).collect()] == [3]


@pytest.mark.parametrize("job", ["value_history_at_midnights", "backfill_value_history", "restate_value_history", "portfolio_performance"])
def test_daily_rows_are_not_shuffled(spark, job, capsys):
    """Balances are repeated for every day only once all rows of a user are in one partition."""
    getattr(history, job)(spark, data_dir("sf0.001")).explain()
    later_steps, found, _ = capsys.readouterr().out.partition("Generate explode(sequence(")
    assert found and "Exchange" not in later_steps
