"""Holdings maintenance from hand-built change sequences, and the audit log's JSON round trip."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from support import data_dir
from ledgerlake.operators import changes as C
from ledgerlake.plans import changes as jobs
from ledgerlake.schemas import HOLDINGS, SCHEMAS, TX_IMAGE

T0 = datetime(2024, 10, 1, 12, tzinfo=timezone.utc)
INFLOW = {"BUY", "TRANSFER_IN", "AIRDROP", "UNSTAKE"}


def image(tx_id, amount, tx_type="BUY", token="BTC", user="u1"):
    """A made-up transaction image for the test."""
    amount = Decimal(amount)
    signed = amount if tx_type in INFLOW else -amount
    return (tx_id, user, None, token, tx_type, amount, Decimal(0), T0, None, T0, T0, signed)


def feed(spark, events):
    """``events``: (op, old, new) in seq order."""
    rows = [(i + 1, op, old, new, T0, "u1") for i, (op, old, new) in enumerate(events)]
    return spark.createDataFrame(rows, SCHEMAS["ledger_changes"])


def holdings_after(spark, events, start=()):
    base = spark.createDataFrame(list(start), HOLDINGS)
    out = C.apply_to_holdings(base, feed(spark, events))
    return {(r.user_id, r.token_symbol): r.total_amount for r in out.collect()}


def test_each_type_signs_its_amount(spark):
    types = ["BUY", "SELL", "TRANSFER_IN", "TRANSFER_OUT", "AIRDROP", "STAKE", "UNSTAKE"]
    events = [("INSERT", None, image(f"t{i}", "1", t)) for i, t in enumerate(types)]
    assert holdings_after(spark, events) == {("u1", "BTC"): Decimal(1)}


def test_zero_from_inserts_stays_and_sells_go_negative(spark):
    buy_sell = [("INSERT", None, image("a", "5")), ("INSERT", None, image("b", "5", "SELL"))]
    assert holdings_after(spark, buy_sell) == {("u1", "BTC"): Decimal(0)}
    assert holdings_after(spark, [("INSERT", None, image("a", "2", "SELL"))]) == {("u1", "BTC"): Decimal(-2)}


def test_delete_to_zero_removes_the_row(spark):
    events = [("INSERT", None, image("a", "5")), ("DELETE", image("a", "5"), None)]
    assert holdings_after(spark, events) == {}


def test_updates_change_amount_type_and_key(spark):
    amount = [("INSERT", None, image("a", "5")), ("UPDATE", image("a", "5"), image("a", "3"))]
    assert holdings_after(spark, amount) == {("u1", "BTC"): Decimal(3)}
    to_sell = [("INSERT", None, image("a", "5")), ("UPDATE", image("a", "5"), image("a", "5", "SELL"))]
    assert holdings_after(spark, to_sell) == {("u1", "BTC"): Decimal(-5)}
    moved = [("INSERT", None, image("a", "5")), ("UPDATE", image("a", "5"), image("a", "5", token="ETH"))]
    assert holdings_after(spark, moved) == {("u1", "BTC"): Decimal(0), ("u1", "ETH"): Decimal(5)}


def test_row_removed_then_recreated_counts_from_zero(spark):
    events = [("INSERT", None, image("a", "5")), ("INSERT", None, image("b", "5", "SELL")),
              ("INSERT", None, image("c", "3")), ("DELETE", image("c", "3"), None),
              ("DELETE", image("b", "5", "SELL"), None)]
    assert holdings_after(spark, events) == {("u1", "BTC"): Decimal(5)}


def test_smallest_unit_is_kept_exactly(spark):
    tiny = "0.000000000000000001"
    events = [("INSERT", None, image("a", tiny)), ("INSERT", None, image("b", tiny))]
    assert holdings_after(spark, events) == {("u1", "BTC"): Decimal("0.000000000000000002")}


def test_redelivered_event_counts_once(spark):
    rows = [(1, "INSERT", None, image("a", "5"), T0, "u1")] * 3
    out = C.apply_to_holdings(spark.createDataFrame([], HOLDINGS), spark.createDataFrame(rows, SCHEMAS["ledger_changes"]))
    assert [(r.total_amount) for r in out.collect()] == [Decimal(5)]


def test_image_without_key_is_skipped(spark):
    events = [("INSERT", None, image("a", "5", user=None)), ("INSERT", None, image("b", "1"))]
    assert holdings_after(spark, events) == {("u1", "BTC"): Decimal(1)}


def _image_value(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _parsed_image(obj):
    out = {}
    for f in TX_IMAGE.fields:
        v = obj[f.name]
        if v is not None and f.name in ("amount", "fee", "signed_amount"):
            v = Decimal(v)
        elif v is not None and f.name in ("occurred_at", "created_at", "updated_at"):
            v = datetime.fromisoformat(v).astimezone(timezone.utc).replace(tzinfo=None)
        out[f.name] = v
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_audit_metadata_parses_back_to_the_images(spark, dataset):
    root = data_dir(dataset)
    audit = {r.seq: r for r in jobs.audit_changes(spark, root).collect()}
    changes = spark.read.parquet(f"{root}/ledger_changes.parquet").collect()
    assert set(audit) == {c.seq for c in changes}
    actions = {"INSERT": "CREATE", "UPDATE": "UPDATE", "DELETE": "DELETE"}
    for c in changes:
        a = audit[c.seq]
        assert a.action == actions[c.op] and a.entity_type == "transaction"
        meta = json.loads(a.metadata, parse_float=Decimal, parse_int=Decimal)
        expected_keys = {"INSERT": {"new"}, "UPDATE": {"old", "new"}, "DELETE": {"old"}}[c.op]
        assert set(meta) == expected_keys
        for key in expected_keys:
            img = getattr(c, key)
            if img is None:
                assert meta[key] is None
            else:
                assert _parsed_image(meta[key]) == {k: _image_value(v) for k, v in img.asDict().items()}
        new_user = c.new.user_id if c.new is not None else None
        old_user = c.old.user_id if c.old is not None else None
        assert a.user_id == (new_user if new_user is not None else old_user)
