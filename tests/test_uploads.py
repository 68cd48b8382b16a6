"""Upload parsing, validation and import against a plain Python reading of the same rules."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from support import data_dir
from ledgerlake.plans import imports
from ledgerlake.schemas import SCHEMAS, TX_TYPES

COLUMNS = ("external_tx_id", "token_symbol", "tx_type", "amount", "occurred_at")
QUOTED = re.compile(r'^[ \t]*"(.*)"[ \t]*$', re.S)
AMOUNT = re.compile(r"^\+?([0-9]+\.?[0-9]*|\.[0-9]+)$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$")


def split_records(body: str) -> list[str]:
    out, cur, quoted = [], [], False
    for ch in body.replace("\r\n", "\n"):
        if ch == '"':
            quoted = not quoted
        if ch == "\n" and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return [r for r in out if r.strip(" \t") != ""]


def split_fields(record: str) -> list[str]:
    out, cur, quoted = [], [], False
    for ch in record:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def clean(value: str) -> str:
    m = QUOTED.match(value)
    if m:
        value = m.group(1).replace('""', '"')
    return value.strip(" \t")


def records_of(body: str):
    recs = split_records(body or "")
    if len(recs) < 2:
        return []
    header = [clean(f) for f in split_fields(recs[0])]
    out = []
    for no, rec in enumerate(recs[1:], start=1):
        fields = [clean(f) for f in split_fields(rec)]
        bound = {}
        for name in COLUMNS:
            at = header.index(name) if name in header else -1
            bound[name] = fields[at] if 0 <= at < len(fields) else None
        out.append((no, bound, len(fields) != len(header)))
    return out


def amount_of(text):
    if text is None or not AMOUNT.fullmatch(text):
        return None
    try:
        return Decimal(text).quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def time_of(text):
    if text is None or not TIME.fullmatch(text):
        return None
    try:
        t = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def errors_of(b):
    errs = []
    if not b["token_symbol"]:
        errs.append("token_symbol missing")
    if not b["tx_type"]:
        errs.append("tx_type missing")
    a = amount_of(b["amount"])
    if a is None or a <= 0:
        errs.append("amount invalid")
    if time_of(b["occurred_at"]) is None:
        errs.append("occurred_at invalid")
    return errs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark):
    root = data_dir(request.param)
    files = [r.asDict() for r in spark.read.parquet(f"{root}/upload_files.parquet").collect()]
    return root, files


def test_records_are_bound_by_header_name(spark, landed):
    root, files = landed
    expected = []
    for f in files:
        for no, b, bad in records_of(f["body"]):
            expected.append((f["upload_id"], no, *[b[c] for c in COLUMNS], bad))
    got = [tuple(r) for r in imports.read_uploads(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_validation_errors_in_fixed_order(spark, landed):
    root, files = landed
    expected = sorted(((f["upload_id"], no, errors_of(b)) for f in files
                       for no, b, bad in records_of(f["body"]) if not bad), key=repr)
    got = sorted(((r.upload_id, r.record_no, list(r.errors)) for r in imports.validate_rows(spark, root).collect()),
                 key=repr)
    assert got == expected


def test_normalised_rows_are_typed(spark, landed):
    root, files = landed
    expected = []
    for f in files:
        for no, b, bad in records_of(f["body"]):
            if bad or errors_of(b):
                continue
            expected.append((f["upload_id"], no, f["user_id"], b["external_tx_id"] or None, b["token_symbol"],
                             b["tx_type"], amount_of(b["amount"]), time_of(b["occurred_at"])))
    got = [tuple(r) for r in imports.normalize_rows(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _import_in_order(files, ledger_keys, tokens, reject_files: bool):
    seen = set(ledger_keys)
    outcomes, kept = {}, []
    for f in sorted(files, key=lambda f: (f["created_at"], f["upload_id"])):
        recs = records_of(f["body"])
        with_errors = [r for r in recs if not r[2] and errors_of(r[1])]
        clean_rows = [r for r in recs if not r[2] and not errors_of(r[1])]
        poisoned = any(r[2] for r in recs) or any(
            r[1]["tx_type"] not in TX_TYPES or r[1]["token_symbol"] not in tokens for r in clean_rows)
        if reject_files and poisoned:
            outcomes[f["upload_id"]] = ("FAILED", len(recs), 0, len(with_errors) + 1, 0)
            continue
        inserted = 0
        for no, b, _ in clean_rows:
            key = (f["user_id"], b["external_tx_id"]) if b["external_tx_id"] else None
            if key is None or key not in seen:
                inserted += 1
                kept.append((f["upload_id"], no))
                if key is not None:
                    seen.add(key)
        status = "COMPLETED" if not with_errors else ("PARTIAL" if clean_rows else "FAILED")
        outcomes[f["upload_id"]] = (status, len(recs), len(clean_rows), len(with_errors), inserted)
    return outcomes, kept


def test_dedupe_and_import_follow_file_order(spark, landed):
    root, files = landed
    ledger = spark.read.parquet(f"{root}/transactions.parquet").select("user_id", "external_tx_id").collect()
    ledger_keys = {(r.user_id, r.external_tx_id) for r in ledger if r.user_id is not None and r.external_tx_id is not None}
    tokens = {r.symbol for r in spark.read.parquet(f"{root}/tokens.parquet").collect()}
    _, kept_all = _import_in_order(files, ledger_keys, tokens, reject_files=False)
    got = sorted(tuple(r) for r in imports.dedupe_transactions(spark, root).collect())
    assert got == sorted(kept_all)
    outcomes, _ = _import_in_order(files, ledger_keys, tokens, reject_files=True)
    got = {r.upload_id: tuple(r)[1:] for r in imports.import_uploads(spark, root).collect()}
    assert got == outcomes


def test_odd_bodies(spark):
    # Made-up bodies for the test: permuted header, padded and quoted fields, a note with a
    # comma, quote and line break, CRLF endings, a blank line, an empty body and a short record.
    t0 = datetime(2025, 1, 1, tzinfo=timezone.utc)
    bodies = {
        "a": ' amount ,occurred_at,token_symbol,tx_type,external_tx_id,note\r\n'
             ' "1.5" ,2025-01-02,BTC,BUY,x1,"a, ""b""\r\nc"\r\n\r\n2,2025-01-03 04:05:06,ETH,SELL,,plain',
        "b": "",
        "c": "external_tx_id,token_symbol,tx_type,amount,occurred_at\n",
        "d": "external_tx_id,token_symbol,tx_type,amount,occurred_at\nx,BTC,BUY\n",
    }
    df = spark.createDataFrame([(k, "u1", k, t0, v) for k, v in bodies.items()], SCHEMAS["upload_files"])
    from ledgerlake.sources.uploads import records
    got = sorted(tuple(r) for r in records(df).select("upload_id", "record_no", *COLUMNS, "malformed").collect())
    assert got == [("a", 1, "x1", "BTC", "BUY", "1.5", "2025-01-02", False),
                   ("a", 2, "", "ETH", "SELL", "2", "2025-01-03 04:05:06", False),
                   ("d", 1, "x", "BTC", "BUY", None, None, True)]
