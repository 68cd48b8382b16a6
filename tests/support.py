"""Helpers of the tests: landed data sets, DuckDB views over them and comparison of rows."""

from __future__ import annotations

import math
import os
import time
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("users", "tokens", "token_listings", "upload_files", "transactions", "ledger_changes",
          "price_payloads", "token_prices", "portfolio_values", "export_requests")


def data_dir(name: str) -> str:
    """Folder of one landed data set (``sf0.01``, ``odd`` ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with a view per landed table of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(0) if v == 0 else v.normalize()
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, f"{v:.6e}")
    if isinstance(v, (datetime, date)):
        return (3, v.isoformat())
    if isinstance(v, tuple):
        return (4, tuple(_key(x) for x in v))
    return (5, str(v))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def assert_same_rows(actual, expected, columns=None) -> None:
    a, e = normalized_rows(actual), normalized_rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert _same(x, y), f"row {i} differs ({columns}):\n  got      {x}\n  expected {y}"
