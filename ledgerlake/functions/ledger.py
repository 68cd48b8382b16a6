"""Column rules of the ledger: signed amounts and row validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.schemas import INFLOW_TYPES, TX_TYPES


def signed_amount(tx_type: Column | str = "tx_type", amount: Column | str = "amount") -> Column:
    """``+amount`` for inflow types, ``-amount`` for every other type (case matters).

    Amounts are negated by subtraction from zero with one digit to spare: unary
    minus rounds to 34 digits, and it only serves amounts beyond 37 digits.
    """
    t = F.col(tx_type) if isinstance(tx_type, str) else tx_type
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(t.isin(*INFLOW_TYPES), a).otherwise(F.coalesce(F.lit(0).cast("decimal(37,18)") - a.try_cast("decimal(37,18)"), -a)).cast("decimal(38,18)")


def is_valid_row(prefix: str = "") -> Column:
    """A ledger row counts toward holdings: owner and token present, a known type, a positive amount."""
    c = (lambda n: F.col(f"{prefix}{n}"))
    return (c("user_id").isNotNull() & c("token_symbol").isNotNull()
            & c("tx_type").isin(*TX_TYPES) & (c("amount") > 0))
