"""Validation rules for uploaded records.

Amounts are plain decimals: an optional '+', digits with at most one '.', at
least one digit, positive once rounded half up to 18 places. Times are ISO
dates, optionally followed by 'T' or one space, a time with an optional
fraction and an optional 'Z' or offset; a missing zone means UTC and a date
alone means midnight UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_PATTERN = r"^\+?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"

# Row error messages, in the order they are reported.
TOKEN_MISSING = "token_symbol missing"
TYPE_MISSING = "tx_type missing"
AMOUNT_INVALID = "amount invalid"
TIME_INVALID = "occurred_at invalid"
MALFORMED = "malformed record"


def parsed_amount(text: Column) -> Column:
    """The amount rounded half up to 18 places, or null when the text is not a plain decimal."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(38,18)"))


def parsed_time(text: Column) -> Column:
    """The instant the text names, or null when it is not an accepted ISO form or not a real instant."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp"))


def row_errors(token: Column, tx_type: Column, amount: Column, occurred_at: Column) -> Column:
    """The ordered list of validation failures of one record; empty when it is valid."""
    def missing(c: Column) -> Column:
        return c.isNull() | (c == "")
    amount_ok = F.coalesce(parsed_amount(amount) > 0, F.lit(False))
    time_ok = parsed_time(occurred_at).isNotNull()
    return F.array_compact(F.array(
        F.when(missing(token), F.lit(TOKEN_MISSING)),
        F.when(missing(tx_type), F.lit(TYPE_MISSING)),
        F.when(~amount_ok, F.lit(AMOUNT_INVALID)),
        F.when(~time_ok, F.lit(TIME_INVALID)),
    ))
