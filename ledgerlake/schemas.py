"""Table schemas and the fixed value sets of the ledger.

Every table is read with one of these schemas; nothing is inferred.
Quantities are ``decimal(38,18)``, USD amounts and prices ``decimal(38,10)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(38, 18)
USD = T.DecimalType(38, 10)

# Transaction types that add to a holding, then those that take from it.
INFLOW_TYPES = ("BUY", "TRANSFER_IN", "AIRDROP", "UNSTAKE")
OUTFLOW_TYPES = ("SELL", "TRANSFER_OUT", "STAKE")
TX_TYPES = ("BUY", "SELL", "TRANSFER_IN", "TRANSFER_OUT", "AIRDROP", "STAKE", "UNSTAKE")

# Upload outcomes, export formats and export states.
UPLOAD_STATUSES = ("UPLOADED", "PROCESSING", "COMPLETED", "FAILED", "PARTIAL")
EXPORT_FORMATS = ("CSV", "JSON")
EXPORT_STATUSES = ("PENDING", "GENERATING", "READY", "FAILED")

# The five columns an uploaded CSV file must name in its header.
UPLOAD_COLUMNS = ("external_tx_id", "token_symbol", "tx_type", "amount", "occurred_at")

# Source label written with every fetched price.
PRICE_SOURCE = "coingecko"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, TS, INT, BOOL, LONG = T.StringType(), T.TimestampType(), T.IntegerType(), T.BooleanType(), T.LongType()

TRANSACTION_FIELDS = (
    ("id", S), ("user_id", S), ("external_tx_id", S), ("token_symbol", S), ("tx_type", S),
    ("amount", QTY), ("fee", QTY), ("occurred_at", TS), ("source_file_id", S),
    ("created_at", TS), ("updated_at", TS),
)

TRANSACTIONS = _struct(*TRANSACTION_FIELDS)
TX_IMAGE = _struct(*TRANSACTION_FIELDS, ("signed_amount", QTY))

SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(("id", S), ("created_at", TS)),
    "tokens": _struct(("id", S), ("symbol", S), ("name", S), ("coingecko_id", S), ("decimals", INT),
                      ("is_active", BOOL), ("created_at", TS)),
    "token_listings": _struct(("symbol", S), ("name", S), ("coingecko_id", S), ("decimals", INT),
                              ("is_active", BOOL), ("listed_at", TS)),
    "upload_files": _struct(("upload_id", S), ("user_id", S), ("filename", S), ("created_at", TS), ("body", S)),
    "transactions": TRANSACTIONS,
    "ledger_changes": _struct(("seq", LONG), ("op", S), ("old", TX_IMAGE), ("new", TX_IMAGE),
                              ("changed_at", TS), ("actor_id", S)),
    "price_payloads": _struct(("fetched_at", TS), ("body", S)),
    "token_prices": _struct(("token_symbol", S), ("price_usd", USD), ("source", S), ("fetched_at", TS)),
    "portfolio_values": _struct(("user_id", S), ("total_value_usd", USD), ("total_value_change_24h", USD),
                                ("calculated_at", TS)),
    "export_requests": _struct(("id", S), ("user_id", S), ("format", S), ("status", S), ("result_url", S),
                               ("created_at", TS), ("completed_at", TS)),
}

HOLDINGS = _struct(("user_id", S), ("token_symbol", S), ("total_amount", QTY))

# Audit rows of transactions that an import adds or takes back, and the outcome of each imported file.
IMPORT_AUDIT = _struct(("seq", LONG), ("user_id", S), ("entity_type", S), ("entity_id", S), ("action", S), ("metadata", S),
                       ("created_at", TS), ("source_file_id", S), ("record_no", INT))
FILE_OUTCOMES = _struct(("upload_id", S), ("user_id", S), ("filename", S), ("status", S), ("total_rows", INT), ("processed_rows", INT),
                        ("invalid_rows", INT), ("errors", T.ArrayType(_struct(("row", INT), ("errors", T.ArrayType(S)), ("fatal", S)))),
                        ("created_at", TS), ("completed_at", TS))
