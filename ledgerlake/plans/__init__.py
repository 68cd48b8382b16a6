"""End-to-end jobs over a warehouse folder.

Each public job takes ``(spark, root, ...)``: ``root`` is the folder holding the
landed tables as ``<name>.parquet``. Jobs that read the clock take an explicit
``as_of``; the defaults below match the end of the landed activity span so that
runs are repeatable.
"""

from __future__ import annotations

from datetime import datetime, timezone
from importlib import resources

# Run time of the valuation, export and gain jobs when none is given.
DEFAULT_AS_OF = datetime(2025, 9, 1, tzinfo=timezone.utc)
# Instant of the point-in-time balance report when none is given.
DEFAULT_BALANCE_INSTANT = datetime(2025, 6, 1, tzinfo=timezone.utc)
# Accounts created before this instant form the default purge list.
DEFAULT_PURGE_BEFORE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what the job ``name`` returns, over views named like the tables."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
