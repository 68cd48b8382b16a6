"""A table that a stream keeps current: a full version now and then, and the changes of the batches since."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlake.streaming.store import BatchStore

FOLD_EVERY = 16  # batches from one full version to the next


class FoldedTable:
    """Rows of ``schema`` that ``merge`` brings down to one per key.

    A batch writes only the rows that it changes. Every ``every`` batches these
    are merged into a new full version, so a reader never meets the changes of
    more batches than that, however long the stream runs. ``first`` is the
    table before the stream began; it is read until the first full version,
    which the first batch writes.
    """

    def __init__(self, store: BatchStore, name: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame],
                 first: DataFrame, every: int = FOLD_EVERY):
        self.store, self.name, self.schema, self.merge, self.first, self.every = store, name, schema, merge, first, every

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write the changes of the current attempt of ``batch_id``, and the new full version if one is due."""
        self.store.write(f"{self.name}_changes", changes.select(*self.schema.names), batch_id)
        if batch_id % self.every == 0:
            changed = self.store.current(f"{self.name}_changes", batch_id)
            self.store.write(self.name, self.merge(self._rows(batch_id - 1).unionByName(changed)), batch_id)

    def read(self) -> DataFrame:
        """The table as of the newest committed batch."""
        last = self.store.committed()
        return self.merge(self.first.select(*self.schema.names)) if last is None else self.merge(self._rows(last))

    def changes(self, after: int, last: int) -> DataFrame:
        """Rows changed by the batches after ``after`` up to ``last``."""
        return self.store.appended(f"{self.name}_changes", last + 1, self.schema, after=after)

    def _rows(self, last: int) -> DataFrame:
        """The newest full version up to the batch ``last``, and all changes after it."""
        if last < 0:
            return self.first.select(*self.schema.names)
        full = last - last % self.every
        version = self.store.appended(self.name, full + 1, self.schema, after=full - 1)
        return version.unionByName(self.changes(full, last))
