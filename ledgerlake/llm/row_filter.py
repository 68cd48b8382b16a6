"""A filter of fixed size for rows that may be among a set of any size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26  # places of the filter, as a power of two: 8 MB


def possible_member(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test whether a 64-bit hash may be among ``hashes``, a table of one column.

    It is true for all that are, and for others more often the more there are. Nulls are ignored.
    """
    place = F.pmod(F.col(hashes.columns[0]), F.lit(1 << BITS)) + 1
    parts = hashes.dropna().groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((1 << BITS - 15, 1 << 12), np.uint8)
    for r in parts:
        bits[r.part - 1] = np.frombuffer(r.bits, np.uint8)
    shared = hashes.sparkSession.sparkContext.broadcast(bits.tobytes())

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        places = values.to_numpy(np.int64) & ((1 << BITS) - 1)
        return pd.Series((np.frombuffer(shared.value, np.uint8)[places >> 3] >> (places & 7)) & 1 == 1)
    return test
