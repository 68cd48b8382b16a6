"""Exact decimal arithmetic for quantities times prices, and percentage gains.

Spark caps decimals at 38 digits. A ``decimal(38,18)`` quantity times a
``decimal(38,10)`` price needs 28 places, so the plain product silently keeps
only 6. The product is therefore split into a whole part and a fractional
part of the quantity; each partial product and each of their sums fits in 38
digits exactly, and the total is rounded once, half away from zero, to 10
places. Limits: quantities below 10^18, prices below 10^9, and per-row sums of
the fractional products below 10^10 USD; beyond them ANSI mode raises instead
of losing digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# One unit of the tenth decimal place, and half of it.
ONE_E_10 = Decimal("0.0000000001")
HALF_E_10 = Decimal("0.00000000005")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_quantity(quantity: Column | str) -> tuple[Column, Column]:
    """``(whole, fraction)`` of a quantity as ``decimal(18,0)`` and ``decimal(18,18)``.

    Splitting once per row that is then repeated (for example a balance held
    over many days) keeps the per-day work to two multiplications.
    """
    q = _col(quantity).cast("decimal(36,18)")
    frac = (q % F.lit(1)).cast("decimal(18,18)")
    return (q - frac).cast("decimal(18,0)"), frac


def times(quantity: Column | str, count: Column | str) -> Column:
    """``quantity × count`` for a whole number ``count``, exact where the plain product would lose places."""
    whole, frac = split_quantity(quantity)
    n = _col(count).cast("decimal(19,0)")
    return ((whole * n).cast("decimal(37,18)") + (frac * n).cast("decimal(37,18)")).cast("decimal(38,18)")


def narrow_price(price: Column | str) -> Column:
    """A price as ``decimal(19,10)``, the width the exact products assume."""
    return _col(price).cast("decimal(19,10)")


def split_products(whole: Column | str, frac: Column | str, price: Column | str) -> tuple[Column, Column]:
    """Exact ``(whole × price, fraction × price)`` from a split quantity and a narrowed price."""
    p = narrow_price(price)
    return ((_col(whole).cast("decimal(18,0)") * p).cast("decimal(38,10)"),
            (_col(frac).cast("decimal(18,18)") * p).cast("decimal(38,28)"))


def product_parts(quantity: Column | str, price: Column | str) -> tuple[Column, Column]:
    """Exact partial products ``(whole × price, fraction × price)``.

    The first has 10 places, the second 28; both are null when either input is.
    """
    whole, frac = split_quantity(quantity)
    return split_products(whole, frac, price)


def round_parts(hi: Column, lo: Column) -> Column:
    """Round ``hi + lo`` to 10 places, half away from zero, exactly.

    ``hi`` has 10 places, so only ``lo`` needs rounding; a tie in ``lo`` must
    go away from zero by the sign of the whole total, not of ``lo``.
    """
    # Operands are narrowed to 37 digits: adding two 38-digit decimals would
    # widen past 38 and make Spark drop the tenth place.
    t = (hi.cast("decimal(37,10)") + F.round(lo, 10).cast("decimal(21,10)")).cast("decimal(37,10)")
    unit = F.lit(ONE_E_10)
    tie = lo % unit
    return (F.when((tie == F.lit(HALF_E_10)) & (t <= 0), t - unit)
            .when((tie == F.lit(-HALF_E_10)) & (t >= 0), t + unit)
            .otherwise(t)
            .cast("decimal(38,10)"))


def exact_value(quantity: Column | str, price: Column | str) -> Column:
    """``round(quantity × price, 10)`` computed exactly; null when either is null."""
    hi, lo = product_parts(quantity, price)
    return round_parts(hi, lo)


def exact_value_sum_aggs(quantity: Column | str, price: Column | str) -> tuple[Column, Column]:
    """Aggregates whose results feed :func:`round_parts` to give an exact rounded sum of products.

    Nulls (unpriced rows) add nothing; a group with none priced sums to 0.
    """
    return sum_parts(*product_parts(quantity, price))


def sum_parts(hi: Column, lo: Column) -> tuple[Column, Column]:
    """Sums of partial products named ``_hi`` and ``_lo``, 0 when nothing is priced.

    What ``lo`` has above the tenth place is summed with ``hi``, so ``_lo`` has
    room for any number of rows.
    """
    rest = lo % F.lit(ONE_E_10)
    hi = (hi.cast("decimal(37,10)") + (lo - rest).cast("decimal(21,10)")).cast("decimal(38,10)")
    lo = rest.cast("decimal(28,28)")
    return (F.coalesce(F.sum(hi), F.lit(Decimal("0")).cast("decimal(38,10)")).alias("_hi"),
            F.coalesce(F.sum(lo), F.lit(Decimal("0")).cast("decimal(38,28)")).alias("_lo"))


# Long sums of products work on groups of six digits: 700,000 products of the greatest groups fit in 64 bits.
GROUP = 1_000_000


def _div(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b).cast("bigint"))


def _groups(number: Column) -> list[Column]:
    """The 18 digits of a long as three signed groups, lowest first."""
    return [number % GROUP, _div(number, GROUP) % GROUP, _div(number, GROUP ** 2)]


def quantity_groups(quantity: Column | str) -> list[Column]:
    """A quantity as six longs of up to six digits, lowest first, for :func:`group_sums`."""
    whole, frac = split_quantity(quantity)
    return _groups((frac * F.lit(Decimal(10 ** 18))).cast("bigint")) + _groups(whole.cast("bigint"))


def price_groups(price: Column | str) -> list[Column]:
    """A price as three longs, lowest first, for :func:`group_sums`."""
    p = narrow_price(price)
    places = ((p % F.lit(1)) * F.lit(Decimal(10 ** 10))).cast("bigint")
    rest = _div(places, GROUP) + p.cast("bigint") * 10_000
    return [places % GROUP, rest % GROUP, _div(rest, GROUP)]


def group_sums(quantity: list[Column], price: list[Column]) -> list[Column]:
    """Aggregates in plain longs whose results :func:`grouped_parts` joins to the exact sum of products.

    They take the place of :func:`exact_value_sum_aggs` where quantities and
    prices are multiplied many more times than they are split.
    """
    return [F.coalesce(F.sum(sum((q * price[k - i] for i, q in enumerate(quantity) if 0 <= k - i < len(price)), F.lit(0).cast("bigint"))), F.lit(0))
            for k in range(len(quantity) + len(price) - 1)]


def grouped_parts(sums: list[Column]) -> tuple[Column, Column]:
    """``(hi, lo)`` for :func:`round_parts` from the results of :func:`group_sums`."""
    digits, carry = [], F.lit(0).cast("bigint")
    for total in sums[:6]:
        digits.append((total + carry) % GROUP)
        carry = _div(total + carry, GROUP)
    low, high = (a + b * GROUP + c * GROUP ** 2 for a, b, c in (digits[:3], digits[3:]))
    top = (sums[6] + carry).cast("decimal(19,0)") + sums[7].cast("decimal(19,0)") * F.lit(Decimal(GROUP))
    hi = (top.cast("decimal(20,0)") * F.lit(Decimal(10 ** 8))).cast("decimal(37,10)") + (high.cast("decimal(18,0)") * F.lit(ONE_E_10)).cast("decimal(18,10)")
    lo = (low.cast("decimal(18,0)") * F.lit(Decimal("1E-18"))).cast("decimal(18,18)") * F.lit(ONE_E_10)
    return hi.cast("decimal(38,10)"), lo.cast("decimal(38,28)")


def pct_gain(value: Column | str, baseline: Column | str) -> Column:
    """``round((value − baseline) / baseline × 100, 6)`` half away from zero, as ``decimal(38,10)``.

    Null when the baseline is null, zero or negative. Scaling by 100 before
    dividing keeps the quotient exact to the six places kept.
    """
    v = _col(value).cast("decimal(28,10)")
    b = _col(baseline).cast("decimal(28,10)")
    ratio = ((v - b) * F.lit(100)) / b
    return F.when(b > 0, F.round(ratio, 6)).cast("decimal(38,10)")
