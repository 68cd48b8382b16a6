"""Exact decimal helpers and the bucketed dense rank against plain Python."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, getcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_value, exact_value_sum_aggs, pct_gain, round_parts
from ledgerlake.operators.ranking import dense_rank_desc

getcontext().prec = 80
TEN = Decimal("1e-10")

quantities = st.decimals(min_value=Decimal("-1e12"), max_value=Decimal("1e12"), places=18, allow_nan=False,
                         allow_infinity=False)
prices = st.decimals(min_value=Decimal("-1e6"), max_value=Decimal("1e6"), places=10, allow_nan=False,
                     allow_infinity=False)
values = st.decimals(min_value=Decimal("-1e12"), max_value=Decimal("1e12"), places=10, allow_nan=False,
                     allow_infinity=False)


def rounded(x: Decimal, places: Decimal) -> Decimal:
    return x.quantize(places, rounding=ROUND_HALF_UP)


SLOW = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(st.integers(0, 5), quantities, prices), min_size=1, max_size=40))
def test_sum_of_products_is_exact(spark, rows):
    df = spark.createDataFrame(rows, "k int, q decimal(38,18), p decimal(38,10)")
    hi, lo = exact_value_sum_aggs("q", "p")
    got = {r.k: r.v for r in df.groupBy("k").agg(hi, lo)
           .select("k", round_parts(F.col("_hi"), F.col("_lo")).alias("v")).collect()}
    want = {}
    for k, q, p in rows:
        want[k] = want.get(k, Decimal(0)) + q * p
    assert got == {k: rounded(v, TEN) for k, v in want.items()}


@SLOW
@given(st.lists(st.tuples(quantities, prices), min_size=1, max_size=40))
def test_single_products_round_half_away_from_zero(spark, rows):
    df = spark.createDataFrame(rows, "q decimal(38,18), p decimal(38,10)")
    got = [r.v for r in df.select(exact_value("q", "p").alias("v")).collect()]
    assert got == [rounded(q * p, TEN) for q, p in rows]


def test_ties_round_by_the_sign_of_the_total(spark):
    # 0.5 * 0.0000000001 has a tie at the eleventh place; so does its negation.
    rows = [(Decimal("0.5"), Decimal("0.0000000001")), (Decimal("-0.5"), Decimal("0.0000000001")),
            (Decimal("1.5"), Decimal("-0.0000000001")), (Decimal("0.123456789012345678"), Decimal("60000.1234567891"))]
    df = spark.createDataFrame(rows, "q decimal(38,18), p decimal(38,10)")
    got = [r.v for r in df.select(exact_value("q", "p").alias("v")).collect()]
    assert got == [Decimal("0.0000000001"), Decimal("-0.0000000001"), Decimal("-0.0000000002"),
                   Decimal("7407.4225823195")]


@SLOW
@given(st.lists(st.tuples(values, values), min_size=1, max_size=40))
def test_gain_is_exact_to_six_places(spark, rows):
    df = spark.createDataFrame(rows, "v decimal(38,10), b decimal(38,10)")
    got = [r.g for r in df.select(pct_gain("v", "b").alias("g")).collect()]
    want = [rounded((v - b) / b * 100, Decimal("1e-6")) if b > 0 else None for v, b in rows]
    assert got == want


@SLOW
@given(st.lists(st.integers(-20, 20), min_size=1, max_size=200), st.integers(1, 9))
def test_bucketed_dense_rank_equals_dense_rank(spark, xs, buckets):
    df = spark.createDataFrame([(i, Decimal(x) / 4) for i, x in enumerate(xs)], "i int, v decimal(38,10)")
    got = {r.i: r.rank for r in dense_rank_desc(df, "v", buckets=buckets).collect()}
    distinct = sorted({Decimal(x) / 4 for x in xs}, reverse=True)
    assert got == {i: distinct.index(Decimal(x) / 4) + 1 for i, x in enumerate(xs)}


def test_many_fractional_trades_sum_exactly(spark):
    from pyspark.sql import functions as F
    from ledgerlake.functions.money import exact_value_sum_aggs, round_parts
    rows = spark.range(400_000).select(F.lit("0.9").cast("decimal(38,18)").alias("q"), F.lit("60000").cast("decimal(38,10)").alias("p"))
    total = rows.agg(*exact_value_sum_aggs("q", "p")).select(round_parts(F.col("_hi"), F.col("_lo"))).first()[0]
    assert total == 400_000 * 54_000


def test_long_amount_is_negated_exactly(spark):
    from decimal import Decimal
    from pyspark.sql import functions as F
    from ledgerlake.functions.ledger import signed_amount
    text = "12345678901234567.123456789012345678"
    row = spark.range(1).select(F.lit("SELL").alias("tx_type"), F.lit(text).cast("decimal(38,18)").alias("amount"))
    assert row.select(signed_amount()).first()[0] == Decimal("-" + text)


def test_line_break_after_amount_is_invalid(spark):
    from pyspark.sql import functions as F
    from ledgerlake.functions.validation import parsed_amount
    assert spark.range(1).select(parsed_amount(F.lit("1.5\n"))).first()[0] is None


def test_dense_rank_within_groups_that_span_ranges(spark):
    rows = [(g, k, None if k % 50 == 7 else Decimal(k * k % 83)) for g in ("a", "b", "c") for k in range(200)]
    df = spark.createDataFrame(rows, "g string, k int, v decimal(38,10)")
    got = {(r.g, r.k): r.rank for r in dense_rank_desc(df, "v", buckets=7, within=("g",)).collect()}
    distinct = sorted({v for _, _, v in rows if v is not None}, reverse=True)
    assert got == {(g, k): None if v is None else distinct.index(v) + 1 for g, k, v in rows}


def test_sums_in_groups_of_digits_are_exact(spark):
    from ledgerlake.functions.money import group_sums, grouped_parts, price_groups, quantity_groups
    rows = [("a", "999999999999999.999999999999999999", "99999999.9999999999"), ("a", "-999999999999999.999999999999999998", "99999999.9999999999"),
            ("b", "0.5", "0.0000000001"), ("c", "-0.5", "0.0000000001"), ("d", "-1234567.000000000000000001", "987654321.0123456789"),
            ("d", "7", None), ("e", "7", None), ("f", "1", "0.0000000001"), ("f", "-0.5", "0.0000000001")]
    df = spark.createDataFrame([(k, Decimal(q), p and Decimal(p)) for k, q, p in rows], "k string, q decimal(38,18), p decimal(38,10)")
    sums = df.groupBy("k").agg(*(s.alias(f"s{n}") for n, s in enumerate(group_sums(quantity_groups("q"), price_groups("p")))))
    got = {r.k: r.v for r in sums.select("k", round_parts(*grouped_parts([F.col(f"s{n}") for n in range(8)])).alias("v")).collect()}
    exact = {k: sum((Decimal(q) * Decimal(p or 0) for key, q, p in rows if key == k), Decimal(0)) for k in got}
    assert got == {k: v.quantize(TEN, ROUND_HALF_UP) for k, v in exact.items()}
