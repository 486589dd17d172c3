from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldhouse.functions.rounding import round_ratio


def _half_up(n: int, d: int, places: int) -> float:
    q = Fraction(n, d) * 10**places
    sign = -1 if q < 0 else 1
    k = int(abs(q) + Fraction(1, 2))
    return sign * k / 10**places


def _half_even(n: int, d: int, places: int) -> float:
    return round(Fraction(n, d), places).__float__()


pairs = st.lists(
    st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
    min_size=1, max_size=60,
)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_round_ratio_matches_exact_arithmetic(spark, rows):
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = df.select(
        "n", "d", round_ratio(df.n, df.d, 3).alias("up"), round_ratio(df.n, df.d, 1, half_even=True).alias("even")
    ).collect()
    for r in got:
        assert r.up == _half_up(r.n, r.d, 3)
        assert r.even == _half_even(r.n, r.d, 1)


def test_ties_and_nulls(spark):
    df = spark.createDataFrame([(201, 400), (625, 10000), (1, 0), (None, 3), (-201, 400)], "n bigint, d bigint")
    rows = df.select(round_ratio(df.n, df.d, 3).alias("up"),
                     round_ratio(df.n * 100, df.d, 1, half_even=True).alias("even")).collect()
    assert [r.up for r in rows] == [0.503, 0.063, None, None, -0.503]
    assert rows[1].even == 6.2
