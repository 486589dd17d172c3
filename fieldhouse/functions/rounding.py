"""Exact rounding of ratios.

Reports round ratios such as hits per at-bat or a share of spend. Rounding a
quotient that was itself already rounded (a double, or a decimal cut to six
places) can flip a result that lies just beside a tie. These helpers round
the exact ratio ``num / den`` instead: the numerator is scaled, split into a
whole quotient and an exact remainder, and the remainder decides the last
digit. Everything stays in JVM-side decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,6)"


def round_ratio(num: Column, den: Column, places: int, half_even: bool = False) -> Column:
    """``num / den`` rounded to ``places`` decimals, as a double.

    Ties round away from zero (SQL ``ROUND``) or, with ``half_even``, to the
    even neighbour (``BROUND``). Null when either side is null or ``den`` is 0.
    ``num`` and ``den`` may be integral or decimal columns.
    """
    x = num.cast(_WIDE) * F.lit(10**places).cast("decimal(20,0)")
    d = den.cast(_WIDE)
    rem = x % d
    whole = ((x - rem) / d).cast("decimal(38,0)")
    step = F.when((x < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    twice = F.abs(rem) * 2
    if half_even:
        bump = F.when(twice > F.abs(d), step).when(
            (twice == F.abs(d)) & (whole % 2 != 0), step
        ).otherwise(F.lit(0))
    else:
        bump = F.when(twice >= F.abs(d), step).otherwise(F.lit(0))
    rounded = (whole + bump).cast("double") / F.lit(float(10**places))
    return F.when(d.isNull() | (d == 0) | x.isNull(), F.lit(None).cast("double")).otherwise(rounded)


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double; null when ``den`` is null or 0."""
    d = den.cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / d
    )
