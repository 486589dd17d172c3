"""Text fragments for the reference SQL kept beside each job.

The jobs are checked against independent SQL run by an embedded SQL engine
(DuckDB dialect) over the same tables. These helpers spell out, in that
dialect, the rules several of those statements share: missing-value tokens,
tag presence, and exact rounding of a ratio of integers.
"""

from __future__ import annotations

from fieldhouse.functions.text import NA_TOKENS

NA_LIST = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS) + ")"

# Unicode white space, the same set a Java (?U)\s matches.
WHITE_SPACE = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}"
)


def na_null(col: str) -> str:
    return f"CASE WHEN {col} IN {NA_LIST} THEN NULL ELSE {col} END"


def present(col: str) -> str:
    return f"coalesce({col} NOT IN {NA_LIST} AND regexp_matches({col}, '[^{WHITE_SPACE}]'), false)"


LEDGER_CTE = f"""ledger AS (
    SELECT date,
           {na_null('service')} AS service,
           {na_null('usage_type')} AS usage_type,
           amount,
           {na_null('App')} AS App,
           {na_null('Env')} AS Env,
           {na_null('Owner')} AS Owner,
           {na_null('CostCenter')} AS CostCenter,
           {na_null('resource_id')} AS resource_id,
           exported_at,
           CAST(date_trunc('month', date) AS DATE) AS month
    FROM billing_lines
)"""


def unscaled(money: str) -> str:
    """A DECIMAL(.., 6) amount as an exact integer count of millionths."""
    return f"CAST(({money}) * 1000000 AS HUGEINT)"


def half_even(num: str, den: str, places: int) -> str:
    """``num / den`` (integer expressions) rounded half to even, as DOUBLE."""
    s = 10**places
    x, d = f"(({num}) * {s})", f"({den})"
    q, r = f"({x} // {d})", f"({x} % {d})"
    bump = (
        f"CASE WHEN 2 * abs({r}) > abs({d}) THEN sign({x}) * sign({d}) "
        f"WHEN 2 * abs({r}) = abs({d}) AND {q} % 2 <> 0 THEN sign({x}) * sign({d}) ELSE 0 END"
    )
    return (
        f"CASE WHEN {d} IS NULL OR {d} = 0 OR {x} IS NULL THEN NULL "
        f"ELSE CAST({q} + {bump} AS DOUBLE) / {s} END"
    )


def half_up(num: str, den: str, places: int) -> str:
    """``num / den`` (integer expressions) rounded half away from zero, as DOUBLE."""
    s = 10**places
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (
        f"CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL "
        f"ELSE CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {s} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {s} END"
    )
