"""Validation against a plain-Python model of the rule chain."""

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldhouse.operators import quality as q
from fieldhouse.specs import BATTING, BATTING_SCHEMA
from tests.builders import batting

NAMES = BATTING_SCHEMA.fieldNames()
KEYS = ("playerID", "yearID", "stint")

# Small made-up domains so that keys repeat and nulls are common.
row = st.fixed_dictionaries({
    "playerID": st.sampled_from([None, "a", "b", " a", "A"]),
    "yearID": st.sampled_from([None, 1799, 1800, 2000, 2100, 2101]),
    "stint": st.sampled_from([None, 1, 2]),
    "teamID": st.sampled_from([None, "T1", "t1", ""]),
    "AB": st.sampled_from([None, -1, 0, 5]),
    "H": st.sampled_from([None, -1, 0, 3]),
    "HR": st.sampled_from([None, -1, 0, 1]),
    "G": st.sampled_from([None, 1, 2]),
    "lgID": st.sampled_from([None, "AL", "NL"]),
})


def passes(r) -> bool:
    if r["playerID"] is None or r["yearID"] is None or r["teamID"] is None:
        return False
    if not 1800 <= r["yearID"] <= 2100:
        return False
    return all(r[c] is not None and r[c] >= 0 for c in ("AB", "H", "HR"))


def order(r):
    """Ascending by the non-key columns in schema order, nulls first."""
    return tuple((0,) if r.get(c) is None else (1, r[c]) for c in NAMES if c not in KEYS)


def model(rows):
    best = {}
    for r in filter(passes, rows):
        k = tuple(r[c] for c in KEYS)
        if k not in best or order(r) < order(best[k]):
            best[k] = r
    return sorted((tuple(r.get(c) for c in NAMES) for r in best.values()), key=str)


@settings(max_examples=12, deadline=None)
@given(st.lists(row, max_size=40))
def test_validate_matches_model(spark, rows):
    got = sorted((tuple(r) for r in q.validate(batting(spark, rows), BATTING).collect()), key=str)
    assert got == model(rows)
    summary = q.quality_summary(batting(spark, rows), BATTING).first()
    assert (summary.rows_read, summary.rows_clean) == (len(rows), len(model(rows)))
