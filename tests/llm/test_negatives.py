"""Hard negatives against a comparison of all vectors."""

import numpy as np

from fieldhouse.llm.jobs import prepare_workers
from fieldhouse.llm.negatives import Cells, hard_negatives

SCHEMA = "vec_id bigint, label int, vector array<bigint>, id string, width int"


def expected(rows, anchors):
    found = set()
    for a, label, vector in anchors:
        scored = sorted(
            (-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != a and len(v) == len(vector)
        )
        for own, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * own >= 100 * s[0] >= 100 * own][:5]
            found |= {(a, positive, rank, i, -own, -score) for rank, (score, i, _) in enumerate(near, 1)}
    return found


def mined(spark, rows, anchors):
    prepare_workers(spark)
    frame = spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA).repartition(3)
    asked = spark.createDataFrame([(*r, "x", 3) for r in anchors], SCHEMA)
    return [tuple(r) for r in hard_negatives(frame, asked).collect()]


def test_equals_comparison_of_all(spark):
    random = np.random.default_rng(1)
    centres = random.normal(0, 40, (9, 6))
    rows = [(i, int(random.integers(4)), np.rint(centres[i % 9] + random.normal(0, 9, 6)).astype(int).tolist()) for i in range(900)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(300)]  # one very common vector: ties
    rows += [(2000, 0, [1, 2]), (2001, 0, [2, 2]), (2002, 1, [1, 2]), (2003, 1, [0] * 6), (2004, 0, [2**40] * 6)]
    anchors = rows[::60] + rows[-5:]
    found = mined(spark, rows, anchors)
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, anchors)


def test_incomplete_rows_take_no_part(spark):
    rows = [(1, 0, [5, 5]), (2, 0, [4, 4]), (3, 1, [4, 4]), (4, 1, [9, 9]), (5, None, [4, 4]), (6, 1, None), (7, 1, [None, 4]), (None, 1, [4, 4])]
    assert mined(spark, rows, rows[:1] * 2 + rows[4:]) == [(1, 2, 1, 3, 40, 40)]
    assert mined(spark, rows[:1], rows[:1]) == mined(spark, [], rows[:1]) == mined(spark, rows, []) == []


def test_cells_are_bounded_and_complete():
    random = np.random.default_rng(2)
    vectors = random.integers(-90, 90, (5000, 7))
    cells, anchor = Cells(np.arange(5000), np.zeros(5000), vectors), vectors[0].astype(float)
    bounds, seen = [], 0
    for bound, rows in cells.falling(anchor):
        assert cells.scores(rows, anchor).max() <= bound
        bounds.append(bound)
        seen += rows.stop - rows.start
    assert seen == 5000 and bounds == sorted(bounds, reverse=True)
