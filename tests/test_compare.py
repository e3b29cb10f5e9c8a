"""Comparison of two tables by the hashes of their ranges, against a plain comparison."""

import random

import pytest

from rowmirror.operators.compare import differing_ranges, differing_rows

TABLE = "id bigint, part string, a int, b string, c double"


def made_tables(seed, changes):
    """Two tables made up for this test, the second with some rows changed, removed and added."""
    draw = random.Random(seed)
    rows = {(n, draw.choice("xy")): (draw.choice([None, n]), draw.choice([None, "", "t"]), draw.choice([None, 0.0, n / 7])) for n in range(2000)}
    other = dict(rows)
    for key in draw.sample(sorted(rows), changes):
        a, b, c = rows[key]
        other[key] = draw.choice([(5, b, c), (a, None if b == "" else "", c), (None, b, 1.5)])
    for key in draw.sample(sorted(rows), changes):
        del other[key]
    other.update({(-n, "z"): (None, None, None) for n in range(changes)})
    return rows, other


@pytest.mark.parametrize("levels", [(2,), (12, 24)])
@pytest.mark.parametrize("changes", [0, 1, 40])
def test_differing_rows_equal_plain_comparison(spark, levels, changes):
    one, two = made_tables(changes, changes)
    left, right = (spark.createDataFrame([(*k, *v) for k, v in rows.items()], TABLE) for rows in (one, two))
    expected = {}
    for key in one.keys() | two.keys():
        if key not in two or key not in one:
            expected[key] = ("extra" if key in one else "missing", [])
        elif names := [n for n, x, y in zip("abc", one[key], two[key]) if x != y]:
            expected[key] = ("changed", names)
    found = differing_rows(left, right, ["id", "part"], levels).collect()
    assert len(found) == len(expected) and {(r["id"], r["part"]): (r["kind"], r["columns"]) for r in found} == expected


def test_only_rows_of_differing_ranges_are_left(spark):
    one, two = made_tables(1, 3)
    left, right = (spark.createDataFrame([(*k, *v) for k, v in rows.items()], TABLE) for rows in (one, two))
    assert sum(side.count() for side in differing_ranges(left, right, ["id", "part"])) < 20


def test_swapped_nulls_and_repeated_rows_differ(spark):
    table = lambda *rows: spark.createDataFrame(rows, "id int, a string, b string")
    kept = lambda *tables: [side.count() for side in differing_ranges(*tables, ["id"])]
    assert kept(table((1, None, "x")), table((1, "x", None))) == [1, 1]
    assert kept(table((1, "x", "y"), (1, "x", "y")), table((1, "x", "y"))) == [2, 1]
    assert kept(table((None, "x", "y")), table((None, "x", "y"))) == [0, 0]
