import random

import pytest
from pyspark.sql import functions as F

from courtside.operators import paging


@pytest.fixture(scope="module")
def items(spark):
    """Two large groups, a small one and rows without a group."""
    draw = random.Random(2)
    rows = [(draw.choice(["a"] * 5 + ["b"] * 5 + ["c", None]), draw.choice("xyz"), i) for i in range(5000)]
    return rows, spark.createDataFrame(rows, "kind string, word string, id int").repartition(7)


def test_positions_count_on_through_all_ranges(items):
    rows, df = items
    got = paging.numbered(df, [F.desc("word"), F.asc("id")], "kind").collect()
    want = set()
    for kind in ("a", "b", "c", None):
        of = sorted((r for r in rows if r[0] == kind), key=lambda r: (-ord(r[1]), r[2]))
        want |= {(*r, i, len(of)) for i, r in enumerate(of, 1)}
    assert len(got) == len(rows) and set(map(tuple, got)) == want


@pytest.mark.parametrize("first_rows", [paging.FIRST_ROWS, 0])
def test_pages_are_the_same_near_the_start_and_far_on(items, monkeypatch, first_rows):
    monkeypatch.setattr(paging, "FIRST_ROWS", first_rows)
    rows, df = items
    order = [F.asc("word"), F.desc("id")]
    want = sorted(rows, key=lambda r: (r[1], -r[2]))
    for page, limit in ((1, 7), (714, 7), (715, 7), (716, 7), (2, 4000)):
        got = paging.paginate(df, order, page, limit).orderBy("position").collect()
        assert [(r.id, r.position, r.total, r.total_pages) for r in got] == [
            (r[2], i, 5000, -(-5000 // limit)) for i, r in enumerate(want, 1) if (page - 1) * limit < i <= page * limit]
    with pytest.raises(ValueError):
        paging.paginate(df, order, 0, 1)
