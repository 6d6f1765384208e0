"""Feed corrections as multisets, and database loads whose parts are written again.  The rows are made up for the tests."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from stockroom.plans.feed_corrections import feed_corrections, write_corrections

URL = "jdbc:derby:memory:stockroom_tests;create=true"


def test_corrections_count_repeats(spark, workdir):
    frame = lambda rows: spark.createDataFrame(rows, "a string, b int")
    old, new = [("x", 1)] * 3 + [("y", None), (None, 2)], [("x", 1), ("y", None), ("z", 3), ("z", 3)]
    found = feed_corrections({"f": frame(old), "g": frame([])}, {"f": frame(new), "g": frame([(" ", 1)])})
    assert sorted(map(tuple, found.collect())) == [
        ("f", "\t2", "withdrawn", 1), ("f", "x\t1", "withdrawn", 2), ("f", "z\t3", "added", 2), ("g", " \t1", "added", 1)]
    write_corrections(found, {"f": frame(new)}, workdir)
    lines = [row.value for row in spark.read.text(f"{workdir}/f/withdrawn").collect()]
    assert Counter(line for line in lines if line != "a\tb") == {"x\t1": 2, "\t2": 1}
