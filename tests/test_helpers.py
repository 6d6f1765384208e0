"""Helpers behind the scale decisions: size-checked broadcasts and written intermediates."""

from __future__ import annotations

from pyspark.sql import functions as F
from stockroom.operators.sizing import broadcast_if_small, rows_numbered, rows_that_may_have
from stockroom.plans.approx import audit_sample
from stockroom.session import checkpoint_root, materialize


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_when_small(spark):
    small = spark.range(3)
    big = spark.range(10)
    assert _hinted(broadcast_if_small(small, max_rows=5))
    assert not _hinted(broadcast_if_small(big, max_rows=5))


def test_materialize_writes_under_the_checkpoint_folder(spark):
    df = spark.range(7).withColumnRenamed("id", "n")
    out = materialize(df, "helper_check")
    assert sorted(r["n"] for r in out.collect()) == list(range(7))
    root = checkpoint_root(spark).replace("file:", "")
    assert any(root in p for p in out.inputFiles())


def test_rows_are_picked_by_packed_numbers_without_a_shuffle(spark, capsys):
    rows = spark.createDataFrame([(n, str(n)) for n in (-65, -1, 0, 1, 63, 64, 64, 200, 2 ** 62, None)], "n long, text string")
    numbers = spark.createDataFrame([(-65,), (0,), (63,), (64,), (64,), (2 ** 62,), (5,), (None,)], "n long")
    found = rows_numbered(rows, "n", numbers, 100)
    assert sorted(r.n for r in found.collect()) == [-65, 0, 63, 64, 64, 2 ** 62]
    found.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(r.n for r in rows_numbered(rows, "n", numbers, 1).collect()) == [-65, 0, 63, 64, 64, 2 ** 62]


def test_more_ids_than_can_be_broadcast_lose_no_row(spark, capsys):
    rows = spark.range(4000).selectExpr("concat('id', id) AS name", "id AS n")
    ids = rows.where("n % 4 = 0").select("name")
    found = rows_that_may_have(rows, "name", ids, 500)
    numbers = [r.n for r in found.collect()]
    assert len(numbers) == len(set(numbers)) < 2000 and set(range(0, 4000, 4)) <= set(numbers)
    found.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(r.n for r in rows_that_may_have(rows, "name", ids, 1000).collect()) == list(range(0, 4000, 4))


def test_sample_counts_copies_once_and_ranks_no_store_in_one_task(spark, capsys):
    rows = spark.range(1000).selectExpr("id", "if(id < 900, 'A', null) AS store")
    found = audit_sample(rows.union(rows), "store", [F.col("id")], fraction=0.1)
    taken = [tuple(r) for r in found.collect()]
    assert len(set(taken)) == len(taken) == 100 and sum(store is None for _, store in taken) == 10
    found.explain()
    windows = [line for line in capsys.readouterr().out.splitlines() if " Window [" in line]
    assert windows and all("_part" in line for line in windows)
