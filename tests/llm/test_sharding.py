"""Sharding: whole groups, gapless slots and balanced sizes."""

import random
from collections import defaultdict

from stockroom.llm.sharding import longest_first, shard_by_size, with_shard
from tests.llm.odd_rows import no_documents, odd_documents


def test_longest_first_fills_the_least_loaded_shard():
    placed = longest_first([(7, ("a",)), (6, ("b",)), (5, ("c",)), (4, ("d",)), (3, ("e",))], 2)
    assert placed == {("a",): 0, ("b",): 1, ("c",): 1, ("d",): 0, ("e",): 0}


def test_sizes_groups_and_slots(spark):
    rng = random.Random(2)
    texts = ["x" * rng.randint(0, 300) + "é" * (i % 3) for i in range(150)]
    docs = [(i, rng.choice(texts)) for i in range(900)]
    for bundles in (8192, 40):  # groups scheduled one by one, and mostly in bundles
        rows = shard_by_size(spark.createDataFrame(docs, "doc_id long, text string"), bundles=bundles).collect()
        assert {r.doc_id: r.size for r in rows} == {i: len(t.encode()) + 1 for i, t in docs}
        text, shards, loads, slots = dict(docs), defaultdict(set), defaultdict(int), defaultdict(list)
        for r in rows:
            shards[text[r.doc_id]].add(r.shard)
            loads[r.shard] += r.size
            slots[r.shard].append(r.slot)
        assert all(len(s) == 1 for s in shards.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert len(loads) == 8 and max(loads.values()) < min(loads.values()) * (1.05 if bundles == 8192 else 1.6)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert shard_by_size(docs).count() == docs.count()
    sharded = with_shard(docs)
    assert sharded.count() == docs.count() and sharded.where("shard is null").count() == 0
    assert sorted(sharded.columns) == sorted(docs.columns)
    assert shard_by_size(no_documents(spark)).count() == 0 and with_shard(no_documents(spark)).count() == 0
