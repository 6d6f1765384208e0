"""Merkle proofs against trees built in plain Python."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from stockroom.llm.merkle import folded, proof_digest, prove_records, record_digest
from tests.llm.odd_rows import no_documents, odd_documents


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    yield nodes
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        yield nodes


def siblings(tree, at):
    for nodes in tree[:-1]:
        start = at - at % 16
        yield "".join(nodes[start:at]), "".join(nodes[at + 1:start + 16])
        at //= 16


def expected(records):
    """Leaf, root of the group, root and proof of each (group, id, leaf)."""
    groups = defaultdict(list)
    for group, name, leaf in records:
        groups[group].append((name is not None, name or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [list(levels([leaf for _, _, leaf in sorted(groups[name])])) for name in names]
    top = list(levels([tree[-1][0] for tree in trees]))
    for number, tree in enumerate(trees):
        for at, leaf in enumerate(tree[0]):
            yield leaf, tree[-1][0], top[-1][0], [*siblings(tree, at), *siblings(top, number)]


def test_trees_of_all_heights(spark):
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "é": 256, "z": 257, "\U0001f600": 4097} | {f"s{i}": 1 for i in range(20)}
    records = [(group, i * 7 % 5003, digest(f"{group}{i}")) for group, size in sizes.items() for i in range(size)]
    frame = spark.createDataFrame(records, "source string, doc_id long, leaf string").withColumn("TREE", F.lit(1))
    proved = prove_records(frame.repartition(5), "source", "doc_id", "leaf")
    assert proved.columns == ["source", "doc_id", "leaf", "TREE", "subroot", "root", "proof"]
    found = proved.select("leaf", "subroot", "root", "proof", folded(F.col("leaf"), F.col("proof")).alias("folded"),
                          proof_digest(F.col("proof")).alias("siblings")).collect()
    assert all(row.folded == row.root for row in found)
    want = list(expected(records))
    assert sorted((row.leaf, row.subroot, row.root, [tuple(p) for p in row.proof]) for row in found) == sorted(want)
    assert {row.siblings for row in found} == {digest("".join(map("".join, proof))) for *_, proof in want}


def test_an_altered_record_misses_the_root(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "id long, text string").withColumn("g", F.lit("a"))
    proved = prove_records(docs.withColumn("leaf", record_digest(F.col("id"), F.col("text"))), "g", "id", "leaf")
    altered = record_digest(F.col("id"), F.when(F.col("id") % 8 == 0, F.upper("text")).otherwise(F.col("text")))
    wrong = proved.where(folded(altered, F.col("proof")) != F.col("root"))
    assert sorted(row.id for row in wrong.select("id").collect()) == [0, 8, 16, 24, 32]


def test_odd_and_missing_rows(spark):
    def prove(docs):
        return prove_records(docs.withColumn("leaf", record_digest(*(F.col(c) for c in docs.columns))),
                             "source", "doc_id", "leaf")

    records = [(r.source, r.doc_id, r.leaf, r.root) for r in prove(odd_documents(spark)).collect()]
    assert len(records) == odd_documents(spark).count()
    assert {root for *_, root in records} == {root for _, _, root, _ in expected([r[:3] for r in records])}
    assert prove(no_documents(spark)).count() == 0


def test_records_with_moved_borders_differ(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("-", None), (None, "-"), ("", None), (None, None), ("é", "")],
                                 "x string, y string").select(record_digest(F.col("x"), F.col("y")).alias("d"))
    assert rows.distinct().count() == 7
    assert rows.collect()[6].d == digest("2:é0:")
