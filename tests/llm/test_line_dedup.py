"""Line deduplication against a plain version of its rule."""

import random
from collections import defaultdict

from stockroom.llm.line_dedup import drop_shared_lines
from tests.llm.odd_rows import no_documents, odd_documents

SPACES = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def expected(docs, min_docs=2):
    holders = defaultdict(set)
    for name, text in docs:
        for line in (text or "").split("\n"):
            if len(key_of(line)) >= 10:
                holders[key_of(line)].add(name)
    for name, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders[key_of(line)]) < min_docs or min(holders[key_of(line)]) == name]
        yield name, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_random_documents(spark):
    rng = random.Random(1)
    lines = ["short", "", "ten chars!", "TEN CHARS! ", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", "\tsome longer line\r", "some longer line",
             " some longer line", "another line of text", "Another Line of Text"]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 7))) if i % 9 else None) for i in range(80)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, drop_shared_lines(frame).collect())) == sorted(expected(docs))
    assert sorted(map(tuple, drop_shared_lines(frame, min_docs=20).collect())) == sorted(expected(docs, 20))


def test_odd_rows(spark):
    found = sorted(map(tuple, drop_shared_lines(odd_documents(spark)).select("doc_id", "n_lines", "n_dropped").collect()),
                   key=str)
    assert (1, 1, 0) in found and (None, 1, 0) in found and found.count((5, 3, 0)) == 2
    assert (6, 1, 1) in found and (9, 1, 1) in found
    assert len(found) == 11
    assert drop_shared_lines(no_documents(spark)).count() == 0
