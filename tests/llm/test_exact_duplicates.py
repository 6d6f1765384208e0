"""Groups of equal texts against a plain grouping."""

import hashlib
from collections import Counter, defaultdict

import pytest

from stockroom.llm.exact_duplicates import group_equal_texts
from tests.llm.odd_rows import no_documents, odd_documents

COPIES = ("made up for the test: one text that fills several partitions " * 20).strip()


def expected(rows, largest):
    groups = defaultdict(list)
    for number, text in rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(number)
    out = Counter()
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = (max(known) if largest else min(known)) if known else None
        for i, number in enumerate(sorted(ids, key=lambda n: n != keep)):
            out[number, keep, len(ids), i == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("largest", [False, True])
def test_groups_equal_a_plain_grouping(spark, largest):
    rows = [(i, text, i) for i, text in enumerate(
        [COPIES, "Ähre", "ähre", "ÄHRE", None, "", "a", "A", "a ", "b" * 100_000, "B" * 100_000] + [COPIES.upper()] * 300)]
    rows += [(7, "a", 0), (None, "a", 0), (None, "alone", 0), (None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, TEXT_SHA256 int").repartition(7)
    found = group_equal_texts(docs, keep_largest=largest)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert Counter(map(tuple, found.collect())) == expected([row[:2] for row in rows], largest)


def test_odd_and_missing_rows(spark):
    docs = odd_documents(spark)
    rows = [(row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()]
    assert Counter(map(tuple, group_equal_texts(docs).collect())) == expected(rows, False)
    assert group_equal_texts(no_documents(spark)).count() == 0
