"""Benchmark passages: planted with edits, and checked by plain edit distance."""

import random

from stockroom.llm.decontamination import find_passages, index_passages, passages_in
from tests.llm.odd_rows import no_documents, odd_documents


def closest(passage, text):
    """Fewest edits between the whole passage and any region of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", rng.choice("abcdefgh "), text[at] + "x"]) + text[at + 1:]
    return text


def test_no_passage_within_the_budget_is_missed():
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choices("aabcdeefgh    ", k=n))
    passages = [(i, prose(rng.randint(12, 200))) for i in range(12)]
    index = index_passages(passages, 12, 0.07)
    texts = [prose(rng.randint(0, 150)) + edited(rng, passages[i % 12][1], rng.randint(0, 12)).upper()
             + prose(rng.randint(0, 150)) for i in range(90)] + ["", "a", passages[3][1][:-9], passages[3][1][9:]]
    found = passages_in(texts, index, 12)
    wanted = {}
    for t, text in enumerate(texts):
        for p, (_, passage) in enumerate(passages):
            if (edits := closest(passage, text.lower())) <= index.budgets[p]:
                wanted[t, p] = edits
    assert {key: region[0] for key, region in found.items()} == wanted and len(wanted) > 40
    for (t, p), (edits, start, end) in found.items():
        assert closest(passages[p][1], texts[t][start:end].lower()) == edits


def test_cut_passages_belong_to_their_own_text():
    passage = "What is the capital of the country that borders both seas?"
    index = index_passages([(7, passage)], 12, 0.07)
    for cut in (1, 2, 3):
        for own in (passage[cut:], passage[cut:] + " and more", passage[:-cut]):
            found = passages_in(["a clean text", own, "another clean text"], index, 12)
            assert found == {(1, 0): (cut, 0, len(passage) - cut)}


def test_documents(spark):
    passage = "What is the capital of the country that borders both seas?"
    items = spark.createDataFrame([(7, passage), (8, passage), (9, None), (10, "short"), (11, "another question, not asked")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "so: " + passage.upper() + " yes"), (2, None), (3, "nothing"), (4, passage[:30])],
                                 "doc_id long, text string")
    for block_chars in (1_000_000, 20):
        assert [tuple(r) for r in find_passages(docs, items, block_chars=block_chars).collect()] == [
            (1, 7, 4, 4 + len(passage), 0)]
    assert find_passages(odd_documents(spark), items).count() == 0
    assert find_passages(no_documents(spark), items).count() == 0
    assert find_passages(docs, items.limit(0)).count() == 0


def test_only_scans_start_python_workers(spark):
    """Rows made from Python objects would need workers of their own, beside those of the scan."""
    docs = spark.range(3).selectExpr("id as doc_id", "'some text of a document' as text")
    items = spark.range(1).selectExpr("id as item_id", "'text of a document' as text")
    found = find_passages(docs, items)
    assert "ExistingRDD" not in found._jdf.queryExecution().toString()
    assert found.count() == 3
