"""The secret scan against Python's regular expressions.  All secrets are made up for the tests."""

import random
import re

import pytest

from stockroom.llm.automata import compile_patterns
from stockroom.llm.secrets import RULES, find_secrets, text_spans
from tests.llm.odd_rows import no_documents, odd_documents

PARTS = ["password", "Passwd", "secret", "ToKeN", "api_key", "apikey", "api__key", ":", "=", " ", "  ", '"', "'", "abc", "abcdef",
         "0123456789", "deadbeef", "AKIA", "AKIAIOSFODNN7", "QQQQ", "g", "Z", "é", "\n", "=-._/+", "ghp_" + "a1B2" * 9,
         "eyJhbGci.eyJzdWIi.c2ln", "-----BEGIN RSA PRIVATE KEY-----", "-----BEGIN "]


def expected(text):
    hexes = ("hex", r"[0-9a-f]+", 0, 24)
    rules = [hexes if rule.kind == "hex" else tuple(rule) for rule in RULES]
    return sorted((m.start(), i, m.end()) for i, (_, pattern, group, least) in enumerate(rules)
                  for m in re.finditer(pattern, text) if len(m[group]) >= least)


def test_random_texts():
    scanner, rng = compile_patterns([rule.pattern for rule in RULES]), random.Random(4)
    found = 0
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 25)))
        spans = text_spans(text, scanner, RULES)
        assert spans == expected(text), text
        found += len(spans)
    assert found > 1000


@pytest.mark.parametrize("pattern", ["a+b", "(ab|ba){2,3}", "[a-c]x?[a-c]", "(?i:ab)c*", "a(b|c)*b"])
def test_patterns_match_as_written(pattern):
    scanner, rng = compile_patterns([pattern]), random.Random(5)
    for _ in range(300):
        data = "".join(rng.choices("abcxAB", k=12))
        for _, start, end in scanner.spans(data.encode()):
            assert re.fullmatch(pattern, data[start:end])
        assert bool(scanner.spans(data.encode())) == bool(re.search(pattern, data))


def test_documents(spark):
    docs = spark.createDataFrame([(1, "é token = 'abcdef'"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found == {1: [("assign", 2, 17, "token = 'abcdef")], 2: []}
    assert find_secrets(odd_documents(spark)).count() == 11 and find_secrets(no_documents(spark)).count() == 0
