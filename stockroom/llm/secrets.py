"""Finding credentials in documents."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.automata import Scanner, compile_patterns
from stockroom.llm.frames import pick


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the least length of one of the pattern's groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    # A credential assigned to a telling name.
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),  # cloud access key ids
    Rule("hex", r"[0-9a-f]{24,}"),  # long hexadecimal keys
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),  # tokens of a code host
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),  # signed web tokens
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")


def text_spans(text: str, scanner: Scanner, rules: Sequence[Rule]) -> list[tuple[int, int, int]]:
    """Start, rule number and end of each secret in ``text``, in code points and in this order."""
    data = text.encode()
    found, before, chars = [], 0, 0
    for number, start, end in sorted(scanner.spans(data), key=lambda span: span[1]):
        rule, match = rules[number], data[start:end].decode()
        chars, before = chars + len(data[before:start].decode()), start
        if len(re.fullmatch(rule.pattern, match)[rule.group] if rule.group else match) >= rule.least:
            found.append((chars, number, chars + end - start))
    return sorted(found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """The id of every row and ``secrets``: kind, start, end (exclusive) and text of each secret.

    All rules are compiled into one automaton, which reads each byte of a text once.
    Matches of one rule do not overlap; those too short for the rule are dropped
    after they have been matched.  Places count code points; secrets are
    ordered by start, then as their rules are listed.  Null and empty texts hold
    none.  Other columns are ignored.
    """
    scanner = compile_patterns([rule.pattern for rule in rules])
    docs = pick(docs, id=id_col, text=text_col)
    secret = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                found.append([{"kind": rules[number].kind, "start": start, "end": end, "text": text[start:end]}
                              for start, number, end in text_spans(text, scanner, rules)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(secret))],
                                             names=["id", "secrets"])

    return docs.mapInArrow(scan, f"id {docs.schema['id'].dataType.simpleString()}, "
                                 "secrets array<struct<kind:string,start:int,end:int,text:string>>"
                           ).withColumnRenamed("id", id_col)


def run_secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    places = lambda secrets: F.array_join(F.transform(
        secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(places(of(*BASE_KINDS)), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
