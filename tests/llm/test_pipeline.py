"""The corpus pipeline: what every stage keeps."""

import os

import corpus_pipeline
from tests.conftest import data_root
from tests.llm.odd_rows import no_documents, odd_documents


def test_odd_rows(spark):
    tables = os.path.join(data_root(), "sf0.001")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, odd_documents(spark), tables)
        # Two documents have a copy, one of them two.
        assert found.count() >= {"near duplicates": 8, "mixing": 1}.get(name, 9), name
        assert stage(spark, no_documents(spark), tables).count() == 0, name


def test_mix_takes_each_row_by_its_own_count(spark):
    docs = spark.createDataFrame([(None, "a b", "x")] * 10 + [(1, "a b", "x")] * 10 + [(2, "a b", "y")] * 20,
                                 "doc_id long, text string, source string")
    # 80 words at 5 to 2: 57.1 and 22.9.
    found = corpus_pipeline.mix_by_source(spark, docs, "").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in found} == {"x": 29, "y": 11}


def test_one_row_of_each_group_stays(spark):
    same, other = "one two three four five six", "quite another text that stands alone"
    docs = spark.createDataFrame([(3, same), (3, same), (4, same), (4, other), (None, same), (None, other[:-1])],
                                 "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=str) == [(3, same), (4, other), (None, other[:-1])]


def test_leaks_are_dropped_row_by_row(spark):
    tables = os.path.join(data_root(), "sf0.001")
    passage = spark.read.parquet(f"{tables}/benchmark.parquet").where("length(text) > 80").first().text
    docs = spark.createDataFrame([(None, passage), (1, passage), (1, "a clean text"), (None, "another clean text")],
                                 "doc_id long, text string")
    found = corpus_pipeline.drop_benchmark_leaks(spark, docs, tables).collect()
    assert sorted(row.text for row in found) == ["a clean text", "another clean text"]
