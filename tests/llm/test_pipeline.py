"""The whole pipeline on the smallest staged tables."""

import random

import corpus_pipeline
from boletim.llm.workspace import Workspace
from tests.conftest import data_root
from tests.llm.conftest import prose


def test_each_stage_narrows_the_documents(spark):
    source = f"{data_root()}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    work, before = Workspace(spark, "stages"), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = work.keep(stage(spark, before, source))
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= before.count()
        before = after
    pieces = corpus_pipeline.STAGES[-1][1](spark, before, source)
    assert pieces.select("doc_id").distinct().count() == before.count()


def test_repeated_rows_are_kept_once(spark, documents):
    r = random.Random(7)
    once = documents([prose(r, 60) for _ in range(5)])
    work, rows = Workspace(spark, "repeated-rows"), once.union(once).union(once.where("doc_id < 2"))
    for stage in (corpus_pipeline.one_of_each, corpus_pipeline.first_passages):
        rows = work.keep(stage(spark, rows, ""))
        assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, once.collect()))
