"""Intermediate tables go at the end of a run, its results stay."""

import os

import corpus_pipeline
from citypulse.llm.storage import shared_folder


def test_pipeline_leaves_only_its_stages(spark, sf001):
    folder = shared_folder(spark).removeprefix("file:")
    before, tables = set(os.listdir(folder)), {t.name for t in spark.catalog.listTables()}
    tokens = corpus_pipeline.run(spark, sf001)
    made = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert made == {name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES}
    assert {t.name for t in spark.catalog.listTables()} == tables
    assert tokens.count() > 0
