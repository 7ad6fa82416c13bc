"""The stages from raw documents to tokens, each on what the one before kept."""

from __future__ import annotations

import corpus_pipeline
from deskcrm.llm import simhash
from deskcrm.llm.tables import read_table, settle


def test_stages(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = settle(stage(spark, docs, sf001), "stage")
        assert name == "tokens" or docs.columns == columns
        sizes.append(docs.count())
        if name == "near duplicates":
            prints = simhash.near_duplicates(docs)
            assert prints.filter("doc_id != component_id").count() == 0
    toxic, single, masked, mixed, encoded = sizes[1:]
    assert sizes[0] > toxic > single == masked and mixed == encoded > 0


def test_odd_documents_pass_every_stage(spark, sf0001, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, sf0001)
            docs.count()
