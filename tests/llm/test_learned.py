"""Toxicity and quality on labels that were held out of the fit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import data_dir

from deskcrm.llm import quality_model, toxicity
from deskcrm.llm.queries import document_quality, document_toxicity


@pytest.mark.parametrize(("report", "label", "least"), [(document_toxicity, "toxic", 0.8), (document_quality, "quality", 0.95)])
def test_held_out_labels(spark, report, label, least):
    """Some toxic labels lie on texts without any offending word, so not all can be found."""
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label")).dropna()
    found = report(spark, folder).filter("held_out").join(labels, "doc_id")
    good, bad = (found.filter(F.col("label") == y).agg(F.avg((F.col("predicted") == y).cast("int"))).first()[0] for y in (1, 0))
    assert min(good, bad) >= least


# Made-up sentences; "vile scum" stands for abuse.
CLEAN = ["The harbour opens at dawn.", "Bread needs time to rise.", "A map hangs in the hall.", "Rain fell on the old bridge.", "They sold lamps and chairs."]


@pytest.fixture(scope="module")
def rude_model(spark) -> toxicity.ToxicityModel:
    texts = [" ".join(CLEAN[i % 5:] + CLEAN[:i % 3]) for i in range(80)]
    rude = [f"{CLEAN[i % 5]} You vile scum, leave now! {CLEAN[(i + 1) % 5]}" for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts + rude)), "doc_id long, text string")
    return toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id >= 80) as toxic"), F.lit(True))


def test_a_clean_text_stays_clean_at_any_length(rude_model):
    novel = " ".join(CLEAN * 4_000)
    scores, spans = toxicity.score_texts([novel, f"{novel} You vile scum, leave now!"], rude_model)
    assert scores[0] == 0 and spans[0] == ""
    assert scores[1] > toxicity.THRESHOLD and spans[1].count(":") == 1


def test_the_offending_sentence_is_located(rude_model):
    text = "😀 Bread needs time. You vile scum, leave now! Rain fell."
    scores, spans = toxicity.score_texts([text, "Rain fell on the map.", ""], rude_model)
    assert scores[0] > 0.7 > scores[1] >= scores[2] == 0
    start, end = map(int, spans[0].split(":"))
    assert text[start:end].strip() == "You vile scum, leave now!"
    assert spans[1] == spans[2] == ""


def test_odd_documents_and_no_labels(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(0, 1, 0), (3, 0, 1), (3, 1, 0), (4, None, None), (11, 1, 1), (None, 1, 1)], none.schema)
    for labels in (none, some):
        for module in (toxicity, quality_model):
            model = module.fit(odd_docs, labels, F.lit(True))
            scores = [r.score for r in module.score(odd_docs, model).collect()]
            assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
            assert module.score(no_docs, model).count() == 0
    clean = toxicity.without_toxic(odd_docs, toxicity.fit(odd_docs, none, F.lit(True)))
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
