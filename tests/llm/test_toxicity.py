"""The classifier on held-out documents, and on tables without two classes."""

import numpy as np
import pytest

from farelane.llm import queries
from farelane.llm.toxicity import grams, score_toxicity, train_toxicity
from tests.llm.rows import documents, odd_documents


def test_distinct_grams():
    found = grams("banana banana")
    assert len(found) == len(set(found.tolist())) and set(found.tolist()) >= set(grams("anana").tolist()) - set(grams("x anana x").tolist())
    assert len(grams("")) == len(grams(None)) == 0


@pytest.fixture(scope="module")
def scored(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet").select("doc_id", "toxic")
    return queries.toxicity_scores(spark, large_dir).join(labels, "doc_id").toPandas()


def test_held_out_accuracy(scored):
    part = scored[scored["held_out"]]
    toxic, clean = (part[part["toxic"] == label] for label in (1, 0))
    ranks = np.searchsorted(np.sort(clean["score"]), toxic["score"]) / len(clean)
    print("AUC", ranks.mean(), "recall", toxic["predicted"].mean(), "false", clean["predicted"].mean())
    assert ranks.mean() > 0.85
    assert clean["predicted"].mean() < 0.02
    assert toxic["predicted"].mean() > 0.6


def test_one_class_and_odd_rows(spark):
    docs = odd_documents(spark)
    model = train_toxicity(documents(spark, [(1, "fine words"), (2, "more words")]).selectExpr("text", "0 AS toxic"))
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score < 0.5 for r in rows)
    empty = train_toxicity(documents(spark, []).selectExpr("text", "NULL AS toxic"))
    assert score_toxicity(docs.limit(0), empty).count() == 0
