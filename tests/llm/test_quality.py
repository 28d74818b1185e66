"""Tests for the boosted models and the quality classifier built on the additive model."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbflow.llm import boosting, jobs, quality
from curbflow.llm.additive_model import AdditiveSettings, fit_additive_model
from tests.llm.support import make_documents_df

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def exclusive_or():
    """Return an XOR dataset in which no single feature predicts the label."""
    features = np.random.default_rng(0).integers(0, 10, (4000, 4)).astype(float)
    return features, ((features[:, 1] > 4) != (features[:, 3] > 4)).astype(float)


def test_additive_model_learns_xor_only_with_pairwise_interactions(exclusive_or):
    features, labels = exclusive_or
    accuracies = []
    for num_pairs in (0, 1):
        model = fit_additive_model(
            features[:3000], labels[:3000], AdditiveSettings(pairs=num_pairs)
        )
        accuracies.append(
            ((model.probability(features[3000:]) > 0.5) == labels[3000:]).mean()
        )
    assert (
        accuracies[0] < 0.6
        and accuracies[1] > 0.99
        and model.terms[-1].features == (1, 3)
    )


def test_tree_scores_match_between_numpy_and_sql(spark, exclusive_or):
    features, labels = exclusive_or
    model = boosting.fit_trees(
        features[:3000], labels[:3000], trees=30, depth=3, rate=0.3
    )
    expected = model.log_odds(features[3000:])
    assert ((expected > 0) == labels[3000:]).mean() > 0.99
    df = spark.createDataFrame(
        features[3000:].tolist(), "a double, b double, c double, d double"
    )
    sql_rows = df.selectExpr(model.log_odds_sql(df.columns)).collect()
    assert [row[0] for row in sql_rows] == pytest.approx(expected)


def test_held_out_accuracy(spark, sample_dir, sample_texts):
    scored = jobs.score_quality(spark, sample_dir).toPandas()
    assert (
        sorted(scored.doc_id) == sorted(sample_texts)
        and scored.score.between(0, 1).all()
    )
    assert (scored.predicted == (scored.score >= 0.3)).all()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id
    ]
    labels = jobs.read_corpus_table(spark, sample_dir, "labels").toPandas()
    held_out = scored[scored.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, small_dir, tmp_path
):
    docs = jobs.read_corpus_table(spark, small_dir, "documents")
    labels = jobs.read_corpus_table(spark, small_dir, "labels")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_df, modified_df = (
        jobs.score_quality(spark, data_dir) for data_dir in (small_dir, tmp_path)
    )
    assert sorted(original_df.collect()) == sorted(modified_df.collect())


def test_handles_edge_case_rows(spark):
    good_text, bad_text = "A plain sentence, with words.", "$$$ ### $$$ ###"
    rows = [(n, good_text if n % 2 else bad_text) for n in range(40)] * 2
    rows += [(40, None), (41, ""), (None, good_text), (42, f"{good_text}\n" * 100_000)]
    labels = [(n, n % 2) for n in range(40)] * 2 + [
        (0, 1),
        (40, None),
        (41, 7),
        (None, 1),
        (99, 0),
    ]
    docs = make_documents_df(spark, rows, score="mine", label="mine", features="mine")
    model = quality.fit_quality_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), sample_rows=30
    )
    scored = quality.with_quality_score(docs, model).select("doc_id", "score").collect()
    scores = dict(scored)
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[0] < 0.1 < 0.9 < scores[1] == scores[None] and scores[40] == scores[41]
    )
    filtered = quality.filter_by_quality(
        docs.where("doc_id < 40"), model, 0.3
    ).collect()
    assert len(filtered) == 40 and {(row.text, row.score) for row in filtered} == {
        (good_text, "mine")
    }


@pytest.mark.parametrize(("rows", "scores"), [([], []), ([(1, "text")], [0.5])])
def test_returns_neutral_score_without_labels(spark, rows, scores):
    docs = make_documents_df(spark, rows)
    model = quality.fit_quality_model(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert [
        row.score for row in quality.with_quality_score(docs, model).collect()
    ] == scores
