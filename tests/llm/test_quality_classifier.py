from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shopstar.llm.quality_classifier import Discriminant, score_documents, score_quality, text_features


def test_score_equals_the_ratio_of_normal_densities():
    random = np.random.default_rng(3)
    features = np.vstack([random.normal(0, 1, (400, 3)), random.normal(1, 2, (600, 3))])
    labels = np.repeat([0, 1], [400, 600])
    model = Discriminant.fit(features, labels)
    spreads = [np.linalg.inv(w) @ np.linalg.inv(w).T for w in model.whiteners]
    for row, found in zip(features[::50], model.score(features[::50])):
        density = [
            share * np.exp(-0.5 * (row - m) @ np.linalg.solve(s, row - m)) / np.sqrt(np.linalg.det(s))
            for m, s, share in zip(model.means, spreads, (401 / 1002, 601 / 1002))
        ]
        assert abs(found - density[1] / sum(density)) < 1e-9


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = score_documents(spark, folder)
    held_out = scored.filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert len(held_out) > 300
    right = held_out.predicted == held_out.quality
    assert right[held_out.quality == 1].mean() > 0.99
    assert right[held_out.quality == 0].mean() > 0.97


def test_odd_rows_and_missing_labels(spark, documents):
    rows = [(1, None), (2, ""), (3, "a " * 100_000), (None, "some words"), (4, "twice"), (4, "twice")]
    docs = documents(rows).withColumns({c: F.lit(0) for c in ("id", "score", "features", "quality")})
    labels = spark.createDataFrame([(1, 0), (4, 1), (4, 1), (None, 1), (3, None)], "doc_id bigint, quality int")
    scored = score_quality(docs, labels).toPandas()
    assert len(scored) == len(rows)
    assert scored.score.between(0, 1).all()
    assert score_quality(docs, labels.limit(0)).select(F.round("score", 9)).distinct().count() == 1
    assert score_quality(documents([]), labels).count() == 0


def test_features_of_an_empty_text_are_zero():
    assert set(text_features("")) == set(text_features(" \n")) == {0.0}
