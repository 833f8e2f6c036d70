from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_take_effect(spark, data_dir, tmp_dir):
    folder = f"{data_dir}/sf0.01"
    docs, sizes = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in STAGES:
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{tmp_dir}/{name}")
        docs = spark.read.parquet(f"{tmp_dir}/{name}")
        sizes[name] = docs.count()
        assert docs.columns == (columns if name != STAGES[-1][0] else ["doc_id", "token_ids", "n_tokens"])
    assert 1000 > sizes["quality rules"] > sizes["near copies"] == sizes["repeated strings"]
    assert sizes["tokens"] == sizes["source mix"]


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_odd_rows(spark, data_dir, documents, tmp_dir, kind):
    """Nulls in any column, repeated rows and an empty table go through every stage."""
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text), (1, text), (None, text + " x"), (3, None), (4, ""), (5, text[:200] + " y" * 30)]
    docs = documents(rows if kind == "odd" else []).withColumn("source", F.when(F.col("doc_id") > 3, F.col("source")))
    for name, stage in STAGES:
        out = stage(spark, docs, f"{data_dir}/sf0.001")
        out.write.parquet(f"{tmp_dir}/{name}")
        assert (spark.read.parquet(f"{tmp_dir}/{name}").count() == 0) or kind == "odd"


def test_run(spark, data_dir):
    assert run(spark, f"{data_dir}/sf0.001").filter("n_tokens > 0").count() > 50
