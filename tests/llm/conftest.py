from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark: SparkSession):
    """Builds a table of documents from (doc_id, text[, source]) tuples."""

    def build(rows: list[tuple]) -> DataFrame:
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build
