"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before has left, as a table that
has been written and read again, and returns documents with the same columns;
the last one returns tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm import jaccard_join, mixing, pieces, quality_rules, suffix_dedup
from shopstar.llm.columns import unused_name
from shopstar.session import materialize, remove_scratch, scratch_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_left_over: list[str] = []


def _tidy(stage: Stage) -> Stage:
    """Removes the intermediate tables of the stage before, whose result has been written by now."""

    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        remove_scratch(spark, _left_over)
        before = set(scratch_tables())
        result = stage(spark, docs, folder)
        _left_over[:] = [path for path in scratch_tables() if path not in before]
        return result

    return run


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality_rules.judge_quality(docs, quality_rules.trusted_documents(spark, folder), with_rows=True)
    return judged.filter("kept").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of copies and near copies keep the document with the
    smallest id; rows that are equal in id and text count as one."""
    name = unused_name(docs, "name")
    named = docs.withColumn(name, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    classes = jaccard_join.join_similar(named, id_col=name)
    kept = classes.filter(F.col(name) == F.col("class_id")).select(name).distinct()
    return named.join(kept, name, "left_semi").dropDuplicates([name]).drop(name)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove long strings that occur more than once from the texts."""
    others = tuple(c for c in docs.columns if c not in ("text", "n_chars"))
    found = suffix_dedup.remove_repeats(docs, others=others)
    left = found.select(F.col("kept").alias("text"), F.length("kept").cast("long").alias("n_chars"), "others")
    return left.select(*(f"others.{c}" if c in others else c for c in docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that their sources reach their shares."""
    return mixing.repeat_by_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as tokens."""
    return pieces.encode_texts(docs, pieces.default_model())


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", _tidy(keep_good_texts)),
    ("near copies", _tidy(keep_one_of_near_copies)),
    ("repeated strings", _tidy(remove_repeated_strings)),
    ("source mix", _tidy(mix_by_source)),
    ("tokens", _tidy(encode)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
