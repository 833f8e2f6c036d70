"""Quality rules: counts per text, then a likelihood ratio against trusted text.

Texts that are too short or mostly repeat themselves fail at once.  For the
others, byte n-grams are hashed into a fixed number of buckets, and two
multinomials over the buckets are estimated: one from the whole corpus, one
from trusted documents.  A document's score is the mean log-likelihood ratio
of its n-grams, so it doesn't depend on length, and a fixed threshold decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hash buckets for n-grams: the size of the model that goes to every task.
BUCKETS = 1 << 16
#: Documents whose mean log-likelihood ratio is lower are rejected.
THRESHOLD = -0.35
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_rules(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, and words inside
    three-word windows that the text holds twice or more."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    repeated, upto = 0, 0
    if len(found) < len(windows):
        for at, window in enumerate(windows):
            if found[window] > 1:
                repeated += at + 3 - max(at, upto)
                upto = at + 3
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def gram_buckets(text: str) -> np.ndarray:
    """The bucket of each run of four bytes in ``text``."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(raw) < 4:
        return np.empty(0, np.uint32)
    grams = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16 | raw[3:] << 24
    return grams * np.uint32(2654435761) >> 16


def _texts(column: pa.Array) -> Iterator[str]:
    for text in column:
        yield text.as_py() or ""


def _gram_counts(texts: DataFrame) -> np.ndarray:
    """How often the n-grams of each bucket occur in a table of one text column."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                grams = [gram_buckets(text) for text in _texts(batch.column(0).slice(start, 256))]
                totals += np.bincount(np.concatenate(grams), minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for r in texts.mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gram_log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket, the log ratio of its probability in trusted documents to
    that in all of ``docs`` (``id``, ``text``).

    ``trusted`` holds ids.  Both sides count every document that they have.
    Without trusted documents all ratios are 0.
    """
    ids = trusted.select(F.col(trusted.columns[0]).alias("id")).distinct()
    # The ids grow with the corpus, so they are never broadcast.
    good = _gram_counts(docs.join(ids.hint("shuffle_hash"), "id", "left_semi").select("text"))
    if not good.any():
        return np.zeros(BUCKETS)
    log_good, log_corpus = (np.log((c + 0.5) / (c.sum() + 0.5 * BUCKETS)) for c in (good, _gram_counts(docs.select("text"))))
    return log_good - log_corpus


def judge_quality(
    docs: DataFrame,
    trusted: DataFrame,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_rows: bool = False,
) -> DataFrame:
    """Judge every row of ``docs``; ``trusted`` lists ids of good documents.

    Returns the id, the counts of :func:`count_rules`, ``base_failed`` (fewer
    than 50 words, or over half of them in repeated windows), ``score`` (mean
    log-likelihood ratio; 0 for texts under four bytes) and ``kept``; on request
    also ``row``, the judged row itself.

    A null text counts as an empty one and fails.  Repeated rows are judged
    alike.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    ratios = gram_log_ratios(texts, trusted).astype(np.float32)
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(ratios)
    id_type = texts.schema["id"].dataType.simpleString()

    rows = [F.struct("*").alias("row")] if with_rows else []
    judged = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), *rows)
    names = ["id", *_COUNTS, "score", *judged.columns[2:]]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in _texts(batch.column(1)):
                grams = gram_buckets(text)
                found.append((*count_rules(text), float(model.value[grams].mean(dtype=np.float64)) if len(grams) else 0.0))
            columns = list(zip(*found)) or [[]] * 6
            arrays = [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.float64())]
            yield pa.RecordBatch.from_arrays([*arrays, *batch.columns[2:]], names)

    schema = f"id {id_type}, {', '.join(f'{c} bigint' for c in _COUNTS)}, score double"
    schema += "".join(f", row {judged.schema['row'].dataType.simpleString()}" for _ in rows)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        judged.mapInArrow(judge, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
        .withColumnRenamed("id", id_col)
    )


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that people marked as good."""
    return spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1").select("doc_id")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of all documents against those marked as good."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"), trusted_documents(spark, folder))
