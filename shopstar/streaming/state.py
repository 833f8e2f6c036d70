"""State of ``foreachBatch`` sinks, kept as one folder of changes per epoch.

An epoch writes only what its own rows add, to its own folder, and computes
it from folders of earlier epochs alone.  When Spark re-runs an epoch after a
restart (same id, same rows), it replaces that one folder with the same
content: no row is lost or counted twice.  Earlier state is never written
again, so idle batches and interrupted writes cannot harm it.  Readers merge
the folders with an aggregation.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

EPOCH = "epoch"


def write_changes(df: DataFrame, root: str, name: str, epoch: int) -> None:
    """Write (or, on a re-run, replace) the changes of one epoch."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}/{EPOCH}={epoch}")


def read_changes(spark: SparkSession, root: str, name: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The changes of all epochs (below ``before`` if given), with their
    ``epoch``; no rows where nothing has been written yet."""
    with_epoch = StructType([*schema.fields, StructField(EPOCH, LongType())])
    try:
        changes = spark.read.schema(with_epoch).parquet(f"{root.rstrip('/')}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], with_epoch)
    return changes if before is None else changes.filter(F.col(EPOCH) < before)
