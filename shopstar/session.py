"""Session-level helpers: intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_made: list[str] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables, which all executors must share.

    It is the session's checkpoint folder (``spark.checkpoint.dir``); where
    that is unset, a folder below ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and return
    it read back, which cuts its lineage.

    Used where later steps must see one fixed computation of the rows (for
    example sampled range bounds followed by per-partition numbering) and
    where several consumers share one intermediate table.  Unlike an RDD
    checkpoint, the rows are computed once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    _made.append(path)
    # Nothing reads the shuffle files of this write again; else they stay
    # until the driver happens to collect its garbage.
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/shopstar-{name}-{uuid.uuid4().hex}"


def scratch_tables() -> list[str]:
    """The intermediate tables that this process has written and not removed."""
    return list(_made)


def remove_scratch(spark: SparkSession, paths: list[str] | None = None) -> None:
    """Delete intermediate tables that this process has written (``paths``, or
    all), once no result that reads them is needed any more."""
    jvm, configuration = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for made in [p for p in _made if paths is None or p in paths]:
        path = jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(configuration).delete(path, True)
        _made.remove(made)
