"""Mixing sources to target weights by Pareto order sampling.

A source's target may be up to ``max_copies`` times its size.  The whole part
of target over size is taken from every document for certain.  The rest is a
sample without replacement: documents are ranked by random odds divided by
their inclusion odds, and the first ones are taken until the source's words
are used up.  The sample size in words is thus fixed, while documents have
unequal chances: longer ones up to twice those of the average, shorter ones
down to half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstar.llm.columns import word_count
from shopstar.session import materialize

#: Bins of the ranking in which a source's words are added up before single
#: documents are looked at.
BINS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_copies: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source``, ``source_size``: one row per source).

    The sources in order of name, null last, weigh ``weights`` in turn and
    split ``share`` times all sizes by weight.  No target exceeds
    ``max_copies`` times its source's size; what is cut there goes to the
    others by weight.  So every target is the smaller of that limit and one
    common level times its weight, and the level is the first one, going up
    through the sources' own limits per weight, that the next limit exceeds.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1)
    limit = F.col("source_size") * max_copies
    levels = (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit_level", limit / F.col("weight"))
        .withColumn("cut", F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) * share - F.col("cut")) / F.col("open_weight"))
    )
    first_fit = F.min(F.when(F.col("level") <= F.col("limit_level"), F.struct("limit_level", "level"))).over(everything)
    target = F.least(limit, F.coalesce(first_fit["level"] * F.col("weight"), limit))
    return levels.withColumn("target", target.cast("double")).select("source", "source_size", "target")


def _drawn(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Add ``mix``: a document's ``id``, ``source``, ``size`` and its random number between 0 and 1."""
    text = F.col(text_col).cast("string")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 11) + 0.5) / float(1 << 53)
    parts = {"id": F.col(id_col), "source": F.col(source_col).cast("string"), "size": word_count(text), "uniform": uniform}
    return docs.withColumn("mix", F.struct(*(value.alias(name) for name, value in parts.items())))


def _rank() -> Column:
    """Random odds over inclusion odds of a document next to its source's plan."""
    preference = F.greatest(F.lit(0.5), F.least(F.lit(2.0), F.col("size") / F.greatest("mean_size", F.lit(1.0))))
    inclusion_odds = F.greatest("ratio", F.lit(1e-9)) / (1 - F.col("ratio")) * preference
    return F.col("uniform") / (1 - F.col("uniform")) / inclusion_odds


def plan_mix(sized: DataFrame, weights: tuple[float, ...], share: float, max_copies: float) -> DataFrame:
    """One row per source of ``sized`` (``id``, ``source``, ``size``,
    ``uniform``): its ``target``, the ``copies`` that every document gets, and
    ``last_rank``, up to which documents get one more."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    # One row per source: a catalogue that people weigh by hand, not data that grows with the documents.
    targets = source_targets(totals.select("source", "source_size"), weights, share, max_copies)
    times = F.col("target") / F.greatest("source_size", F.lit(1))
    plan = targets.join(totals.select(F.col("source").alias("named"), "mean_size"), F.col("source").eqNullSafe(F.col("named")))
    plan = plan.withColumn("copies", F.floor(times)).withColumn("ratio", times - F.col("copies"))
    plan = materialize(plan.withColumnRenamed("source", "planned").drop("named"), "mix-plan")

    # rank / (1 + rank) lies between 0 and 1 and keeps the order.
    place = F.col("rank") / (1 + F.col("rank"))
    ranked = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("planned")))
        .withColumn("rank", _rank())
        .withColumn("bin", F.least(F.floor(place * BINS), F.lit(BINS - 1)).cast("int"))
        .select("source", "id", "size", "rank", "bin", (F.col("ratio") * F.col("source_size")).alias("rest"))
    )
    # The bin in which each source's rest runs out.
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.max("rest").alias("rest"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    last_bins = (
        bins.withColumn("before", upto - F.col("words"))
        .filter(F.col("before") + F.col("words") > F.col("rest"))
        .groupBy(F.col("source").alias("ending"))
        .agg(F.min(F.struct("bin", "before")).alias("last"))
    )
    inside = ranked.join(last_bins, F.col("source").eqNullSafe(F.col("ending")) & (F.col("bin") == F.col("last.bin")))
    # There, take the documents whose middle still lies in the rest.
    so_far = Window.partitionBy("source").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("last.before") + F.sum("size").over(so_far) - F.col("size") / 2
    fits = F.when(middle <= F.col("rest"), F.col("rank"))
    # Where none of them fits, everything up to the bin's begin is taken.
    begin = F.max(F.col("last.bin") / BINS / (1 - F.col("last.bin") / BINS))
    cuts = inside.withColumn("fits", fits).groupBy("source").agg(F.coalesce(F.max("fits"), begin - 1e-12).alias("last_rank"))
    joined = plan.join(cuts, F.col("source").eqNullSafe(F.col("planned")), "left").drop("source")
    return joined.withColumn("last_rank", F.coalesce("last_rank", F.lit(float("inf"))))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    max_copies: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words the mix takes of every document.

    Returns the id, ``source``, ``size`` (words of the text), ``source_size``,
    ``target`` and ``taken``; ``taken`` is a whole number of copies times
    ``size``.  Each source ends within about one document of its target.

    The draw depends on ``seed``, the id and the text only, so reruns agree
    and repeated rows are drawn alike.  A null source is a source of its own.
    Null and empty texts have size 0 and nothing taken.  An empty table gives
    no rows.
    """
    sized = materialize(_drawn(docs, seed, id_col, text_col, source_col).select("mix.*"), "word-counts")
    plan = plan_mix(sized, weights, share, max_copies)
    copies = F.col("copies") + (_rank() <= F.col("last_rank")).cast("int")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("planned"))).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target", (copies * F.col("size")).cast("long").alias("taken")
    )


def repeat_by_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    max_copies: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources`
    takes it, with all its columns, whatever their names.  Texts are read where
    they lie and aren't shuffled."""
    drawn = _drawn(docs.select(F.struct("*").alias("row"), id_col, text_col, source_col), seed, id_col, text_col, source_col).select("row", "mix.*")
    plan = plan_mix(materialize(drawn.drop("row"), "word-counts"), weights, share, max_copies)
    copies = F.col("copies") + (_rank() <= F.col("last_rank")).cast("int")
    planned = drawn.join(plan, F.col("source").eqNullSafe(F.col("planned"))).withColumn("times", copies.cast("int"))
    return planned.filter("times > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn and share one and a half times the corpus."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
