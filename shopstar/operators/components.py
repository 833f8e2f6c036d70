"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that occurs in ``links``: ``node`` and
    ``component``, the smallest node of the component.

    Each round ties a node's larger neighbours to its smallest one, then all
    neighbours of a node that are smaller than it.  Paths get shorter by a
    factor each round, so that long chains need few of them; it ends when a
    round changes nothing.  Neighbours are never gathered in one place: a round
    takes minima per node and joins them back, and large nodes can be split.
    Null nodes and links of a node to itself are left out of the rounds.
    """
    nodes = links.select(F.explode(F.array(a, b)).alias("node")).dropna().distinct()
    ordered = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    ties = materialize(ordered.filter(F.col("high") > F.col("low")).distinct(), "ties")
    state = None
    while True:
        found = ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        around = ties.unionByName(ties.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = around.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        outward = ties.join(smallest, F.col("low") == F.col("node")).select("high", F.col("least").alias("low"))
        smallest = outward.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        inward = outward.join(smallest, F.col("high") == F.col("node"))
        tied = inward.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        ties = materialize(tied.filter(F.col("high") > F.col("low")).distinct(), "ties")
    roots = ties.select(F.col("high").alias("tied"), F.col("low").alias("root"))
    return nodes.join(roots, F.col("node") == F.col("tied"), "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )
