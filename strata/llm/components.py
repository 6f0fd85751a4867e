"""Connected components of an undirected graph of long ids, by repeated contraction.

In each round every node picks the neighbour (or itself) that comes first in a
pseudo-random order, and all links are redrawn between the picks. The order is
drawn anew from the ids' hashes, so long chains shrink by a constant factor per
round. Picks are combined before they are shuffled, and both sides of each join
are stored tables, so a node with very many links can be split between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import Workspace


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node``, ``component`` (one of its nodes).

    ``links`` has long columns ``a`` and ``b``; repeated, reversed and
    self-links are allowed. Nodes without links do not appear.
    """
    spark = links.sparkSession
    space = Workspace.create(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(space.path(name))
        return spark.read.parquet(space.path(name))

    links = stored(links.select("a", "b").where("a <> b").distinct(), "links_0")
    rounds = []
    while not links.isEmpty():
        number = len(rounds)
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"),
                                                                           F.col("a").alias("b")))))
        order = F.xxhash64("b", F.lit(number))
        first = F.min(F.struct(order, F.col("b")))
        own = F.struct(F.xxhash64("a", F.lit(number)), F.col("a").alias("b"))
        picks = stored(ends.select("col.*").groupBy("a").agg(first.alias("first"))
                       .select(F.col("a").alias("node"), F.least("first", own)["b"].alias("pick")),
                       f"picks_{number}")
        rounds.append(picks)
        at_a, at_b = (picks.select(F.col("node").alias(c), F.col("pick").alias(f"pick_{c}")) for c in "ab")
        links = stored(links.join(at_a, "a").join(at_b, "b").where("pick_a <> pick_b")
                       .select(F.least("pick_a", "pick_b").alias("a"), F.greatest("pick_a", "pick_b").alias("b"))
                       .distinct(), f"links_{number + 1}")
    if not rounds:
        return spark.createDataFrame([], "node long, component long")
    # Follow the picks backwards: what a pick became in later rounds is where its node belongs.
    found = rounds[-1].withColumnRenamed("pick", "component")
    for number in range(len(rounds) - 2, -1, -1):
        later = found.withColumnRenamed("node", "pick")
        found = stored(rounds[number].join(later, "pick", "left")
                       .select("node", F.coalesce("component", "pick").alias("component")), f"found_{number}")
    return found
