"""Connected components of a large graph, by repeated joins on small edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import checkpoint_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``edges (a long, b long)``.

    Returns ``node, component`` for each node that has an edge to another node;
    nulls and edges from a node to itself are ignored.

    Every round links the larger neighbours of a node to its smallest neighbour,
    then does the same for the smaller ones. Both keep the components and make the
    graph flatter until every node hangs on its component's smallest one, which
    takes about log(n) rounds. Minima are combined before each shuffle, so a node
    with very many edges costs no more than others.
    """
    links = settled(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = settled(small.select("e.a", "e.b").where("a <> b").distinct())
