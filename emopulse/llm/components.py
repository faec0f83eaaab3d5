"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emopulse.runtime import new_workspace, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as rows ``(node, component)``.

    ``edges`` has two columns of comparable type; direction does not matter.  Nodes
    without an edge to another node do not appear.  Each pass links every node's
    neighbours to the smallest of them, first the larger neighbours, then the smaller
    ones, so that every component shrinks to a star in a logarithmic number of passes.
    A node's neighbours are never gathered in one place: their minimum is an aggregate
    and goes back to them by a join.  Passes are written to the checkpoint folder and end
    as soon as every component is a star.
    """
    a, b = edges.columns
    folder = new_workspace(edges.sparkSession, "components")
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    links, step = write_table(links, f"{folder}/0"), 0
    while not _are_stars(links):
        step += 1
        both = links.union(links.select("component", "node"))
        smallest = both.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (both.where("component > node").join(smallest, "node")
                  .select(F.col("component").alias("node"), F.col("least").alias("component")))
        links = write_table(larger.distinct(), f"{folder}/{step}-larger")
        smallest = links.groupBy("node").agg(F.min("component").alias("least"))
        smaller = links.join(smallest, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        smaller = smaller.union(smallest.select("node", F.col("least").alias("component"))).where("node != component")
        links = write_table(smaller.distinct(), f"{folder}/{step}")
    return links


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one component, which is no node itself."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("component", F.lit(0), F.lit(1)))
    unsettled = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1")
    return unsettled.agg(F.count("*")).first()[0] == 0
