"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.common import join_each
from bourse.storage import stored_copy


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node beside or at it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    # The root of a large group is beside most of its nodes.
    return join_each(both.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours, and the node, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(least.select("a", "m")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node reaches.

    ``links`` has two columns of one orderable type, a link per row, in either direction and
    any number of times.  Returns ``node, root`` for every node that has a link to another one,
    except the roots themselves.  Stars are contracted until nothing changes, which takes about
    as many steps as the logarithm of the longest path; each step is stored before the next.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = stored_copy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        links = stored_copy(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "root")
        before = now
