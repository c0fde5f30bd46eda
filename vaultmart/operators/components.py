"""Connected components of a graph held as an edge DataFrame.

Small-star / large-star label propagation (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): every round is a few joins
and aggregations over the edge list, the number of rounds grows with the
logarithm of the largest component, and no component is ever collected into
one task. Rounds go on until nothing changes. Each round's edges are written
to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.operators.relational import growing
from vaultmart.session import stored

#: Edges from which on each round's joins are shuffled for certain.
MANY = 100_000


def _checksum(edges: DataFrame) -> tuple:
    """The number of edges and a sum of their hashes; equal edge sets have equal ones."""
    digest = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Map every vertex ``id`` to the smallest id of its component, as (id, component).

    ``vertices`` has a column ``id``; ``edges`` has columns ``src`` and ``dst``.
    """
    # Every edge leads from a node to a smaller one.
    e = stored(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
               .where(F.col("src") != F.col("dst")).distinct(), "edges")
    before, now = None, _checksum(e)
    large_side = growing if now[0] > MANY else lambda df: df
    while now[0] and now != before:
        # Large star: link every neighbour above a node to the node's smallest neighbour, or the node itself.
        both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        smallest = both.groupBy("src").agg(F.min("dst").alias("_m"))
        large = (both.join(large_side(smallest), "src")
                 .where(F.col("dst") > F.col("src"))
                 .select(F.col("dst").alias("src"), F.least("_m", "src").alias("dst")).distinct())
        # Small star: link a node and its smaller neighbours to the smallest of them.
        small_min = large.groupBy("src").agg(F.min("dst").alias("_m"))
        small = (large.join(large_side(small_min), "src").where(F.col("dst") != F.col("_m"))
                 .select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
                 .unionByName(small_min.select(F.col("src"), F.col("_m").alias("dst"))))
        e = stored(small.distinct(), "edges")
        before, now = now, _checksum(e)
    labels = e.groupBy("src").agg(F.min("dst").alias("component")).withColumnRenamed("src", "id")
    return (vertices.select("id").distinct().join(large_side(labels), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
