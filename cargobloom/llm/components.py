"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargobloom.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node: node, component. `edges` has the bigint columns a and b.

    Alternating star operations: each round hangs a node's neighbours on the smallest id among them, first
    the larger neighbours, then the smaller ones. The number of rounds grows with the logarithm of the
    largest component. Each round is written to the shared folder, so a lost executor costs one round at
    most. A node with very many neighbours is pre-aggregated to its minimum and met in a join that adaptive
    execution can split. Nodes that only have edges to themselves are left out.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    pairs, before = materialize(pairs, "edges"), None
    while (state := pairs.agg(F.count("u"), F.expr("bit_xor(xxhash64(u, v))")).first()) != before:
        before = state
        both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = materialize(small.unionAll(least.toDF("u", "v")).distinct(), "edges")
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionAll(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
