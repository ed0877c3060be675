"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every linked id.

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Returns ``id`` and ``component`` for each id
    that has a link to another id, so an empty or self-linked input gives no
    rows.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours its smallest neighbour, then its smaller ones.  Long chains
    shrink geometrically, and an id with very many links is only ever the key
    of a pre-aggregated minimum and of a join that adaptive execution splits.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links"
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now[0] == 0 or now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
