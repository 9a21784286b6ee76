"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vantage.session import work_dir

MOST_TURNS = 200  # far more than the largest graph needs


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b): the least node it is connected to.

    Each turn hangs all neighbours of a node under the least of them, first for larger neighbours,
    then for smaller ones, until every component is a star. The number of turns grows with the
    logarithm of a component's size. Each turn's edges are written to the shared folder.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    larger = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for turn in range(MOST_TURNS):
        larger.write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        larger = hung.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b") \
            .union(least.select("a", F.col("m").alias("b"))).distinct()
    else:
        raise RuntimeError(f"components are still growing after {MOST_TURNS} turns")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
