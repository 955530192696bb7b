"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """id and class_id (the smallest id it is linked to, over any number of links) of every linked id.

    links: a and b. In each round every id learns the smallest id among its neighbours' and all that
    pointed at one id then point at its smallest, which keeps the number of links and halves long
    chains. Rounds end when all links are stars. Each is checkpointed to the shared folder.
    """
    big, small = F.greatest("a", "b"), F.least("a", "b")
    links = links.select(big.alias("a"), small.alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        # Each id's larger neighbours move to its smallest neighbour or itself.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        stars = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Then each id's smaller neighbours, and it itself, move to the smallest of them.
        stars = stars.where("a <> b").distinct()
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        links = (
            stars.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("class_id")).union(
                links.select("b", "b").distinct()
            )
        before = now
