"""Groups of linked things (connected components of an undirected graph)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import new_run_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """Put everything that ``links`` (two columns of one type that sorts) connects, over any number of steps, into one group.

    Returns ``member, first`` for everything that has a link, ``first`` being the smallest member of its group.

    In each round, everything joins its smallest neighbour and follows that one's own choice to the end. The only circles are two that
    chose each other, where the smaller one stays. The links are then redrawn between the groups found so far. So each round leaves
    at most half of what still has a link, and no group is gathered in one task.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "linked-groups")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    x, y = links.columns
    both = links.select(F.col(x).alias("a"), F.col(y).alias("b")).unionByName(links.select(F.col(y).alias("a"), F.col(x).alias("b")))
    edges = stored(both.distinct(), "links-0")
    found = edges.select(F.col("a").alias("member"), F.col("a").alias("first")).distinct()
    edges = edges.where("a != b")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        wish = stored(edges.groupBy("a").agg(F.min("b").alias("to")), f"wish-{turn}")
        theirs = wish.select(F.col("a").alias("to"), F.col("to").alias("next"))
        stays = (F.col("next") == F.col("a")) & (F.col("a") < F.col("to"))
        choice = stored(wish.join(theirs, "to").select("a", F.when(stays, F.col("a")).otherwise(F.col("to")).alias("to")), f"choice-{turn}-0")
        step = 0
        while True:
            step += 1
            onward = choice.select(F.col("a").alias("to"), F.col("to").alias("next"))
            followed = stored(choice.join(onward, "to").select("a", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")),
                              f"choice-{turn}-{step}")
            choice = followed.drop("moved")
            if followed.where("moved").isEmpty():
                break
        renamed = choice.select(F.col("a").alias("first"), F.col("to").alias("_to"))
        found = stored(found.join(renamed, "first", "left").select("member", F.coalesce("_to", "first").alias("first")), f"found-{turn}")
        ends = edges.join(choice, "a").select(F.col("to").alias("_a"), F.col("b").alias("a")).join(choice, "a")
        edges = stored(ends.select(F.col("_a").alias("a"), F.col("to").alias("b")).where("a != b").distinct(), f"links-{turn}")
    firsts = found.groupBy("first").agg(F.min("member").alias("_first"))
    return found.join(firsts, "first").select("member", F.col("_first").alias("first"))
