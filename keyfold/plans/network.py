"""The network of friends that the user table keeps as text.

Influence is PageRank: a user passes `damping` of theirs on in equal parts to their friends.
Those without friends pass it on to everybody, which only scales the result, so the passes
leave them out: each adds what one more step along the links brings, until no user gains
more than `tolerance` of what they have, and the total is then scaled to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.plans import job
from keyfold.session import work_dir

#: Steps along the links between two writes of the state, which keep plans short.
STEPS = 6


def friend_links(users: DataFrame) -> DataFrame:
    """(user_id, friend): each user's distinct friends that have a row of their own."""
    named = users.select("user_id", F.explode(F.array_distinct(F.split("friends", ","))).alias("friend"))
    known = users.select(F.col("user_id").alias("friend"))
    return named.where((F.col("friend") != "") & (F.col("friend") != F.col("user_id"))).join(
        known, "friend", "left_semi").select("user_id", "friend")


def influence(users: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """(user_id, links_out, links_in, influence) of every row of `users` (user_id, friends).

    user_id is unique; a null or empty friends list has no links.  No user gives no row."""
    spark = users.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    users = kept(users.select("user_id", "friends"), "friends-lists")
    links = kept(friend_links(users), "friend-links")
    out = links.groupBy("user_id").agg(F.count(F.lit(1)).alias("links_out"))
    into = links.groupBy(F.col("friend").alias("user_id")).agg(F.count(F.lit(1)).alias("links_in"))
    shares = kept(links.join(out, "user_id").select(
        "user_id", "friend", (F.lit(damping) / F.col("links_out")).alias("share")), "friend-shares")
    state = kept(
        users.select("user_id").join(out, "user_id", "left").join(into, "user_id", "left")
        .fillna(0, ["links_out", "links_in"])
        .select("*", F.lit(1.0).alias("gain"), F.lit(1.0).alias("total")), "influence")
    while state.where(F.col("gain") > tolerance * F.col("total")).limit(1).count():
        for _ in range(STEPS):
            gains = shares.join(state.select("user_id", "gain"), "user_id").groupBy(
                F.col("friend").alias("user_id")).agg(F.sum(F.col("share") * F.col("gain")).alias("more"))
            state = state.join(gains, "user_id", "left").select(
                "user_id", "links_out", "links_in", F.coalesce("more", F.lit(0.0)).alias("gain"),
                (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"))
        state = kept(state, "influence")
    whole = state.agg(F.sum("total")).first()[0]
    return state.select("user_id", "links_out", "links_in",
                        (F.col("total") / F.lit(whole or 1.0)).alias("influence"))


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How influential every loaded user is among all users."""
    return influence(job.loaded_table(spark, data_dir, "user"))
