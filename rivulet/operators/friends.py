"""Friendships between users: who knows whom, counts, groups and sampled strangers.

A friendship is a distinct directed edge between two different known users. Two users are mutual friends if edges
lead both ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.hashing import md5_prefix_hash
from rivulet.functions.ranking import consecutive_index
from rivulet.operators.components import connected_components
from rivulet.operators.edges import split_part

#: Scores are summed as whole multiples of 1 / UNIT, so they don't depend on the order of the rows.
UNIT = 1 << 40


def friendships(edges: DataFrame, users: DataFrame) -> DataFrame:
    """src, dst: null ends, loops, repeats and ends that are no user are left out."""
    known = users.select("id").distinct()
    pairs = edges.select("src", "dst").where("src <> dst").distinct()
    return (pairs.join(known.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(known.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst"))


def with_direction(friends: DataFrame) -> DataFrame:
    """low, high, ways: one row per linked pair, ``ways`` 1 up, 2 down or 3 both.

    One aggregate tells mutual friends, where joining the edges with themselves would shuffle them twice.
    """
    return (friends.groupBy(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high"))
            .agg(F.sum(F.when(F.col("src") < F.col("dst"), 1).otherwise(2)).cast("int").alias("ways")))


def friend_counts(users: DataFrame, friends: DataFrame) -> DataFrame:
    """id, name, friends_out, friends_in, mutual for every user; the name is the smallest one of an id."""
    pairs = with_direction(friends)
    up, down = F.col("ways").bitwiseAND(1), F.shiftright("ways", 1)
    both = F.when(F.col("ways") == 3, 1).otherwise(0)
    ends = F.explode(F.array(F.struct(F.col("low").alias("id"), up.alias("out"), down.alias("in"), both.alias("mutual")),
                             F.struct(F.col("high").alias("id"), down.alias("out"), up.alias("in"), both.alias("mutual"))))
    counts = pairs.select(ends.alias("e")).select("e.*").groupBy("id").agg(
        F.sum("out").alias("friends_out"), F.sum("in").alias("friends_in"), F.sum("mutual").alias("mutual"))
    names = users.groupBy("id").agg(F.min("name").alias("name"))
    return names.join(counts, "id", "left").fillna(0, ["friends_out", "friends_in", "mutual"]).select(
        "id", "name", "friends_out", "friends_in", "mutual")


def friend_groups(users: DataFrame, friends: DataFrame) -> DataFrame:
    """id, group_id, group_size: users linked by mutual friendships of any length; alone without one."""
    groups = connected_components(with_direction(friends).where("ways = 3"), "low", "high")
    placed = (users.select("id").distinct().join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("id", F.coalesce("component", "id").alias("group_id")))
    # A group may hold most users: sizes are summed before they are joined back.
    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return placed.join(sizes, "group_id").select("id", "group_id", "group_size")


def strangers(users: DataFrame, friends: DataFrame, seed: str = "non") -> DataFrame:
    """src, dst: pairs of users that are no friends in either direction, about one per friendship.

    Each friendship proposes its source and a user drawn by a hash of the pair, so the sample depends on the
    tables alone. Users are numbered by id in parallel.
    """
    numbered = consecutive_index(users.select("id").distinct(), [F.col("id").asc()], "number", tiebreak=False)
    count = numbered.count()
    drawn = friends.select("src", (md5_prefix_hash(seed, "src", "dst") % max(count, 1)).alias("number"))
    proposed = (drawn.join(numbered, "number").select("src", F.col("id").alias("dst")).where("src <> dst").distinct())
    linked = friends.select("src", "dst").union(friends.select("dst", "src"))
    return proposed.join(linked, ["src", "dst"], "left_anti")


def labelled_friends(users: DataFrame, friends: DataFrame) -> DataFrame:
    """src, dst, label, part: friends (1) and strangers (0), split about 80/20 into train and test."""
    pairs = (friends.withColumn("label", F.lit(1)).unionByName(strangers(users, friends).withColumn("label", F.lit(0))))
    return pairs.withColumn("part", split_part())


def suggestions(friends: DataFrame, most: int = 5, error: float = 0.01) -> DataFrame:
    """id, rank, suggested_id, score: for every user the ``most`` best strangers who share mutual friends with them.

    Each shared friend adds 1 / (that friend's number of friends) to the score. A score is at most ``error`` too low and
    never too high. That error keeps popular users from pairing up all their friends: every user passes over
    the most popular of their friends, as long as these add up to less than ``error``. What a user follows
    then has few friends compared with the user's own number, and no user follows more than all friendships once.
    """
    pairs = with_direction(friends).where("ways = 3")
    both = pairs.select(F.explode(F.array(F.struct(F.col("low").alias("id"), F.col("high").alias("friend")),
                                          F.struct(F.col("high").alias("id"), F.col("low").alias("friend")))).alias("e")).select("e.*")
    degrees = both.groupBy(F.col("id").alias("friend")).agg(F.count(F.lit(1)).alias("degree"))
    # Friends are passed over by levels of popularity, at most 64 a user, so no task sorts the friends of one user.
    known = both.join(degrees, "friend").withColumn("level", F.floor(F.log2("degree")))
    levels = known.groupBy("id", "level").agg(F.sum(1 / F.col("degree")).alias("adds"))
    falling = Window.partitionBy("id").orderBy(F.desc("level"))
    followed = (levels.withColumn("missed", F.sum("adds").over(falling)).where(F.col("missed") >= 0.99 * error)
                .groupBy("id").agg(F.max("level").alias("top")))
    steps = (known.join(followed, "id").where("level <= top")
             .select("id", "friend", F.floor(F.lit(UNIT) / F.col("degree")).alias("adds")))
    met = steps.join(both.select(F.col("id").alias("friend"), F.col("friend").alias("suggested_id")), "friend")
    # Friends join the sum with a mark, which spares another join of all pairs.
    scored = (met.where("id <> suggested_id").select("id", "suggested_id", "adds")
              .unionByName(both.select("id", F.col("friend").alias("suggested_id"), F.lit(None).cast("long").alias("adds")))
              .groupBy("id", "suggested_id").agg(F.sum("adds").alias("score"), F.count_if(F.isnull("adds")).alias("friends"))
              .where("friends = 0"))
    best = Window.partitionBy("id").orderBy(F.desc("score"), "suggested_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("id", "rank", "suggested_id", (F.col("score") / UNIT).alias("score")))
