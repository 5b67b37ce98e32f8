"""Dealing groups of any size to tasks of bounded size, for comparisons within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, limit: int, bins: int) -> DataFrame:
    """Adds ``block``, ``part_a``, ``part_b`` and the row's own ``part`` to rows of
    (id, group_id, size). Rows that are alone in their group are left out.

    Rows with equal values of the three belong in one task. Groups whose summed
    size is under ``limit`` share ``bins`` blocks and appear once. A larger group
    is cut into parts of about half the limit, and each row appears once for
    every part of its group, so every two rows of a group meet in some task, and
    no task holds more than about the limit however large the group is.
    """
    totals = members.groupBy("group_id").agg(F.sum("size").alias("total"), F.count("id").alias("n")).where("n > 1")
    parts = F.when(F.col("total") > limit, F.ceil(F.col("total") / (limit / 2))).otherwise(1).cast("int")
    dealt = (members.join(totals, "group_id").withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return dealt.select(
        "id", "group_id",
        F.when(F.col("parts") > 1, F.col("group_id"))
         .otherwise(-1 - F.pmod(F.xxhash64("group_id"), F.lit(bins))).alias("block"),
        F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b"), "part")
