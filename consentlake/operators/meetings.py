"""Who meets whom: members of two feeds that have readings at the same instants.

Readings come in sessions, so the same members are there at thousands of instants in a
row. Instants are therefore united by their set of members on each side. Sets are then
paired once, with the number of their instants, instead of pairing members at every instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sets(readings: DataFrame, member: str, time_col: str) -> tuple[DataFrame, DataFrame]:
    """Per instant the set of its members (a 128-bit hash), and per set its members."""
    present = readings.select(F.col(member).alias("member"), F.col(time_col).alias("instant")).dropna().distinct()
    members = F.struct(F.count("*"), F.bit_xor(F.xxhash64("member")), F.bit_xor(F.xxhash64("member", F.lit(1))))
    instants = present.groupBy("instant").agg(members.alias("members"))
    example = instants.groupBy("members").agg(F.min("instant").alias("instant"))
    return instants, present.join(example, "instant").select("members", "member")


def shared_instants(left: DataFrame, left_member: str, left_time: str,
                    right: DataFrame, right_member: str, right_time: str) -> DataFrame:
    """One row per pair of members that share an instant: both members (under their
    column names) and ``shared_instants``, the distinct instants they share. NULLs never
    match; repeated readings count once."""
    left_at, left_sets = _sets(left, left_member, left_time)
    right_at, right_sets = _sets(right, right_member, right_time)
    together = (
        left_at.withColumnRenamed("members", "l").join(right_at.withColumnRenamed("members", "r"), "instant")
        .groupBy("l", "r").agg(F.count("*").alias("n"))
    )
    return (
        together.join(left_sets.select(F.col("members").alias("l"), F.col("member").alias(left_member)), "l")
        .join(right_sets.select(F.col("members").alias("r"), F.col("member").alias(right_member)), "r")
        .groupBy(left_member, right_member).agg(F.sum("n").alias("shared_instants"))
    )
