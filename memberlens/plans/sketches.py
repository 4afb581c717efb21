"""Approximate aggregates for dashboards over very large volumes.

Each estimate is a mergeable sketch that Spark builds partially in every task
and combines after the shuffle, so the state per group is a few kilobytes
however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of HyperLogLog buckets: 2^14 buckets give about 0.8% relative error, and
# small groups stay in the sketch's exact list mode.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def daily_unique_members(digital: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per interaction date: the exact interaction count and an HLL estimate of the
    distinct non-NULL members."""
    return digital.groupBy("interaction_date").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_k)).alias("approx_members"),
    )


def handle_time_quantiles(calls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per call topic: the number of calls with a handle time and its approximate
    median, 90th and 99th percentiles (each an observed value)."""
    timed = calls.where(F.col("handle_time_minutes").isNotNull())
    q = F.percentile_approx("handle_time_minutes", [0.5, 0.9, 0.99], accuracy)
    agg = timed.groupBy("call_topic").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
    return agg.select("call_topic", "calls", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def heavy_members(digital: DataFrame, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Members behind at least ``share`` of all digital interactions (shared logins, bots).

    Two passes: Spark's frequent-items sketch (Misra-Gries, one pass, no false
    negatives) proposes every member above ``share - slack`` of the rows (at
    most ``1 / (share - slack)`` candidates, so the list has a proven bound and
    can be broadcast); a second pass counts just those candidates exactly.
    """
    rows = digital.where(F.col("member_id").isNotNull()).select("member_id")
    support = share - slack
    candidates = rows.stat.freqItems(["member_id"], support).first()[0]
    spark = digital.sparkSession
    picked = spark.createDataFrame([(c,) for c in candidates], "member_id string")
    counts = rows.join(F.broadcast(picked), "member_id", "left_semi").groupBy("member_id").agg(
        F.count(F.lit(1)).alias("approx_count")
    )
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("approx_count") >= F.lit(share) * F.col("_n")).select(
        "member_id", "approx_count"
    )
