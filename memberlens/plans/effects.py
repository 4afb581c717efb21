"""Comparisons of like with like: surveys by the contact before them, ways to handle a call, and a fix before and after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions.columns import count_if
from memberlens.operators.intervals import count_near
from memberlens.plans.silver import attach_members
from memberlens.settings import DEFAULT, Settings

DAY_SECONDS = 86_400


def _contacts(rows: DataFrame, kind: str, day: str, ts: str, key: str, touchpoint: str, result: str) -> DataFrame:
    """The last contact of each member and day."""
    named = rows.where(F.col("member_id").isNotNull() & F.col(day).isNotNull())
    last = F.max(F.struct(F.col(ts).alias("at"), F.col(key).alias("id"), F.col(touchpoint).alias("touchpoint"), F.col(result).alias("result")))
    return named.groupBy(F.lit(kind).alias("survey_type"), "member_id", F.col(day).cast("timestamp").alias("day")).agg(last.alias("contact"))


def survey_touchpoints(surveys: DataFrame, calls: DataFrame, digital: DataFrame) -> DataFrame:
    """Survey scores by the call or online task that each survey followed.

    A survey belongs to the latest contact up to its day. As a later contact can have an earlier date, the latest one
    is a running maximum over days; busy members come as one row for each day."""
    days = _contacts(calls, "post_call", "call_date", "call_timestamp", "call_id", "call_topic", "sentiment_clean").unionByName(
        _contacts(digital, "post_digital", "interaction_date", "interaction_timestamp", "interaction_id", "interaction_type", "outcome_clean"))
    asked = surveys.where(F.col("survey_type").isin("post_call", "post_digital")).select(
        "survey_type", "member_id", F.col("survey_date").cast("timestamp").alias("day"), F.struct("nps_score", "csat_score", "effort_score").alias("scores"))
    lonely = asked.where("member_id IS NULL OR day IS NULL").withColumn("latest", F.lit(None).cast(days.schema["contact"].dataType))
    both = asked.where("member_id IS NOT NULL AND day IS NOT NULL").unionByName(days, allowMissingColumns=True)
    upto = Window.partitionBy("survey_type", "member_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("latest", F.max("contact").over(upto)).where("scores IS NOT NULL").drop("contact").unionByName(lonely)
    nps = F.col("scores.nps_score")
    return met.groupBy("survey_type", F.col("latest.touchpoint").alias("touchpoint"), F.col("latest.result").alias("result")).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.try_divide(100.0 * (count_if(nps >= 9) - count_if(nps <= 6)), F.count(nps)).alias("nps"),
        F.avg("scores.csat_score").alias("avg_csat"), F.avg("scores.effort_score").alias("avg_effort"))


def call_handling_effects(calls: DataFrame, repeats: DataFrame) -> DataFrame:
    """How transfers, unresolved issues and long calls go with unhappy members and further calls.

    ``calls`` has one row per call, ``repeats`` the detected repeat calls. ``adjusted_ratio`` compares calls of the same
    topic, plan, tenure and online history; above 1 the behaviour makes the outcome likelier."""
    again = repeats.where("is_detected_repeat").select(F.col("previous_call_id").alias("_again")).dropna().distinct()
    marked = calls.join(again, calls["call_id"] == again["_again"], "left")
    behaviours = {"transferred": F.col("transferred"), "unresolved": ~F.col("resolved"), "long": F.col("handle_time_minutes") > 20}
    followed = F.col("call_id").isNotNull() & F.col("member_id").isNotNull() & F.col("call_topic").isNotNull()
    outcomes = {"negative": F.col("sentiment_clean") == "negative", "called_again": F.when(followed, F.col("_again").isNotNull())}

    def named(flags: dict[str, Column]) -> Column:
        return F.array(*[F.struct(F.lit(name).alias("name"), flag.alias("holds")) for name, flag in flags.items()])

    like = ["call_topic", "plan_type", "tenure_bucket", "is_digital_leakage"]
    counted = marked.select(*like, named(behaviours).alias("behaviours"), named(outcomes).alias("outcomes"))
    pairs = counted.withColumn("b", F.explode("behaviours")).withColumn("o", F.explode("outcomes")).where("b.holds IS NOT NULL AND o.holds IS NOT NULL")
    groups = pairs.groupBy(F.col("b.name").alias("behaviour"), F.col("o.name").alias("outcome"), *like).agg(
        count_if(F.col("b.holds")).alias("n1"), count_if(~F.col("b.holds")).alias("n0"),
        count_if(F.col("b.holds") & F.col("o.holds")).alias("a"), count_if(~F.col("b.holds") & F.col("o.holds")).alias("c"))
    sums = groups.groupBy("behaviour", "outcome").agg(
        F.sum("n1").alias("n1"), F.sum("n0").alias("n0"), F.sum("a").alias("a"), F.sum("c").alias("c"),
        F.expr("sum(a * n0 / (n1 + n0))").alias("with"), F.expr("sum(c * n1 / (n1 + n0))").alias("without"))
    every = calls.sparkSession.createDataFrame([(b, o) for b in behaviours for o in outcomes], "behaviour string, outcome string")
    return every.join(sums, ["behaviour", "outcome"], "left").select(
        "behaviour", "outcome", F.coalesce("n1", F.lit(0)).alias("calls_with"), F.coalesce("n0", F.lit(0)).alias("calls_without"),
        F.try_divide(100.0 * F.col("a"), "n1").alias("pct_with"), F.try_divide(100.0 * F.col("c"), "n0").alias("pct_without"),
        F.try_divide("with", "without").alias("adjusted_ratio"))


def fix_rollout_impact(digital: DataFrame, calls: DataFrame, members: DataFrame, go_live: str = "2024-07-01", plan: str = "MAPD", days: int = 90,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Whether a fix that went live for one plan changed its failures and follow-up calls more than those of other plans."""
    start = F.lit(go_live).cast("date")
    near = F.col("interaction_date").between(F.date_sub(start, days), F.date_add(start, days - 1))
    rows = attach_members(digital.where(near), members.where("plan_type IS NOT NULL"), ["plan_type"], "inner").where("interaction_type IS NOT NULL AND interaction_timestamp IS NOT NULL")
    rows = rows.select("member_id", "interaction_type", "interaction_timestamp", "is_failure", (F.col("plan_type") == plan).alias("fixed"), (F.col("interaction_date") >= start).alias("after"))
    made = calls.select("member_id", "call_timestamp")
    followed = count_near(rows, made, "member_id", "interaction_timestamp", "call_timestamp", DAY_SECONDS, {"calls_after": F.lit(True)}, after=True)
    metrics = F.array(F.struct(F.lit("failure").alias("metric"), F.coalesce("is_failure", F.lit(False)).alias("met")), F.struct(F.lit("call").alias("metric"), (F.col("calls_after") > 0).alias("met")))
    cells = {(side, time): (F.col("fixed") == (side == "fixed")) & (F.col("after") == (time == "after")) for side in ("fixed", "other") for time in ("before", "after")}
    sums = [total for (side, time), cell in cells.items() for total in (count_if(cell).alias(f"{side}_{time}_n"), F.avg(F.when(cell, F.col("m.met").cast("int"))).alias(f"{side}_{time}"))]
    shares = followed.withColumn("m", F.explode(metrics)).groupBy("interaction_type", F.col("m.metric").alias("metric")).agg(*sums)
    names = [f"{side}_{time}" for side, time in cells]
    effect = 100.0 * ((F.col("fixed_after") - F.col("fixed_before")) - (F.col("other_after") - F.col("other_before")))
    variance = sum((F.try_divide(F.col(c) * (1 - F.col(c)), F.col(f"{c}_n")) for c in names[1:]), F.try_divide(F.col(names[0]) * (1 - F.col(names[0])), F.col(f"{names[0]}_n")))
    margin, avoided = 196.0 * F.sqrt(variance), -effect / 100 * F.col("fixed_after_n")
    return shares.select(
        "interaction_type", "metric", F.col("fixed_after_n").alias("attempts"), *[(100.0 * F.col(c)).alias(f"{c}_pct") for c in names],
        effect.alias("effect_pct"), (effect - margin).alias("low_pct"), (effect + margin).alias("high_pct"), avoided.alias("avoided"),
        F.when(F.col("metric") == "call", avoided * settings.cost_per_call).alias("savings"))
