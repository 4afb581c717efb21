"""Predictive scores trained with Spark ML: call propensity and churn risk.

Features are built with joins and aggregates over the silver tables, using
only what is known at the moment scored (counts look strictly
backwards), and the models are Spark ML pipelines, so both training and
scoring run distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions import rules as R
from memberlens.functions.columns import bucketize
from memberlens.operators.intervals import count_around
from memberlens.sources.stored import written

DAY = 86_400


def _pipeline(categorical: list[str], numeric: list[str], reg: float = 0.01) -> Pipeline:
    # One indexer for all columns reads the rows once.
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + numeric, outputCol="features",
                          handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=reg)
    return Pipeline(stages=[idx, ohe, vec, lr])


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit on rows kept at hand while the solver passes over them."""
    train = train.persist()
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


CALL_CATEGORICAL = ["interaction_type", "outcome_clean", "session_category", "plan_type", "segment",
                    "tenure_bucket", "age_group", "hour_band"]
CALL_NUMERIC = ["failure_flag", "log_duration", "calls_prior_30d", "failures_prior_24h", "interactions_prior_24h"]


def call_propensity_features(digital: DataFrame, members: DataFrame, calls: DataFrame,
                             window_hours: int = 24) -> DataFrame:
    """One row per interaction of a known member: features known at its time and the
    label (the member called within ``window_hours`` after it)."""
    attrs = members.where(F.col("member_id").isNotNull()).select(
        "member_id", "plan_type", "segment", "tenure_bucket", "age_group")
    at = "interaction_timestamp"
    seen = digital.join(attrs, "member_id", "inner").select(
        "member_id", at, "interaction_id", *CALL_CATEGORICAL[:-1], "is_failure", "session_duration_seconds", F.lit(False).alias("is_call"))
    made = calls.where("member_id IS NOT NULL AND call_timestamp IS NOT NULL").select(
        "member_id", F.col("call_timestamp").alias(at), F.lit(True).alias("is_call"))
    is_call = F.col("is_call")
    feats = count_around(seen.unionByName(made, allowMissingColumns=True), "member_id", at, F.col("interaction_id").isNotNull(), {
        "calls_after": (is_call, 0, window_hours * 3600),
        "calls_prior_30d": (is_call, 30 * DAY, 0),
        "failures_prior_24h": (~is_call & F.col("is_failure"), DAY, 0),
        "interactions_prior_24h": (~is_call, DAY, 0)})
    hour = F.hour("interaction_timestamp")
    return feats.select(
        "interaction_id", "interaction_timestamp",
        (F.col("calls_after") > 0).cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CALL_CATEGORICAL[:-1]],
        F.coalesce(F.floor(hour / 3).cast("string"), F.lit("unknown")).alias("hour_band"),
        F.coalesce(F.col("is_failure").cast("double"), F.lit(0.0)).alias("failure_flag"),
        F.log1p(F.coalesce(F.col("session_duration_seconds"), F.lit(0))).alias("log_duration"),
        *[F.col(c).cast("double").alias(c) for c in ["calls_prior_30d", "failures_prior_24h", "interactions_prior_24h"]],
    )


def call_propensity(digital: DataFrame, members: DataFrame, calls: DataFrame, train_before: str = "2024-10-01",
                    score_from: str = "2024-10-01", score_to: str = "2024-12-30") -> DataFrame:
    """Probability that the member phones within 24 hours of each digital interaction.

    Trained on interactions before ``train_before``; scores those dated from
    ``score_from`` to ``score_to`` (inclusive).
    """
    day = F.to_date("interaction_timestamp")
    taught = day < F.lit(train_before).cast("date")
    asked = (day >= F.lit(score_from).cast("date")) & (day <= F.lit(score_to).cast("date"))
    # Stored, so that neither the solver's passes nor the scoring count again.
    feats = written(call_propensity_features(digital, members, calls).where(taught | asked))
    model = _pipeline(CALL_CATEGORICAL, CALL_NUMERIC).fit(feats.where(taught))
    scored = model.transform(feats.where(asked))
    return scored.select("interaction_id", vector_to_array("probability")[1].alias("call_probability"))


def churn_scores(panel: DataFrame, drivers: Sequence[str], score_month: str, horizon_days: int = 90) -> DataFrame:
    """(member_id, left, churn_risk, risk_tier): risk that a member leaves in the ``horizon_days``
    from ``score_month`` on.

    ``panel`` is one of :func:`memberlens.plans.insights.churn_panel`. Each of its rows looks back
    equally far, and tenure is taken as of its month, so training and scoring see the same kind
    of figures. Training uses the months whose outcome was known by ``score_month``. A member
    with twice the average risk of training is ``High``, one above it ``Medium``.
    """
    month = F.lit(score_month).cast("date")
    tenure = bucketize(F.months_between("month", "join_date"), R.TENURE_RULES, R.TENURE_DEFAULT)
    rows = panel.select("member_id", "month", "left", F.col("left").cast("double").alias("label"), tenure.alias("tenure"),
                        *[F.log1p(d).alias(d) for d in drivers])
    train = rows.where(F.date_add("month", horizon_days) <= month)
    model = _fit(_pipeline(["tenure"], list(drivers), reg=0.001), train)
    usual = train.agg(F.avg("label").alias("_usual"))  # one row
    scored = model.transform(rows.where(F.col("month") == month)).select(
        "member_id", "left", vector_to_array("probability")[1].alias("churn_risk")).crossJoin(F.broadcast(usual))
    tier = F.when(F.col("churn_risk") >= 2 * F.col("_usual"), "High").when(
        F.col("churn_risk") > F.col("_usual"), "Medium").otherwise("Low")
    return scored.withColumn("risk_tier", tier).drop("_usual")
