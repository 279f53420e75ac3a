"""Predict payment failure from the payment method, amount and payer history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    isnull,
    lit,
    log2,
    struct,
    when,
)

from tallyhouse.functions.text import normalize_label
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# Smoothing prior that shrinks a payer's odds factor towards 1, so a short history has little effect.
PAYER_PRIOR = 4.0


def score_payments(payments: DataFrame) -> DataFrame:
    """Score each payment with a failure probability, `risk`, using a model trained on settled payments.

    `row_use` identifies the split: 'score' if the outcome is unknown, 'test' for every fifth id,
    which is held out for evaluation, and 'train' otherwise.
    """
    status = normalize_label("status")
    failed = when(status == "failed", True).when(status == "completed", False)
    split = when(isnull("failed"), "score").when(col("payment_id") % 5 == 0, "test")
    labelled = payments.select(
        "payment_id", "customer_id", "amount", "method", failed.alias("failed")
    ).withColumn("row_use", split.otherwise("train"))
    # Log-scale buckets, two per doubling. Null and non-positive amounts get a null bucket.
    amount_band = floor(2 * log2("amount")).cast("string").alias("amount_band")
    features_df = labelled.withColumn("kind", struct("method", amount_band))

    # Pre-aggregate into weighted examples so that training iterations do not rescan the payments.
    label = when(col("row_use") == "train", col("failed").cast("int")).alias("label")
    outcome_counts = materialize(
        features_df.groupBy("kind", label).count(), "payment_outcomes"
    )
    if outcome_counts.dropna(subset="label").isEmpty():
        return labelled.withColumn("risk", lit(None).cast("double"))
    features_df = lookup_join(features_df, _fit_baseline_risks(outcome_counts), "kind")

    scored = lookup_join(
        features_df,
        _compute_payer_risk_factors(features_df),
        "customer_id",
        "left",
        keys_from=payments,
    )
    failure_weight = col("usual_risk") * coalesce("odds_factor", lit(1.0))
    risk = failure_weight / (failure_weight + (1 - col("usual_risk")))
    return scored.select(*labelled.columns, risk.alias("risk"))


def _fit_baseline_risks(outcome_counts: DataFrame) -> DataFrame:
    """Fit a logistic regression and return the failure probability per method and amount band."""
    hasher = FeatureHasher(
        inputCols=["method", "amount_band"], outputCol="features", numFeatures=4096
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False, maxIter=20, tol=1e-4
    )
    model = regression.fit(
        hasher.transform(outcome_counts.dropna(subset="label").select("*", "kind.*"))
    )
    distinct_features = (
        outcome_counts.select("kind").distinct().select("kind", "kind.*")
    )
    risk = vector_to_array("probability")[1].alias("usual_risk")
    return materialize(
        model.transform(hasher.transform(distinct_features)).select("kind", risk),
        "usual_risks",
    )


def _compute_payer_risk_factors(df: DataFrame) -> DataFrame:
    """Return each payer's smoothed ratio of observed failures to those the baseline model expects."""
    observed = count_if("failed") + PAYER_PRIOR
    expected = F.sum("usual_risk") + PAYER_PRIOR
    train_df = df.filter("row_use = 'train'")
    return train_df.groupBy("customer_id").agg(
        (observed / expected).alias("odds_factor")
    )
