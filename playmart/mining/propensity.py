"""Churn and upgrade propensity models for the four weeks after a cutoff date.

User features are computed as of the cutoff and as of earlier dates whose outcomes were already known
by the cutoff. A logistic regression is trained on the earlier snapshots and scores the latest, so no
data logged on or after the cutoff can leak into a score.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import date_to_epoch_ms, epoch_ms_to_date
from playmart.scratch import materialize

HORIZON_DAYS = 28
# Default training snapshot offsets, in days before the cutoff. Each adds one row per active user.
TRAINING_LAGS = (HORIZON_DAYS, HORIZON_DAYS + 7, HORIZON_DAYS + 14)
# If either class has fewer examples than this, every user is scored with the smoothed base rate.
_MIN_EXAMPLES = 5
_L2_PENALTY = 0.01

_PAGE_FEATURES = {
    "adverts": "Advert",
    "errors": "Error",
    "upgrade_views": "Upgrade",
    "downgrade_views": "Downgrade",
}
_CHURN_FEATURES = [
    "idle_days",
    "active_days",
    "recent_days",
    "events",
    "paid_share",
    "errors",
    "downgrade_views",
]
_UPGRADE_FEATURES = [
    "idle_days",
    "active_days",
    "events",
    "paid_share",
    "adverts",
    "upgrade_views",
]


def predict_churn(
    events: DataFrame, cutoff: date, lags: Sequence[int] = TRAINING_LAGS
) -> DataFrame:
    """Predict the probability that each user active in the four weeks before ``cutoff`` has no events in the next four.

    ``churned`` is the observed outcome. The model is trained on snapshots taken ``lags`` days before the cutoff.
    """
    snapshots = build_user_snapshots(events, cutoff, lags)
    return _scored(
        snapshots.withColumn("churned", ~F.col("returns")), "churned", _CHURN_FEATURES
    )


def predict_upgrade(
    events: DataFrame, cutoff: date, lags: Sequence[int] = TRAINING_LAGS
) -> DataFrame:
    """Predict the probability that each active user last seen on the free tier has a paid event in the next four weeks.

    ``upgraded`` is the observed outcome. The model is trained on snapshots taken ``lags`` days before the cutoff.
    """
    snapshots = build_user_snapshots(events, cutoff, lags).filter(
        F.col("last_level") == "free"
    )
    return _scored(
        snapshots.withColumnRenamed("pays", "upgraded"), "upgraded", _UPGRADE_FEATURES
    )


def build_user_snapshots(
    events: DataFrame, cutoff: date, lags: Sequence[int] = TRAINING_LAGS
) -> DataFrame:
    """Build features and outcomes for recently active users as of the cutoff (``lag`` 0) and ``lags`` days before it."""
    if any(lag < HORIZON_DAYS for lag in lags):
        raise ValueError(
            f"A snapshot less than {HORIZON_DAYS} days before the cutoff would see beyond it"
        )
    horizon_end = date_to_epoch_ms(cutoff + timedelta(HORIZON_DAYS))
    daily_activity = (
        events.filter(F.col("user_id").isNotNull() & (F.col("ts") < horizon_end))
        .groupBy("user_id", epoch_ms_to_date(F.col("ts")).alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("level") == "paid").alias("paid"),
            F.max(F.when(F.col("level").isNotNull(), F.struct("ts", "level"))).alias(
                "last_level"
            ),
            *[
                F.count_if(F.col("page") == page).alias(name)
                for name, page in _PAGE_FEATURES.items()
            ],
        )
    )
    age_days = F.datediff(F.lit(cutoff), "day") - F.col("lag")
    is_past = age_days >= 1
    in_lookback = age_days.between(1, HORIZON_DAYS)
    in_horizon = age_days.between(1 - HORIZON_DAYS, 0)

    def sum_over_lookback(name: str) -> Column:
        return F.sum(F.when(in_lookback, F.col(name)))

    return (
        daily_activity.withColumn("lag", F.explode(F.lit([0, *sorted(set(lags))])))
        .groupBy("user_id", "lag")
        .agg(
            F.log(F.min(F.when(in_lookback, age_days))).alias("idle_days"),
            F.log(F.count_if(in_lookback)).alias("active_days"),
            F.log1p(F.count_if(age_days.between(1, 7))).alias("recent_days"),
            F.log(sum_over_lookback("events")).alias("events"),
            (sum_over_lookback("paid") / sum_over_lookback("events")).alias(
                "paid_share"
            ),
            *[F.log1p(sum_over_lookback(name)).alias(name) for name in _PAGE_FEATURES],
            F.max(F.when(is_past, F.col("last_level")))["level"].alias("last_level"),
            (F.count_if(in_horizon) > 0).alias("returns"),
            (F.count_if(in_horizon & (F.col("paid") > 0)) > 0).alias("pays"),
        )
        .filter(F.col("idle_days").isNotNull())
    )


def _scored(snapshots: DataFrame, label_col: str, feature_cols: list[str]) -> DataFrame:
    snapshots = materialize(
        snapshots.select("user_id", "lag", label_col, *feature_cols)
    )
    examples = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        snapshots
    )
    training = examples.filter(F.col("lag") > 0).withColumn(
        "label", F.col(label_col).cast("double")
    )
    current = examples.filter(F.col("lag") == 0)
    n_total, n_positive = training.agg(F.count("*"), F.count_if(label_col)).first()
    if min(n_positive, n_total - n_positive) < _MIN_EXAMPLES:
        scored = current.withColumn("score", F.lit((n_positive + 1) / (n_total + 2)))
    else:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=_L2_PENALTY, tol=1e-3, predictionCol="score"
        )
        scored = model.fit(training).transform(current)
    return scored.select("user_id", "score", label_col)
