"""Segment listeners by the times of day at which they play songs."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.scratch import materialize

# First and last UTC hour of each part of the day.
DAY_PARTS = {
    "night": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 17),
    "evening": (18, 23),
}


def segment_listeners(
    plays: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's share of plays in each part of the day and a k-means ``segment`` based on those shares."""
    hour = F.hour("sp_start_time")
    shares = materialize(
        plays.groupBy(F.col("sp_user_id").alias("user_id")).agg(
            *[
                (F.count_if(hour.between(*hours)) / F.count("*")).alias(name)
                for name, hours in DAY_PARTS.items()
            ]
        )
    )
    if shares.isEmpty():
        return shares.withColumn("segment", F.lit(0))
    features = VectorAssembler(
        inputCols=list(DAY_PARTS), outputCol="features"
    ).transform(shares)
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=30,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    ).fit(features)
    return model.transform(features).drop("features")
