"""Graph analyses and machine learning models over the extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.calendar import date_to_epoch_ms
from playmart.mining import artists, forecast, propensity, recommend, segments
from playmart.plans import inputs
from playmart.sources import extracts
from playmart.star import fact

# Models are trained on events before these dates; the rest of the extracts is held out for evaluation.
MODEL_CUTOFF = date(2025, 2, 17)
FORECAST_START = date(2025, 3, 10)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar artists for each artist, based on session co-occurrence."""
    return artists.find_similar_artists(inputs.plays(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids into connected components linked by shared names."""
    return artists.group_artist_identities(extracts.song_records(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists by PageRank over listeners' artist-to-artist transitions."""
    return artists.compute_artist_pagerank(extracts.listen_events(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like communities of artists that co-occur in sessions."""
    return artists.detect_communities(inputs.plays(spark, data_dir))


def recommend_artists(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Recommend ten new artists to each listener, training on the plays before ``cutoff``."""
    events, records = inputs.read_events_and_records(spark, data_dir)
    return recommend.recommend_artists(
        fact.plays(events.filter(F.col("ts") < date_to_epoch_ms(cutoff)), records)
    )


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each recently active user's probability of being inactive for the four weeks from ``cutoff``."""
    return propensity.predict_churn(extracts.listen_events(spark, data_dir), cutoff)


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: date = MODEL_CUTOFF
) -> DataFrame:
    """Predict each active free user's probability of upgrading to paid in the four weeks from ``cutoff``."""
    return propensity.predict_upgrade(extracts.listen_events(spark, data_dir), cutoff)


def segment_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into five segments by the times of day at which they play songs."""
    return segments.segment_listeners(inputs.plays(spark, data_dir))


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual plays for each hour of the week beginning on ``start_date``."""
    return forecast.forecast_hourly_plays(inputs.plays(spark, data_dir), start_date)
