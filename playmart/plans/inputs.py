"""Input readers shared by the plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.sources import extracts
from playmart.star import fact

# First day of the second delivery, for plans that split the log into two loads.
CUTOVER = date(2025, 3, 1)


def read_events_and_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return extracts.listen_events(spark, data_dir), extracts.song_records(
        spark, data_dir
    )


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.plays(*read_events_and_records(spark, data_dir))


def load_weighted_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.build_weighted_plays(*read_events_and_records(spark, data_dir))


def read_event_deliveries(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER
) -> tuple[DataFrame, DataFrame]:
    return extracts.split_deliveries(extracts.listen_events(spark, data_dir), cutover)
