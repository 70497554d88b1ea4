"""Nightly ETL job: stage the JSON sources, load the star schema and build the reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.jobs.loading import REPLACE_OPTIONS, LoadOptions
from playmart.jobs.staging import stage_sources
from playmart.jobs.star_load import load_from_staging
from playmart.operators.ranking import get_top_rows
from playmart.reports import headline
from playmart.schemas import SONGPLAYS, TIME, USERS
from playmart.scratch import discarding_scratch, materialize
from playmart.sources.files import read_documents, read_lines
from playmart.sources.mapping import PathMapping
from playmart.warehouse import Warehouse


def run_etl(
    spark: SparkSession,
    log_folder: str,
    song_folder: str,
    warehouse_name: str,
    paths: PathMapping,
    options: LoadOptions = REPLACE_OPTIONS,
    location: str | None = None,
) -> DataFrame:
    """Load every JSON file under the two folders into the named warehouse and return the headline report."""
    warehouse = Warehouse(spark, warehouse_name, location)
    with discarding_scratch():
        load_sources(
            warehouse,
            read_lines(spark, log_folder),
            paths,
            read_documents(spark, song_folder),
            options,
        )
    return build_headline_report(warehouse)


def load_sources(
    warehouse: Warehouse,
    lines: DataFrame,
    paths: PathMapping,
    files: DataFrame,
    options: LoadOptions = REPLACE_OPTIONS,
) -> None:
    """Stage both sources, then load the star schema from the full staging tables.

    In append mode this includes rows staged by earlier runs, which are therefore loaded again as duplicates.
    Use ``playmart.jobs.incremental`` to load only the new batch.
    """
    stage_sources(warehouse, lines, paths, files, options)
    load_from_staging(warehouse, options, dense_ids=True)


def build_headline_report(warehouse: Warehouse) -> DataFrame:
    """Build the eight headline reports from the stored tables as (report, label, value) rows.

    The fact table is scanned twice, to aggregate by user and level and by day. All eight reports reuse those aggregates.
    """
    warehouse.require(SONGPLAYS, USERS, TIME)
    plays, users, time = (warehouse.read(table) for table in (SONGPLAYS, USERS, TIME))
    by_user = materialize(
        headline.aggregate_play_totals(plays, "sp_user_id", "sp_level")
    )
    by_second = headline.aggregate_play_totals(plays, "sp_start_time").join(
        time, F.col("sp_start_time") == F.col("t_start_time")
    )
    by_day = materialize(
        headline.aggregate_play_totals(by_second, F.col("t_day").alias("day"))
    )
    reports = [
        ("id_sum_total", headline.id_sum_total(by_user), F.lit("all"), "id_sum"),
        (
            "id_sum_by_level",
            headline.id_sum_by_level(by_user),
            F.col("level"),
            "id_sum",
        ),
        (
            "id_sum_top_users",
            headline.id_sum_top_users(by_user, users),
            F.col("full_name"),
            "id_sum",
        ),
        (
            "id_sum_top_days",
            get_top_rows(by_day, "sp_id", "day", 5),
            F.col("day"),
            "sp_id",
        ),
        ("plays_total", headline.plays_total(by_user), F.lit("all"), "plays"),
        ("plays_by_level", headline.plays_by_level(by_user), F.col("level"), "plays"),
        (
            "plays_top_users",
            headline.plays_top_users(by_user, users),
            F.col("user_id"),
            "plays",
        ),
        (
            "plays_top_days",
            get_top_rows(by_day, "copies", "day", 5),
            F.col("day"),
            "copies",
        ),
    ]
    report_dfs = [
        df.select(
            F.lit(name).alias("report"),
            label.cast("string").alias("label"),
            F.col(value_column).cast("decimal(38,0)").alias("value"),
        )
        for name, df, label, value_column in reports
    ]
    return reduce(DataFrame.unionByName, report_dfs)
