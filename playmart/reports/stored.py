"""Standard analyst reports, built only from the stored star schema."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.reports import timeline, windows
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS
from playmart.warehouse import Warehouse

_REPORT_COLUMN_TYPES = {
    "hour_start": "timestamp_ntz",
    "window_id": "bigint",
    "title": "string",
    "artist_id": "string",
    "artist_name": "string",
    "peak_hour": "smallint",
    "value": "bigint",
}


def build_standard_reports(
    warehouse: Warehouse, report_windows: DataFrame
) -> DataFrame:
    """Union the standard reports: songs per hour, artist count and top artist per window, and peak hour per title.

    The ``report`` column identifies each row's report. Columns that do not apply to that report are null.
    """
    warehouse.require(SONGPLAYS, SONGS, ARTISTS)
    plays = warehouse.read(SONGPLAYS)
    window_plays = read_plays_for_windows(warehouse, report_windows)
    artist_names = warehouse.read(ARTISTS).selectExpr(
        "a_id AS artist_id", "a_name AS artist_name"
    )
    peak_times = timeline.song_peak_time(with_titles(plays, warehouse.read(SONGS)))
    reports = {
        "songs_per_hour": (timeline.unique_songs_per_hour(plays), "unique_songs"),
        "artists_in_window": (
            windows.unique_artists_in_window(window_plays, report_windows),
            "unique_artists",
        ),
        "top_artist": (
            windows.top_artist_in_window(window_plays, report_windows, artist_names),
            "plays",
        ),
        "title_peak": (peak_times, "peak_hour_plays"),
    }
    return reduce(
        DataFrame.union,
        [
            _to_report_rows(name, df, value_column)
            for name, (df, value_column) in reports.items()
        ],
    )


def with_titles(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Join stored plays to the song dimension, returning one row per play and distinct ``title``."""
    titles = songs.selectExpr("s_id AS sp_song_id", "s_title AS title").distinct()
    return plays.join(titles, "sp_song_id")


def read_plays_for_windows(
    warehouse: Warehouse, report_windows: DataFrame
) -> DataFrame:
    """Read the stored plays between the earliest start and the latest end of ``report_windows``.

    Date partitions outside that range are pruned, and uncompacted plays are filtered during the scan.
    """
    valid_windows = report_windows.filter(F.col("start_time") < F.col("end_time"))
    bounds = F.min("start_time"), F.max("end_time")
    bound_exprs = [bound.cast("string") for bound in bounds] + [
        F.unix_date(bound.cast("date")) for bound in bounds
    ]
    min_start, max_end, *day_bounds = valid_windows.agg(*bound_exprs).first()
    if min_start is None:
        return warehouse.read(SONGPLAYS).limit(0)
    plays = warehouse.read_where_folder(
        SONGPLAYS, partial(_partition_may_be_in_range, *day_bounds)
    )
    return plays.filter(
        F.col("sp_start_time").between(
            *[F.lit(ts).cast("timestamp_ntz") for ts in (min_start, max_end)]
        )
    )


def _partition_may_be_in_range(first_day: int, last_day: int, folder: str) -> bool:
    try:
        return (
            first_day
            <= (date.fromisoformat(folder) - date(1970, 1, 1)).days
            <= last_day
        )
    except ValueError:
        # Spark supports a wider date range than Python, so keep partitions whose date cannot be parsed.
        return True


def _to_report_rows(report_name: str, df: DataFrame, value_column: str) -> DataFrame:
    df = df.withColumnRenamed(value_column, "value")
    columns = [
        (F.col(c) if c in df.columns else F.lit(None)).cast(sql_type).alias(c)
        for c, sql_type in _REPORT_COLUMN_TYPES.items()
    ]
    return df.select(F.lit(report_name).alias("report"), *columns)
