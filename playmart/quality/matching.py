"""Match rates between song events and catalogue records, and fuzzy matching for songs without an exact match.

Events and records are both aggregated by key before joining, so neither a popular song nor a heavily
duplicated record causes join fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import normalize_text
from playmart.operators.joins import join_summary
from playmart.star.fact import (
    JOIN_KEY,
    is_song_event,
    add_event_join_keys,
    add_record_join_keys,
    unmatched_events,
)


def compute_daily_match_rate(events: DataFrame, records: DataFrame) -> DataFrame:
    """Count each delivery date's song events with zero, one or multiple matching records, and the resulting plays."""
    event_counts = (
        add_event_join_keys(events)
        .groupBy(*JOIN_KEY, "log_date")
        .agg(F.count("*").alias("events"))
    )
    record_counts = (
        add_record_join_keys(records)
        .groupBy(*JOIN_KEY)
        .agg(F.count("*").alias("matches"))
    )
    match_count = F.coalesce("matches", F.lit(0))

    def count_events_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("events")).otherwise(0))

    return (
        event_counts.join(record_counts, JOIN_KEY, "left")
        .groupBy("log_date")
        .agg(
            F.sum("events").alias("song_events"),
            count_events_if(match_count == 0).alias("unmatched"),
            count_events_if(match_count == 1).alias("matched_once"),
            count_events_if(match_count > 1).alias("matched_many"),
            F.sum(F.col("events") * match_count).alias("pairs"),
            (count_events_if(match_count > 0) / F.sum("events")).alias("match_rate"),
        )
    )


def find_unmatched_songs(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return the logged songs with no catalogue match, and whether the mismatch is on artist, title or length."""
    songs = (
        unmatched_events(events, records)
        .groupBy("artist", "song")
        .agg(
            F.count("*").alias("events"), F.count_distinct("user_id").alias("listeners")
        )
    )
    titles = (
        add_record_join_keys(records)
        .select("artist", "song")
        .distinct()
        .withColumn("title_known", F.lit(True))
    )
    artists = (
        add_record_join_keys(records)
        .select("artist")
        .distinct()
        .withColumn("artist_known", F.lit(True))
    )
    reason = (
        F.when(F.col("title_known"), "length")
        .when(F.col("artist_known"), "title")
        .otherwise("artist")
    )
    joined = join_summary(
        songs.join(titles, ["artist", "song"], "left"), artists, ["artist"], "left"
    )
    return joined.select(*songs.columns, reason.alias("reason"))


def match_songs_tolerant(
    events: DataFrame, records: DataFrame, tolerance: int = 2
) -> DataFrame:
    """Match each logged artist, song and length to the song id with the nearest duration within ``tolerance`` seconds.

    Names are normalized for case, extra spaces and Unicode form; ties are broken by the smaller id.
    To avoid a many-to-many join per title, logged lengths and catalogue durations are unioned and sorted, and each
    length is compared with the preceding and following duration. Windows are partitioned into bins of a few seconds.
    """
    bin_width = 4 * max(tolerance, 1)

    def to_bin(seconds: Column) -> Column:
        return F.floor(seconds / bin_width).cast("bigint")

    logged_songs = (
        events.filter(is_song_event())
        .groupBy("artist", "song", "length")
        .agg(F.count("*").alias("events"))
        .withColumns(
            {
                "name_key": normalize_text(F.col("artist")),
                "title_key": normalize_text(F.col("song")),
                "seconds": F.col("length"),
                "band": to_bin(F.col("length")),
            }
        )
    )
    bins_within_tolerance = F.sequence(
        to_bin(F.col("seconds") - tolerance), to_bin(F.col("seconds") + tolerance)
    )
    catalogue_songs = (
        records.dropna(subset=["song_id", "artist_name", "title", "duration"])
        .groupBy("artist_name", "title", "duration")
        .agg(F.min("song_id").alias("song_id"))
        .select(
            normalize_text(F.col("artist_name")).alias("name_key"),
            normalize_text(F.col("title")).alias("title_key"),
            F.col("duration").alias("seconds"),
            "song_id",
        )
        .withColumn("band", F.explode(bins_within_tolerance))
    )

    def find_nearest_match(sort_order: Column) -> Column:
        """Return the nearest preceding record, if within tolerance. For equal durations the smallest id sorts last."""
        window = (
            Window.partitionBy("name_key", "title_key", "band")
            .orderBy(sort_order, F.desc_nulls_last("song_id"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        record = F.last(
            F.when(F.col("song_id").isNotNull(), F.struct("seconds", "song_id")), True
        ).over(window)
        gap = F.abs(record["seconds"] - F.col("seconds"))
        return F.when(
            gap <= tolerance,
            F.struct(gap.alias("gap"), record["song_id"].alias("song_id")),
        )

    return (
        logged_songs.unionByName(catalogue_songs, allowMissingColumns=True)
        .withColumn(
            "best",
            F.least(
                find_nearest_match(F.asc("seconds")),
                find_nearest_match(F.desc("seconds")),
            ),
        )
        .filter(F.col("events").isNotNull())
        .withColumn("gap_seconds", F.col("best.gap").cast("decimal(18,5)"))
        .select("artist", "song", "length", "events", "best.song_id", "gap_seconds")
    )
