"""Checks for the primary and foreign key constraints that the star schema declares but does not enforce."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.schemas import SONG_KEY

# Maps each dimension to its key column and the fact table's foreign key column.
FOREIGN_KEYS = {
    "users": ("u_id", "sp_user_id"),
    "songs": ("s_id", "sp_song_id"),
    "artists": ("a_id", "sp_artist_id"),
    "time": ("t_start_time", "sp_start_time"),
}


def find_song_key_violations(songs: DataFrame) -> DataFrame:
    """Return the duplicate keys in the song dimension; ``versions`` is 1 for exact duplicates."""
    return (
        songs.groupBy(*SONG_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("s_artist_id", "s_year").alias("versions"),
        )
        .filter(F.col("copies") > 1)
    )


def check_referential_integrity(
    plays: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Count the plays that match no row (orphans) or multiple rows (ambiguous) in each of ``dimensions``.

    Plays and dimension rows are counted per key in one aggregation, so the fact table is scanned once and
    there is no join for a hot key to skew.
    """
    references = {name: FOREIGN_KEYS[name] for name in dimensions}
    foreign_keys = [foreign_key for _, foreign_key in references.values()]
    play_counts = plays.groupingSets(
        [[key] for key in foreign_keys], *foreign_keys
    ).agg(F.count("*").alias("plays"))
    dimension_keys = [
        dimensions[name].select(F.col(key).alias(foreign_key), F.lit(1).alias("rows"))
        for name, (key, foreign_key) in references.items()
    ]
    key_counts = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            dimension_keys,
            play_counts,
        )
        .groupBy(*foreign_keys)
        .agg(F.sum("plays").alias("plays"), F.count("rows").alias("rows"))
        .filter(F.col("plays").isNotNull())
    )

    def count_plays_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("plays"))), F.lit(0))

    audits = []
    for name, (_, foreign_key) in references.items():
        has_foreign_key = F.col(foreign_key).isNotNull()
        is_orphan = has_foreign_key & (F.col("rows") == 0)
        audits.append(
            F.struct(
                F.lit(name).alias("dimension"),
                count_plays_if(has_foreign_key).alias("plays"),
                count_plays_if(is_orphan).alias("orphan_plays"),
                F.count_if(is_orphan).alias("orphan_keys"),
                count_plays_if(has_foreign_key & (F.col("rows") > 1)).alias(
                    "ambiguous_plays"
                ),
            )
        )
    return key_counts.agg(F.array(*audits).alias("audits")).select(F.inline("audits"))
