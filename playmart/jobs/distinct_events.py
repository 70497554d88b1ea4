"""Deduplicate log records across loads, since collectors resend some records in later deliveries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import epoch_ms_to_date
from playmart.schemas import EVENT_FIELDS, Table, make_unconstrained_fields
from playmart.warehouse import Warehouse

DISTINCT_EVENTS = Table(
    "distinct_events",
    EVENT_FIELDS,
    bookkeeping=make_unconstrained_fields(fingerprint="binary", day="date"),
    folders=("day",),
)

# Default partition for records without a valid timestamp.
_UNDATED_PARTITION = date(1970, 1, 1)
# A daily partition is compacted once more than this many loads have appended to it.
_MAX_LOADS_PER_DAY = 8


def append_distinct_events(
    warehouse: Warehouse, events: DataFrame, load_id: str
) -> None:
    """Append the delivery's distinct records, skipping those already written by another load.

    Duplicates have the same ``ts``, so the lookup is pruned to the delivery's own event-date partitions
    and reads only each record's SHA-256 fingerprint.
    """
    partition_date = F.coalesce(
        epoch_ms_to_date(F.col("ts")), F.lit(_UNDATED_PARTITION)
    )
    fingerprint = F.unhex(F.sha2(F.to_json(F.struct(*DISTINCT_EVENTS.columns)), 256))
    deduped_df = (
        events.select(*[F.col(field.name).cast(field.type) for field in EVENT_FIELDS])
        .distinct()
        .withColumns({"fingerprint": fingerprint, "day": partition_date})
    )
    if warehouse.loads(DISTINCT_EVENTS):
        partition_values = [
            row.day
            for row in events.select(partition_date.cast("string").alias("day"))
            .distinct()
            .collect()
        ]
        existing_df = warehouse.read_folders(DISTINCT_EVENTS, partition_values)
        deduped_df = deduped_df.join(
            existing_df.select("fingerprint"), "fingerprint", "left_anti"
        )
    warehouse.append(DISTINCT_EVENTS, deduped_df, load_id)
    warehouse.merge_pieces(DISTINCT_EVENTS, _MAX_LOADS_PER_DAY)
