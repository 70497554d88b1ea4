"""Apply a stream's micro-batches to the warehouse exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.commits import make_batch_load_id
from playmart.scratch import new_scratch_path


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger interval for a streaming query.

    With an ``interval`` such as ``"15 minutes"`` the query keeps running. Without one it processes the
    available data and stops, which suits scheduled jobs. Never reuse a checkpoint folder for another stream.
    """

    checkpoint_folder: str
    interval: str | None = None


def start_batch_loads(
    stream: DataFrame,
    options: StreamOptions,
    load_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Call ``load_batch`` with each micro-batch and its load id. A batch retried after a failure keeps its id.

    Load ids are prefixed with the query id stored in the checkpoint. If the checkpoint is recreated, batch ids
    restart but the query id changes, so a new batch is never mistaken for one already applied. A table tracks
    only the latest batch of each stream.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        metadata = batch.sparkSession.read.schema("id string").json(
            f"{options.checkpoint_folder}/metadata"
        )
        load_batch(batch, make_batch_load_id(f"stream-{metadata.first().id}", batch_id))

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.option("checkpointLocation", options.checkpoint_folder)
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def replay_deliveries(
    deliveries: Sequence[DataFrame],
    start_query: Callable[[DataFrame, StreamOptions], StreamingQuery],
) -> Callable[[], None]:
    """Replay stored deliveries through a streaming job, e.g. for a backfill, and return a function that restarts it.

    Each delivery is written as new files to a landing directory. The job then resumes from its checkpoint
    and runs until it has caught up, so it stops and restarts between deliveries.
    """
    spark = deliveries[0].sparkSession
    landing_path = new_scratch_path(spark)
    options = StreamOptions(new_scratch_path(spark))

    def process_available() -> None:
        start_query(
            spark.readStream.schema(deliveries[0].schema).parquet(landing_path), options
        ).awaitTermination()

    for delivery in deliveries:
        delivery.write.mode("append").parquet(landing_path)
        process_available()
    return process_available
