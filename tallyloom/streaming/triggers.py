"""Checkpoint and trigger configuration for restartable streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.sources import storage


def create_checkpointed_writer(
    stream_df: DataFrame, root: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``root``.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Without one, it
    processes all available files and then terminates, which suits scheduled jobs.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", storage.join(root, "checkpoint")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
