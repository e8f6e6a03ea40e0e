"""Helper for starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, resuming from ``checkpoint_dir``.

    With a ``trigger_interval`` such as "1 minute", the query keeps running. Otherwise it processes all available
    data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()
