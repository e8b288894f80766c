"""Helpers for starting and draining streaming queries.

Sheets arrive weeks after their event date, so these jobs never drop late data. They use no watermarks and
keep unbounded state in committed tables rather than in the state store. A checkpoint is tied to the tables
its query writes: to restart from scratch, use new paths for both.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storkline.storage.commits import CommitLog
from storkline.storage.scratch import scratch_scope
from storkline.storage.table import Table

BATCHES_PER_COMPACTION = 100


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with `every` as its trigger interval (e.g. '5 minutes'), or with `availableNow` if unset."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    tables: Sequence[Table | CommitLog],
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch. On restart, the last batch may be replayed with the same batch ID.

    `process_batch` must be the only writer to `tables`, which are compacted periodically.
    """

    def process_and_compact(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in tables:
                if table.exists():
                    table.compact()

    return start(
        stream.writeStream.outputMode("update").foreachBatch(process_and_compact),
        checkpoint_path,
        every,
    )


def drain(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and re-raise the error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
