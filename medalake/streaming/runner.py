"""Start streaming queries and write their micro-batches to tables exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from medalake.sources import files
from medalake.sources.tables import BatchTable

# A callback that takes a micro-batch DataFrame and its batch ID.
Sink = Callable[[DataFrame, int], None]


def start(
    writer: DataStreamWriter, checkpoint_path: str, follow: bool = False
) -> StreamingQuery:
    """Resume from the checkpoint and drain the backlog, or return a running query if ``follow``."""
    writer = writer.option("checkpointLocation", checkpoint_path)
    if follow:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_to_table(
    table: BatchTable,
    stream_df: DataFrame,
    write_batch: Sink,
    *,
    follow: bool = False,
    mode: str = "append",
    publish_to: Sequence[Sink] = (),
) -> StreamingQuery:
    """Write each micro-batch to a table with ``write_batch``, then publish the written rows.

    If a sink fails, the query stops. On restart, the committed batch is not written again, but
    the same rows are republished to all sinks under the same batch ID.
    """
    if table.exists() and not files.exists(table.spark, table.checkpoint):
        # Batch IDs would restart at 0, so the first batches would be skipped as already committed.
        raise FileExistsError(
            f"{table.path} has batches, but no checkpoint to resume from."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            write_batch(batch_df, batch_id)
        elif mode != "append":
            # Force evaluation: an aggregation commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        for sink in publish_to:
            sink(table.written_by(batch_id), batch_id)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start(writer, table.checkpoint, follow)
