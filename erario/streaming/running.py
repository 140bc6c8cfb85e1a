"""Helpers to run streaming queries on the available input and resume them from checkpoints."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

# PySpark starts its callback server on the first `foreachBatch` call, which is not thread-safe.
_CALLBACK_SETUP_LOCK = Lock()


def checkpointed_writer(stream_df: DataFrame, table_path: str) -> DataStreamWriter:
    """Return a writer whose checkpoint is stored next to its target table."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{table_path}.checkpoint"
    )


def foreach_batch_writer(
    stream_df: DataFrame,
    table_path: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each batch's new or updated rows and its ID.

    The last batch may be replayed after a restart, so `process_batch` must be idempotent.
    """
    with _CALLBACK_SETUP_LOCK:
        return (
            checkpointed_writer(stream_df, table_path)
            .outputMode("update")
            .foreachBatch(process_batch)
        )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop. Use `writer.start()` to keep running."""
    writer.trigger(availableNow=True).start().awaitTermination()
