"""Helpers for running streaming queries with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from walkmatch.runtime import ranges
from walkmatch.runtime.scratch import Stored, scratch_scope, store
from walkmatch.sinks.batches import UpsertTable
from walkmatch.sinks.output import OutputFolder


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and rate limit settings for a streaming job.

    Attributes:
        files_per_batch: maximum number of input files per micro-batch; defaults to all available.
        interval: processing-time trigger interval for a long-running job, such as ``"1 minute"``.
            By default the job returns after processing all available input.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def deduplicate_batch(
    seen_keys: UpsertTable, batch_df: DataFrame, key: str, batch_id: int
) -> Stored:
    """Return the batch's distinct rows whose ``key`` is new, and add those keys to ``seen_keys``.

    Only the key ranges covering the batch are scanned. This detects duplicates however late they
    are redelivered, without unbounded streaming state or a watermark that drops rows.
    """
    deduplicated = store(batch_df.distinct(), session=seen_keys.spark)
    if seen_keys.batches(before=batch_id):
        seen_df = seen_keys.read(
            before=batch_id,
            where=ranges.key_range_filter_sql(deduplicated.frame.select(key)),
        )
        deduplicated = store(deduplicated.frame.join(seen_df, key, "anti"))
    seen_keys.merge(deduplicated.frame.select(key), batch_id)
    return deduplicated


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_folder: OutputFolder,
    pace: TriggerOptions,
) -> None:
    """Call ``write_batch`` with each micro-batch and its id, resuming from the last checkpoint."""

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(write_batch_with_cleanup).trigger(
        **trigger
    )
    query = writer.option(
        "checkpointLocation", output_folder.path("checkpoint")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
