"""Start streaming queries and monitor them until they terminate."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 10


def start(
    writer: DataStreamWriter, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``<output_dir>/progress``.

    If ``every`` is a trigger interval such as ``"30 seconds"``, the query runs until stopped.
    Otherwise it processes all available data and then terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def await_query(query: StreamingQuery) -> None:
    """Await termination, logging observed metrics per micro-batch. Log and re-raise failures."""
    last_logged_batch_id = -1
    terminated = False
    try:
        while not terminated:
            terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if progress.batchId > last_logged_batch_id and progress.numInputRows:
                    last_logged_batch_id = progress.batchId
                    for name, metrics in progress.observedMetrics.items():
                        log.info(
                            "batch %d, %s: %s",
                            last_logged_batch_id,
                            name,
                            metrics.asDict(),
                        )
    except StreamingQueryException as exc:
        log.error("the stream has stopped: %s", str(exc).partition("\n")[0])
        raise
    finally:
        query.stop()
