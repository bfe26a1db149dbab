"""Running a streaming query to the end of its available input."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None,
                  timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` with ``availableNow`` and wait until it has processed
    everything available at start (then one closing no-data batch, which lets
    a watermark close the windows it passed).  Resumes from ``checkpoint``."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as too late, over this run."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total
