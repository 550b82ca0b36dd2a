"""Start a streaming query, let it drain what is available, and stop it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlane.config import new_scratch_dir

@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and its output tables.

    Reusing the same paths resumes the job from its last committed batch.
    """

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamPaths":
        return cls(new_scratch_dir(spark, job))


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Run until everything available at start has been processed, then stop.

    Stopping between runs and starting again with the same checkpoint resumes
    exactly after the last committed micro-batch.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query
