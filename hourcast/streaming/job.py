"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourcast.frames import cached
from hourcast.sources.scratch import scratch_scope


class StreamingJob(ABC):
    """A streaming job that merges micro-batches into tables under one root folder.

    Corrections can arrive arbitrarily late, so a watermark cannot safely evict state. State is kept in
    the tables instead, and each batch reads and rewrites only the affected partitions. Batch processing
    is idempotent, which together with the streaming checkpoint gives exactly-once results across
    restarts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as '5 minutes'. Without one, process all available data and stop."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope(), cached(batch_df):
                self.absorb(batch_df)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()
