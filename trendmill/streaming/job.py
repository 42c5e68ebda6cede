"""Base class for streaming jobs, which store their tables and checkpoint under one location."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendmill.session import temporary_tables
from trendmill.sources.tables import stream_input
from trendmill.sources.versioned import Table
from trendmill.streaming.changelog import ChangeLog, Resolver

# Limit files per trigger so that a backlog is not processed as one huge micro-batch.
FILES_PER_BATCH = 1_000


class StreamJob(ABC):
    """Stream the input table `source` from a landing folder and keep `table` up to date.

    Restarting a job at the same location resumes from its checkpoint. No watermarks are used,
    because corrections must be applied however late they arrive.
    """

    source: str
    table: ChangeLog | Table

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def change_log(
        self, name: str, schema: StructType, resolve: Resolver | None = None, **options
    ) -> ChangeLog:
        """Return the named ChangeLog under the job's location, passing `options` through."""
        return ChangeLog(
            self.spark, f"{self.location}/{name}", schema, resolve, **options
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart."""

    def _apply_and_tidy(self, batch_df: DataFrame, batch_no: int) -> None:
        with temporary_tables(self.spark):
            self.apply(batch_df, batch_no)

    def start(
        self,
        landing_path: str,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` like '30 seconds', or availableNow if None."""
        stream_df = stream_input(self.spark, landing_path, self.source, files_per_batch)
        return (
            stream_df.writeStream.option(
                "checkpointLocation", f"{self.location}/progress"
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._apply_and_tidy)
            .start()
        )

    def catch_up(
        self, landing_path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process all available files and return the updated table."""
        self.start(landing_path, files_per_batch=files_per_batch).awaitTermination()
        return self.table.read()
