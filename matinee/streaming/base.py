"""The file source and exactly-once sink shared by all streaming jobs.

No job uses a watermark, because late data must always be processed. Each micro-batch commits its changes
as a table version identified by its batch ID. Spark may replay a batch after a restart, but a committed
version is never rewritten, so no rows are lost or double-counted.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matinee.sources.scratch import materialize, scratch_scope
from matinee.sources.tables import SCHEMAS


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``state_dir`` and resume from it."""

    source_table: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.state_dir = state_dir

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a trigger ``interval`` such as '1 minute'."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.state_dir}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""
        return stream_df

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the data that :meth:`apply_batch` needs."""
        return batch_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the changes from one micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the output table."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the batch first so Spark commits its state store even if the table version is already committed."""
        with scratch_scope(self.spark):
            self.apply_batch(
                materialize(self.condense(batch_df), "batch", self.spark), batch_id
            )
