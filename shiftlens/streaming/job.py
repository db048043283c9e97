"""Base class for streaming jobs, with checkpoint recovery and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftlens.schemas import Columns
from shiftlens.sources.batches import BatchTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in `output_dir`.

    On restart, Spark replays the unfinished micro-batch with the same batch ID and rows. `store`
    writes under that ID and reads only earlier batches, so a replay never loses or duplicates rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output_dir = output_dir

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        `every` is a trigger interval such as `1 minute`. If omitted, the query processes all
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._output_dir}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the `result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def _table(self, name: str, columns: Columns) -> BatchTable:
        return BatchTable(self._spark, self._output_dir, name, columns)
