"""File stream sources and the base class for streaming jobs that consume them."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fibrescout.sources.definitions import Source

# Limit the micro-batch size so that a backlog is processed in checkpointed increments.
BYTES_PER_BATCH = 256 * 2**30


def read_feed(
    spark: SparkSession, path: str, source: Source, file_format: str = "parquet"
) -> DataFrame:
    """Stream files recursively from ``path`` using the source's declared schema."""
    reader = spark.readStream.schema(source.schema)
    return reader.load(
        path, file_format, recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH
    )


class FeedJob(ABC):
    """Base class for jobs that stream from ``sources`` and store checkpoints and tables under ``root``."""

    sources: ClassVar[tuple[Source, ...]]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writers(self, *feeds: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        """Yield (name, writer) pairs. Each query is started before the next, which may read its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def catch_up(self, *feeds: DataFrame) -> None:
        """Resume from the checkpoint, process all available files, and stop."""
        for name, writer in self.writers(*feeds):
            self._start(name, writer.trigger(availableNow=True)).awaitTermination()

    def follow(
        self, *feeds: DataFrame, every: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Resume from the checkpoint and run until the returned queries are stopped."""
        writers = self.writers(*feeds)
        return [
            self._start(name, writer.trigger(processingTime=every))
            for name, writer in writers
        ]

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        return writer.option(
            "checkpointLocation", f"{self.root}/checkpoints/{name}"
        ).start()
