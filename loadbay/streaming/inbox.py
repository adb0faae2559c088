"""File-source streaming jobs with exactly-once writes to the warehouse.

Spark replays any micro-batch that its checkpoint does not record as complete. Each batch is
therefore committed under a label built from the job name and batch ID, and skipped if that label
is already in the journal.

Job state is kept in warehouse tables rather than in Spark's state store: late rows must never be
dropped, so no watermark could bound that state.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loadbay.schemas import TABLES
from loadbay.sources.files import Files
from loadbay.sources.tables import to_ddl
from loadbay.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Base class for jobs that stream files from an inbox directory into a warehouse."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse, inbox: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.inbox = inbox

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming source DataFrame."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch idempotently, skipping any part that is already committed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def catch_up(self) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the streaming query, with ``every`` as its processing-time trigger interval."""
        return self._writer().trigger(processingTime=every).start()

    def label(self, *parts: object) -> str:
        """Build the journal label for a micro-batch or part of one."""
        return "/".join(["stream", self.name, *map(str, parts)])

    def folder(self, name: str) -> str:
        """Return the path of an inbox subdirectory, creating it if needed."""
        path = f"{self.inbox}/{name}"
        Files(self.spark, path).make_folder(path)
        return path

    def read_inbox(self, table: str) -> DataFrame:
        """Stream the Parquet files under ``<inbox>/<table>``, with the table's declared schema.

        Move each delivery in as a single directory, so that no micro-batch reads a partial delivery.
        """
        reader = self.spark.readStream.schema(to_ddl(TABLES[table]))
        return reader.parquet(self.folder(table), recursiveFileLookup=True)

    def _writer(self) -> DataStreamWriter:
        # The journal's batch IDs are only valid for this checkpoint, so store the two together.
        checkpoint_dir = f"{self.warehouse.root}/streams/{self.name}"
        writer = self.source().writeStream.option("checkpointLocation", checkpoint_dir)
        return writer.foreachBatch(self.process)
