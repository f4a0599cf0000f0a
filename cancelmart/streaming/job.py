"""Base class for streaming jobs: reading the feeds, and starting, stopping and resuming queries."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cancelmart.sources import Sources
from cancelmart.storage import Table, Warehouse


class StreamJob(ABC):
    """Streams feed files into warehouse tables with exactly-once semantics.

    Each micro-batch is written as one table run, numbered from its batch id. Spark replays an
    interrupted batch with the same id, and tables that have already committed that run skip it. The
    checkpoint is stored in the warehouse alongside the tables; the two must be kept together.

    Args:
        max_files: maximum number of files per feed in one micro-batch; the rest go to later
            batches. Use it to process a backlog whose files are still in load order.
    """

    name: ClassVar[str]

    def __init__(
        self, sources: Sources, warehouse: Warehouse, max_files: int | None = None
    ):
        self.sources = sources
        self.warehouse = warehouse
        self.table = warehouse.table(self.name)
        self._max_files = max_files

    @abstractmethod
    def rows(self) -> DataFrame:
        """Build the streaming DataFrame. Filters and projections are pushed down to the scan."""

    @abstractmethod
    def apply(self, batch: DataFrame, run_id: int) -> None:
        """Process a micro-batch of `rows`. Must be idempotent and write the main table last."""

    def result(self) -> DataFrame:
        """Return the stored result for all input processed so far."""
        return self.table.read()

    def feed(self, name: str) -> DataFrame:
        """Read the named feed as a streaming DataFrame."""
        return self.sources.stream(name, self._max_files)

    def side_table(self, suffix: str) -> Table:
        """Return the job's auxiliary table with the given name suffix."""
        return self.warehouse.table(f"{self.name}_{suffix}")

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        With a `trigger_interval`, such as "10 minutes", the query runs indefinitely. Otherwise it
        stops after processing all available files.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.rows()
            .writeStream.foreachBatch(self._take_batch)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.warehouse.root}/{self.name}/checkpoint")
        )

    def catch_up(self) -> DataFrame:
        """Process the files added since the last checkpoint, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()

    def follow(self, trigger_interval: str) -> None:
        """Process new files at each trigger interval until the query is stopped or fails."""
        self.start(trigger_interval).awaitTermination()

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        run_id = batch_id + 1
        last_run_id = self.table.last_run()
        if run_id not in (last_run_id, last_run_id + 1):
            raise RuntimeError(
                f"{self.name} is at run {last_run_id}, its checkpoint at run {run_id}"
            )
        self.apply(batch, run_id)
