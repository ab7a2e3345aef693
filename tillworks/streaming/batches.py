"""Shared streaming utilities for checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillworks.session import create_small_dataframe
from tillworks.sources.warehouse import Warehouse

# Takes a micro-batch and a label that stays the same if Spark replays the batch after a restart.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamPipeline:
    """A stream (``rows``) and the handler (``step``) that applies each micro-batch to ``table``.

    The checkpoint is stored in the warehouse to keep the stream's offsets with its tables.
    """

    table: str
    rows: DataFrame
    step: BatchHandler
    warehouse: Warehouse
    output_mode: str = "append"

    def writer(self) -> DataStreamWriter:
        """Return a configured stream writer that can be started with any trigger."""
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/_checkpoints/{self.table}"
            )
            .foreachBatch(self._take)
        )

    def catch_up(self) -> None:
        """Process all available files, then stop. Create the table even if there is no input."""
        self.writer().trigger(availableNow=True).start().awaitTermination()
        if not self.warehouse.exists(self.table):
            empty_df = create_small_dataframe(
                self.warehouse.spark, [], self.rows.schema.toDDL()
            )
            self.step(empty_df, "start")

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs but also changes the query ID, keeping labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.step(batch_df, f"batch-{batch_id}-of-{query_id}")


def add_to_totals(
    warehouse: Warehouse, name: str, totals_df: DataFrame, label: str
) -> None:
    """Add batch totals to a small table keyed by its first column, idempotently per label."""
    key, *measures = totals_df.columns
    if warehouse.exists(name):
        sum_exprs = (F.sum(measure).alias(measure) for measure in measures)
        totals_df = (
            warehouse.read(name).unionByName(totals_df).groupBy(key).agg(*sum_exprs)
        )
    warehouse.replace(name, totals_df, label=label)
