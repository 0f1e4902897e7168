"""Checkpoint and trigger options for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterloom.primitives.scratch import scratch_scope
from rosterloom.primitives.settings import session_settings

# Use RocksDB because weeks of state do not fit in Spark's default on-heap state store.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs indefinitely on a processing-time
    trigger. Without one, it processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def to_parquet(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Start a query that appends the stream to a Parquet table."""
        return self._start(
            stream, stream.writeStream.format("parquet").option("path", path)
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query that removes each micro-batch's scratch tables when it ends."""

        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                process_batch(batch, batch_id)

        return self._start(
            stream,
            stream.writeStream.outputMode(output_mode).foreachBatch(
                process_with_cleanup
            ),
        )

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(stream.sparkSession, _ROCKSDB_STATE_CONF):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)
