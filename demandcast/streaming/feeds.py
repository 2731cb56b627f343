"""Read an append-only table as a file stream and run streaming queries on it."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from demandcast.layouts import FEED_SCHEMAS
from demandcast.session import ROCKSDB_STATE_PROVIDER
from demandcast.sources.readers import table_path
from demandcast.sources.storage import fingerprint, is_file

# By default, Spark silently skips files last modified over a week before the newest file.
MAX_FILE_AGE = "36500d"

# Process a backlog in micro-batches of this size to limit reprocessing after a restart.
BATCH_BYTES_CONF = "spark.demandcast.batchBytes"
BATCH_BYTES = 32 * 1024**3

# Input bytes per read task and per state partition in a stateful query.
STATE_SLICE_BYTES_CONF = "spark.demandcast.stateSliceBytes"
STATE_SLICE_BYTES = 16 * 1024**2

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads a table's files in arrival order.

    Micro-batches are limited to ``files_per_batch`` files or, by default, the session's batch size
    in bytes. Queries stop after processing all available data unless ``poll_seconds`` is set.
    """

    spark: SparkSession
    data_dir: str
    name: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def rows(self) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema."""
        reader = self.spark.readStream.schema(FEED_SCHEMAS[self.name])
        reader = reader.option("maxFileAge", MAX_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            batch_bytes = self.spark.conf.get(BATCH_BYTES_CONF, str(BATCH_BYTES))
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        path = table_path(self.data_dir, self.name)
        # A file stream source must be a directory or a glob, so pass a single file as a glob.
        return reader.parquet(
            f"{path[:-1]}[{path[-1]}]" if is_file(self.spark, path) else path
        )

    def state_settings(self) -> dict[str, object]:
        """Return session options that limit per-task memory in a query with large state.

        Uses small input splits and off-heap RocksDB state, unless another provider is configured.
        Spark pins the state store provider and partition count when a query first starts.
        """
        conf = self.spark.conf
        split_bytes = int(conf.get(STATE_SLICE_BYTES_CONF, str(STATE_SLICE_BYTES)))
        input_bytes = fingerprint(self.spark, table_path(self.data_dir, self.name))[
            "bytes"
        ]
        partitions_key = "spark.sql.shuffle.partitions"
        provider_key = "spark.sql.streaming.stateStore.providerClass"
        return {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            partitions_key: max(
                int(conf.get(partitions_key)), math.ceil(input_bytes / split_bytes)
            ),
            provider_key: conf.get(provider_key, ROCKSDB_STATE_PROVIDER),
        }

    def each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_path: str
    ) -> None:
        """Call ``handler(batch_df, batch_id)`` with the new or updated rows of each micro-batch.

        ``handler`` must be idempotent: after a restart, the last batch may be replayed with the
        same rows and ID.
        """
        self._run(
            {output_path: stream.writeStream.outputMode("update").foreachBatch(handler)}
        )

    def append(self, streams: dict[str, DataFrame]) -> None:
        """Append each stream to the Parquet table at its path, exactly once."""
        self._run(
            {
                path: stream.writeStream.format("parquet").option("path", path)
                for path, stream in streams.items()
            }
        )

    def _run(self, writers: dict[str, DataStreamWriter]) -> None:
        """Run the queries, checkpointing next to each output so both are resumed together."""
        if self.poll_seconds:
            trigger = {"processingTime": f"{self.poll_seconds} seconds"}
        else:
            trigger = {"availableNow": True}
        queries = []
        try:
            for path, writer in writers.items():
                writer = writer.option("checkpointLocation", f"{path}.checkpoint")
                queries.append(writer.trigger(**trigger).start())
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()
