"""Base class for streaming jobs: starting, resuming and backfilling from a stored table."""

import math
import uuid
from abc import ABC, abstractmethod
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playlens.session import use_default_settings, temporary_settings
from playlens.storage import files

# Tracking every play ID would exhaust the heap, so use RocksDB unless the session configures another
# state store. Checkpoint only each batch's changelog, and disable row counting to avoid lookups.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BYTES_PER_PARTITION = 256 << 20
_MIN_FILE_ROWS = 40_000


class StreamJob(ABC):
    """A resumable streaming job that stores its output table and checkpoint under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table_path = f"{folder}/table"
        self.checkpoint_path = f"{folder}/checkpoint"
        self._pieces_path = f"{folder}/pieces"

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the output table from ``stream_df``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, by default, with ``availableNow``.

        The first run fixes the number of state partitions at ``spark.sql.shuffle.partitions``.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", self.checkpoint_path
        )
        with use_default_settings(self.spark, _STATE_DEFAULTS):
            return writer.trigger(**trigger).start()

    def backfill(self, path: str, schema: str, batches: int = 3) -> DataFrame:
        """Backfill from a Parquet table in approximately ``batches`` micro-batches.

        Subsequent calls resume from the checkpoint and pick up newly added files.
        """
        # Streaming queries cannot resize partitions adaptively, so derive the count from table size.
        partitions_by_size = math.ceil(
            files.size(self.spark, path) / _BYTES_PER_PARTITION
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, partitions_by_size
        )
        stream_df = self._replay(path, schema, batches)
        with temporary_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            query = self.start(stream_df)
        query.awaitTermination()
        return self.result()

    def _replay(self, path: str, schema: str, batches: int) -> DataFrame:
        """Read a table as a stream, splitting its files if there are too few for ``batches``.

        Micro-batches consume whole files. Split files are kept in the job's folder. The checkpoint
        tracks files by path, so the first run's choice of split or original files is permanent.
        """
        spark = self.spark
        source_files = spark.read.schema(schema).parquet(path).inputFiles()
        has_too_few_files = 0 < len(source_files) < max(batches, 2)
        is_first_run = not files.exists(spark, self.checkpoint_path)
        if files.exists(spark, self._pieces_path) or (
            is_first_run and has_too_few_files
        ):
            for source_file in source_files:
                self._cut_up(source_file, schema, batches / len(source_files))
            path = f"{self._pieces_path}/of-*"
            source_files = spark.read.schema(schema).parquet(path).inputFiles()
        files_per_batch = max(round(len(source_files) / batches), 1)
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return reader.schema(schema).parquet(path)

    def _cut_up(self, source_file: str, schema: str, batches: float) -> None:
        """Split a file into smaller files once, staging the output and renaming it on success."""
        target_path = (
            f"{self._pieces_path}/of-{uuid.uuid5(uuid.NAMESPACE_URL, source_file).hex}"
        )
        if files.exists(self.spark, target_path):
            return
        df = self.spark.read.schema(schema).parquet(unquote(source_file))
        rows_per_batch = df.count() / batches
        files_per_batch = min(
            self.spark.sparkContext.defaultParallelism,
            1 + rows_per_batch // _MIN_FILE_ROWS,
        )
        with files.ManagedFolder(self.spark, self._pieces_path) as staging_path:
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
            )
            writer.parquet(f"{staging_path}/rows")
            files.rename(self.spark, f"{staging_path}/rows", target_path)
