"""Ingest streams of log files and images into append-only tables, quarantining invalid rows.

Each job writes one table, partitioned by ``status``, through Spark's file sink. Valid and
quarantined rows are therefore committed together, exactly once.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from playlens.functions.parsing import extract_file_name, is_blank
from playlens.operators.catalog import select_target
from playlens.operators.images import transform_images_with_stats, with_status
from playlens.operators.log_lines import with_csv_reading
from playlens.streaming.job import StreamJob


def read_line_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream ``(file_name, line)`` rows from text files added to ``folder``."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
    return lines.select(extract_file_name("_metadata.file_name"), "value").toDF(
        "file_name", "line"
    )


class IngestJob(StreamJob):
    """Base class for jobs that assign each input row a ``status`` and append it to a table."""

    schema: str
    partition_by: tuple[str, ...]

    @abstractmethod
    def triage(self, stream_df: DataFrame) -> DataFrame:
        """Validate and transform input rows into table rows with a ``status`` column."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        output_df = self.triage(stream_df).select(
            *StructType.fromDDL(self.schema).names
        )
        writer = output_df.writeStream.format("parquet").partitionBy(*self.partition_by)
        return writer.option("path", self.table_path)

    def _stored(self, status: str | None = None) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.table_path)
        return df.filter(F.col("status") == status) if status else df


class LogIngest(IngestJob):
    """Parses log lines into typed plays, quarantining non-blank lines with no user or song ID."""

    schema = "file_name string, user_id bigint, song_id bigint, rating int, line string, status string"
    partition_by = ("status",)

    def triage(self, stream_df: DataFrame) -> DataFrame:
        is_valid = F.col("user_id").isNotNull() & F.col("song_id").isNotNull()
        status = (
            F.when(is_valid, "accepted")
            .when(is_blank(F.col("line")), "blank")
            .otherwise("quarantined")
        )
        return with_csv_reading(stream_df).withColumns(
            {"status": status, "line": F.when(~is_valid, F.col("line"))}
        )

    def plays(self) -> DataFrame:
        """Return the accepted ``(user_id, song_id, rating)`` rows."""
        return self._stored("accepted").select("user_id", "song_id", "rating")

    def quarantine(self) -> DataFrame:
        """Return ``(file_name, line)`` for lines that were neither accepted nor blank."""
        return self._stored("quarantined").select("file_name", "line")

    def result(self) -> DataFrame:
        """Return per-file line counts by status, plus the count and sum of accepted ratings."""
        status = F.col("status")
        rating = F.when(status == "accepted", F.col("rating"))
        statuses = ("blank", "accepted", "quarantined")
        return (
            self._stored()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("line_count"),
                *[
                    F.count_if(status == value).alias(f"{value}_count")
                    for value in statuses
                ],
                F.count(rating).alias("rated_count"),
                F.coalesce(F.sum(rating), F.lit(0)).alias("rating_sum"),
            )
        )


class SampleIngest(IngestJob):
    """Converts bitmaps to one RGB sample per matching catalog row, quarantining corrupt bitmaps."""

    schema = (
        "row_id bigint, image_id bigint, target int, height int, width int, rgb binary, "
        "red_sum bigint, green_sum bigint, blue_sum bigint, "
        "received struct<channels: int, pixels: binary>, status string, split string"
    )
    partition_by = ("status", "split")

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame):
        super().__init__(spark, folder)
        self.catalog = catalog

    def triage(self, stream_df: DataFrame) -> DataFrame:
        status_df = with_status(stream_df)
        is_valid = F.col("status") == "ok"
        # Only an inner join lets Spark split the skewed partition of an image with many catalog rows.
        samples_df = transform_images_with_stats(status_df.filter(is_valid)).join(
            select_target(self.catalog), "image_id"
        )
        corrupt_df = status_df.filter(~is_valid).withColumn(
            "received", F.struct("channels", "pixels")
        )
        return samples_df.unionByName(corrupt_df, allowMissingColumns=True)

    def samples(self) -> DataFrame:
        """Return the samples with their ``rgb`` bytes and channel sums."""
        label_columns = ("row_id", "split", "image_id", "target")
        image_columns = ("height", "width", "rgb", "red_sum", "green_sum", "blue_sum")
        return self._stored("ok").select(*label_columns, *image_columns)

    def quarantine(self) -> DataFrame:
        """Return the corrupt bitmaps as originally received."""
        return self._stored("corrupt").select(
            "image_id", "height", "width", "received.*"
        )

    def result(self) -> DataFrame:
        """Return the samples without pixel data."""
        return self.samples().drop("rgb")
