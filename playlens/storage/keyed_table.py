"""A Parquet table with upsert support, for results updated incrementally instead of recomputed."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.storage import files

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class _Write(NamedTuple):
    version: int
    kind: str
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, stored as a snapshot plus later changes.

    Each write goes to a new folder and is committed only by Spark's ``_SUCCESS`` marker, so a
    failed write leaves the table unchanged. Writes at or below the current version are skipped,
    which makes versioned retries idempotent. Rows are deduplicated by key, keeping the highest
    ``precedence`` values and breaking ties by latest version. Concurrent writers are not
    supported. Folders older than the latest snapshot are ignored but never deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    precedence: Sequence[str] = ()
    snapshot_interval: float = 16

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return next((commit.version for commit in self._live_writes()), -1)

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        folders = [commit.folder for commit in self._live_writes()]
        stored_df = self._scan(folders)
        return (self._winners(stored_df) if len(folders) > 1 else stored_df).drop(
            "_version"
        )

    def written_after(self, version: int) -> DataFrame:
        """Return rows from active commits after ``version``, without deduplicating or shuffling."""
        commits = takewhile(
            lambda commit: commit.version > version, self._live_writes()
        )
        return self._scan([commit.folder for commit in commits]).drop("_version")

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` without rewriting other rows. Keys in ``df`` must be unique."""
        self._write(df, _CHANGES, version)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table contents with ``df``. Keys in ``df`` must be unique."""
        self._write(df, _SNAPSHOT, version)

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        active_commits = list(self._live_writes())
        current_version = active_commits[0].version if active_commits else -1
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        df = df.to(StructType.fromDDL(self.schema))
        df = df.withColumn("_version", F.lit(version).cast("bigint"))
        if kind == _CHANGES and len(active_commits) >= self.snapshot_interval:
            existing_df = self._scan([commit.folder for commit in active_commits])
            df = self._winners(df.unionByName(existing_df))
            kind = _SNAPSHOT
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/v{version:012d}-{kind}-{uuid.uuid4().hex}")

    def _live_writes(self) -> Iterator[_Write]:
        """Yield the active commits, from the newest back to and including the latest snapshot."""
        for name in files.list_names_descending(self.spark, f"{self.path}/v*-*-*"):
            version, kind, _ = name[1:].split("-")
            if files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                yield _Write(int(version), kind, f"{self.path}/{name}")
                if kind == _SNAPSHOT:
                    return

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, _version bigint").parquet(
            *folders
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        order = [F.desc_nulls_last(column) for column in (*self.precedence, "_version")]
        row_number = F.row_number().over(Window.partitionBy(*self.key).orderBy(*order))
        return df.withColumn("_age", row_number).filter(F.col("_age") == 1).drop("_age")
