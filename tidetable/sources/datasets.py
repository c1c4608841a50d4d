"""Parquet datasets with explicit schemas, read in batch or as file streams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidetable.tables.folders import Folder


@dataclass(frozen=True)
class Dataset:
    """A dataset stored as the file or folder ``<name>.parquet`` in a data folder."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the dataset's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset's current contents as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read existing files, and any added later, as a streaming DataFrame."""
        reader = spark.readStream.schema(self.schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        if Folder(spark, data_dir).is_file(f"{self.name}.parquet"):
            # The streaming file source accepts a folder or a glob pattern, but not a single file path.
            return reader.parquet(f"{data_dir}/{{{self.name}}}.parquet")
        return reader.parquet(self.path(data_dir))
