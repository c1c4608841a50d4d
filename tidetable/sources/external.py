"""A typed external table backed by a folder of CSV, TSV or JSON Lines files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from tidetable.functions.columns import enforce_schema
from tidetable.functions.records import RecordFormat, decode
from tidetable.session import (
    PARTITIONED_WRITE_SETTINGS,
    limit_listing_parallelism,
    overridden,
)
from tidetable.tables.folders import Folder

FILE_NAME = "file_name"
LINE_TEXT = "line_text"
MATCHES_LAYOUT = "_laid_out"


@dataclass(frozen=True)
class ExternalTable:
    """An unmanaged table: its files are listed again on every read and are never deleted.

    A file is either a regular file or, as Spark writes them, a folder of that name with part files.

    Attributes:
        formats: the record format for each file extension. Other files are not opened.
    """

    spark: SparkSession
    path: str
    schema: StructType
    formats: Mapping[str, RecordFormat]
    line_end: str = "\n"

    def is_empty(self) -> bool:
        """Return whether the folder is missing or empty."""
        return not Folder(self.spark, self.path).entries()

    def read(self) -> DataFrame:
        """Read the valid records, each with its ``FILE_NAME``."""
        return self.read_all()[0]

    def read_all(self) -> tuple[DataFrame, DataFrame]:
        """Return the valid records, and the ``FILE_NAME`` and ``LINE_TEXT`` of every invalid line."""
        decoded_df = self._decoded()
        return (
            decoded_df.filter("is_valid").select(FILE_NAME, *self.schema.names),
            decoded_df.filter("NOT is_valid").select(FILE_NAME, LINE_TEXT),
        )

    def register(self, name: str) -> None:
        """Register the valid records as a temporary view. Call it again to pick up new files."""
        self.read().createOrReplaceTempView(name)

    def drop(self, name: str) -> None:
        """Drop the temporary view without deleting any files."""
        self.spark.catalog.dropTempView(name)

    def insert(self, df: DataFrame, file_name: str) -> None:
        """Write rows to a new file, in the format of its extension, so that they round-trip unchanged."""
        record_format = self.formats[file_name.rpartition(".")[2]]
        valid_df, rejected_df = enforce_schema(
            df.select(*self.schema.names), self.schema
        )
        if not rejected_df.isEmpty():
            raise ValueError("Some rows do not fit the table's schema")
        line = record_format.encode(self.schema).alias(LINE_TEXT)
        self._publish(
            valid_df.select(url_encode(lit(file_name)).alias(FILE_NAME), line)
        )

    def add_files(self, lines_df: DataFrame, order: str) -> None:
        """Write rows of ``FILE_NAME`` and ``LINE_TEXT`` as files, skipping unknown extensions.

        Lines are identified by file name and ``order``. Those already written are skipped, so
        repeated calls are idempotent.
        """
        folder = Folder(self.spark, self.path)
        new_df = lines_df.filter(
            regexp_extract(FILE_NAME, r"\.([^.]*)\z", 1).isin(*self.formats)
        )
        if published := set(folder.entries(MATCHES_LAYOUT)) & set(folder.entries()):
            existing_keys_df = self.spark.read.parquet(
                *[folder.child(f"{MATCHES_LAYOUT}/{name}") for name in published]
            )
            new_df = new_df.join(existing_keys_df, [FILE_NAME, order], "left_anti")
        encoded_df = new_df.withColumn(FILE_NAME, url_encode(FILE_NAME)).hint(
            "rebalance", FILE_NAME
        )
        sorted_df = encoded_df.sortWithinPartitions(FILE_NAME, order).select(
            FILE_NAME, LINE_TEXT
        )
        self._publish(sorted_df, new_df.select(FILE_NAME, order))

    def _publish(
        self, lines_df: DataFrame, line_keys_df: DataFrame | None = None
    ) -> None:
        folder = Folder(self.spark, self.path)
        write_id = uuid.uuid4().hex
        if line_keys_df is not None:
            line_keys_df.write.parquet(folder.child(f"{MATCHES_LAYOUT}/{write_id}"))
        with overridden(lines_df.sparkSession, PARTITIONED_WRITE_SETTINGS):
            lines_df.write.partitionBy(FILE_NAME).text(
                folder.child(f"_{write_id}"), lineSep=self.line_end
            )
        folder.publish(f"_{write_id}", write_id)

    def _decoded(self) -> DataFrame:
        with limit_listing_parallelism(self.spark):
            lines_df = self.spark.read.text(
                self.path, lineSep=self.line_end, recursiveFileLookup=True
            )
        path = col("_metadata.file_path")

        def decode_files(extension: str, record_format: RecordFormat) -> DataFrame:
            suffix_pattern = rf"\.{re.escape(extension)}(/part-[^/]*)?\z"
            matching_df = lines_df.filter(path.rlike(suffix_pattern)).select(
                _extract_file_name(path).alias(FILE_NAME), col("value").alias(LINE_TEXT)
            )
            return decode(matching_df, LINE_TEXT, record_format, self.schema)

        return reduce(
            DataFrame.unionByName,
            [decode_files(*entry) for entry in self.formats.items()],
        )


def _extract_file_name(path: Column) -> Column:
    """Extract the file name from a URI, using the parent folder's name for a part file."""
    basename = substring_index(path, "/", -1)
    parent = substring_index(substring_index(path, "/", -2), "/", 1)
    name = when(basename.startswith("part-") & parent.contains("."), parent).otherwise(
        basename
    )

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    # Names written by this table are encoded three times: by the table, by Spark and in the URI.
    partition_value = url_decode(
        percent_decode(percent_decode(substring_index(name, "=", -1)))
    )
    return when(name.startswith(f"{FILE_NAME}="), partition_value).otherwise(
        percent_decode(name)
    )
