"""A Parquet-backed table with optional partitioning, sorting and a merge rule."""

from __future__ import annotations

import hashlib
import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePosixPath
from typing import NamedTuple, NoReturn

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length, sha2, when
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from tidetable.functions.columns import from_stored, stored_fields, to_stored
from tidetable.session import (
    PARTITIONED_WRITE_SETTINGS,
    WRITE_SETTINGS,
    limit_listing_parallelism,
    overridden,
)
from tidetable.tables.folders import DATA_DIR, CommitFolder, ConcurrentWriteError

log = logging.getLogger(__name__)

MergeRule = Callable[[DataFrame, Sequence[str]], DataFrame]
"""A function that merges rows with the same merge keys (the partition column and the sort key)."""

PARTITION_FOLDER = "table_partition"
NULL_PARTITION = "null"
MAX_NAME_BYTES = 100
PARTS_PER_LEVEL = 10


class ReadOnlyError(PermissionError):
    """Raised on an attempt to modify rows that are read-only."""


@dataclass(frozen=True)
class Layout:
    """A table's schema and storage configuration.

    Attributes:
        schema: Table schema. Inferred from the first write if omitted.
        partition_by: String, integer or date column to partition by.
        sort_by: Sort key. Orders the rows within each file and identifies the rows to merge.
        primary_key: Prefix of the sort key to index for lookups. Uniqueness is not enforced.
        indexed: Additional columns to index with Bloom filters.
        append_only: Whether to reject operations that modify existing rows.
        merge: Rule for merging rows with the same keys. It is a function, so it is not persisted.
    """

    schema: StructType | None = None
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    primary_key: Sequence[str] = ()
    indexed: Sequence[str] = ()
    append_only: bool = False
    merge: MergeRule | None = None

    def __post_init__(self) -> None:
        if list(self.primary_key) != list(self.sort_by[: len(self.primary_key)]):
            raise ValueError("The primary key must be a prefix of the sorting key")

    @property
    def keys(self) -> list[str]:
        """The merge keys: the partition column, if any, followed by the sort key."""
        partition_cols = [self.partition_by] if self.partition_by else []
        return list(dict.fromkeys([*partition_cols, *self.sort_by]))

    def completed_by(self, rows: DataFrame) -> Layout:
        """Return a copy of this layout, inferring the schema from ``rows`` if none is declared."""
        return replace(self, schema=self.schema or rows.schema.toNullable())

    def to_json(self) -> dict:
        """Serialize the layout to a JSON-compatible dict, recording only whether a merge rule is set."""
        return {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "sort_by": list(self.sort_by),
            "primary_key": list(self.primary_key),
            "indexed": list(self.indexed),
            "append_only": self.append_only,
            "merge": self.merge is not None,
        }

    @classmethod
    def from_json(cls, data: dict) -> Layout:
        """Deserialize a layout. Any merge rule is replaced by a placeholder that raises when called."""
        merge_rule = _raise_missing_merge_rule if data["merge"] else None
        return cls(
            **{
                **data,
                "schema": StructType.fromJson(data["schema"]),
                "merge": merge_rule,
            }
        )


class Load(NamedTuple):
    """An idempotency key for a load. Numbers must be strictly increasing for each writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class Part:
    """The data files added to one partition by one write, or a single one of those files.

    Its rows were appended by the commits from ``first_version`` to ``last_version``.
    """

    folder: str
    partition: str | None
    load: int | None = None
    is_merged: bool = False
    level: int = 0
    first_version: int = 0
    last_version: int = 0


@dataclass(frozen=True)
class Snapshot:
    """The state of the table at a given commit."""

    version: int
    layout: Layout
    parts: Sequence[Part] = ()
    last_loads: Mapping[str, int] = field(default_factory=dict)


class Table:
    """A table at ``path``, created on first write. Uses the stored layout if none is given."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout | None = None
    ) -> None:
        self.spark = spark
        self.folder = CommitFolder(spark, path)
        self._declared = layout
        self._superseded: list[str] = []

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot of the table's layout and parts."""
        version, metadata = self.folder.latest()
        if metadata is None:
            return Snapshot(version, self._declared or Layout())
        layout = Layout.from_json(metadata["layout"])
        if self._declared:
            layout = replace(
                self._declared, schema=self._declared.schema or layout.schema
            )
        if layout.to_json() != metadata["layout"]:
            raise ValueError(f"{self.folder.path} was created with a different layout")
        parts = [Part(**part) for part in metadata["parts"]]
        return Snapshot(version, layout, parts, metadata["last_loads"])

    def parts(self, partitions: Iterable[object] | None = None) -> list[Part]:
        """Return the parts for the given partition values, or all parts by default."""
        parts = self.snapshot().parts
        if partitions is None:
            return list(parts)
        partition_names = set(map(partition_name, partitions))
        return [part for part in parts if part.partition in partition_names]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read rows without applying the merge rule. Partitions are pruned before file listing."""
        return self.read_parts(self.parts(partitions))

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts into a DataFrame."""
        schema = self.snapshot().layout.schema
        if schema is None:
            raise FileNotFoundError(f"There is no table at {self.folder.path}")
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [self.folder.child(part.folder) for part in parts]
        with limit_listing_parallelism(self.spark):
            return from_stored(
                self.spark.read.schema(stored_fields(schema)).parquet(*paths), schema
            )

    def read_merged(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Merge on read, returning the rows as they would be after compaction."""
        parts = self.parts(partitions)
        rows = self.read_parts(parts)
        return self._merge(rows) if _get_parts_to_merge(parts) else rows

    def append(
        self, rows: DataFrame, load: Load | None = None, *, is_merged: bool = False
    ) -> None:
        """Append rows as new files, skipping the write if ``load`` was already committed.

        Args:
            is_merged: Whether the rows are already merged, so the merge rule would not change them.
        """
        snapshot = self.snapshot()
        last_loads = dict(snapshot.last_loads)
        if load:
            if load.writer in last_loads and load.number <= last_loads[load.writer]:
                return
            last_loads[load.writer] = load.number
        layout = snapshot.layout.completed_by(rows)
        version_range = dict.fromkeys(
            ("first_version", "last_version"), snapshot.version + 1
        )
        added_parts = [
            replace(
                part,
                load=load.number if load else None,
                is_merged=is_merged,
                **version_range,
            )
            for part in self._write(rows, layout)
        ]
        self._commit(
            Snapshot(
                snapshot.version + 1,
                layout,
                [*snapshot.parts, *added_parts],
                last_loads,
            )
        )

    def replace_parts(self, parts: Sequence[Part], rows: DataFrame) -> None:
        """Atomically replace the given parts with ``rows``."""
        self.require_changeable()
        layout = self.snapshot().layout.completed_by(rows)
        self._swap(parts, self._write(rows, layout), layout)

    def rewrite_files(
        self, files: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically rewrite individual files with ``transform``. Paths are relative to the table root."""
        self.require_changeable()
        affected_paths = {*files, *[file.rpartition("/")[0] for file in files]}
        parts = [part for part in self.parts() if part.folder in affected_paths]
        file_parts = [
            replace(part, folder=file)
            for part in parts
            for file in self._files_of(part.folder)
        ]
        df = self.read_parts([part for part in file_parts if part.folder in files])
        layout = self.snapshot().layout
        self._swap(
            parts,
            self._write(transform(df), layout),
            layout,
            [p for p in file_parts if p.folder not in files],
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Old files remain readable until the next overwrite or purge."""
        self.purge()
        self.replace_parts(self.parts(), rows)

    def replace_partitions(self, partitions: Iterable[object], rows: DataFrame) -> None:
        """Overwrite the given partitions with ``rows``, truncating any that receive no rows."""
        self.require_changeable()
        partitions = list(partitions)
        removed_parts = self.parts(partitions)
        layout = self.snapshot().layout.completed_by(rows)
        added_parts = self._write(rows, layout)
        if {part.partition for part in added_parts} - set(
            map(partition_name, partitions)
        ):
            raise ValueError("Some rows lie outside the partitions to replace")
        self._swap(removed_parts, added_parts, layout)

    def compact(self, partitions: Iterable[object] | None = None) -> None:
        """Apply the merge rule and compact into sorted files, skipping already compacted partitions."""
        self._merge_parts(_get_parts_to_merge(self.parts(partitions)))

    def compact_small_parts(self) -> None:
        """Run tiered compaction to limit the small files produced by streaming writes.

        Parts in the same partition and level become eligible once there are ``PARTS_PER_LEVEL`` of them.
        Each row is rewritten once per level, so write amplification is about log(loads).
        """
        parts_by_partition_level = defaultdict(list)
        for part in self.parts():
            parts_by_partition_level[part.partition, part.level].append(part)
        eligible_groups = [
            parts
            for parts in parts_by_partition_level.values()
            if len(parts) >= PARTS_PER_LEVEL
        ]
        if eligible_groups:
            # Readers of files superseded by the previous compaction have had time to finish.
            self.purge()
            min_level = min(parts[0].level for parts in eligible_groups)
            self._merge_parts(
                [
                    part
                    for parts in eligible_groups
                    for part in parts
                    if part.level == min_level
                ]
            )

    def purge(self) -> None:
        """Delete superseded files written by this instance. See :meth:`unused_paths`."""
        if remaining_paths := self.folder.discard(self._superseded):
            log.warning(
                "%d superseded paths of earlier runs remain in %s",
                len(remaining_paths),
                self.folder.path,
            )
        self._superseded.clear()

    def unused_paths(self) -> list[str]:
        """Return orphaned folders and files that were superseded or never committed.

        A table never deletes files written by another run. Remove these when no job is using the table.
        """
        active_paths = {part.folder for part in self.parts()}
        ancestor_dirs = {
            str(parent)
            for path in active_paths
            for parent in PurePosixPath(path).parents
        } | {DATA_DIR}

        def find_unused(rel_path: str) -> list[str]:
            if rel_path in ancestor_dirs:
                return [
                    path
                    for entry in self.folder.entries(rel_path)
                    for path in find_unused(f"{rel_path}/{entry}")
                ]
            return (
                [self.folder.child(rel_path)]
                if rel_path not in active_paths and self.folder.entries(rel_path)
                else []
            )

        return find_unused(DATA_DIR)

    def require_changeable(self) -> None:
        """Raise :class:`ReadOnlyError` if the table is append-only."""
        if self.snapshot().layout.append_only:
            raise ReadOnlyError(f"{self.folder.path} is append-only")

    def _files_of(self, path: str) -> list[str]:
        return (
            [path]
            if self.folder.is_file(path)
            else [f"{path}/{entry}" for entry in self.folder.entries(path)]
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        layout = self.snapshot().layout
        if layout.merge is None:
            return rows
        return from_stored(
            to_stored(layout.merge(rows, layout.keys), layout.schema), layout.schema
        )

    def _merge_parts(self, parts: Sequence[Part]) -> None:
        if not parts:
            return
        self.require_changeable()
        merged_rows = self._merge(self.read_parts(parts))
        next_level = max(part.level for part in parts) + 1
        layout = self.snapshot().layout
        added_parts = self._write(merged_rows, layout, rebalance=True)
        self._swap(
            parts,
            [replace(part, is_merged=True, level=next_level) for part in added_parts],
            layout,
        )

    def _write(
        self, rows: DataFrame, layout: Layout, rebalance: bool = False
    ) -> list[Part]:
        rows = to_stored(rows, layout.schema)
        partition_cols = [PARTITION_FOLDER] if layout.partition_by else []
        if partition_cols:
            rows = rows.withColumn(PARTITION_FOLDER, _partition_name_expr(layout))
        if partition_cols or rebalance:
            # Rebalancing coalesces small partitions into one task and splits skewed ones across tasks.
            rows = rows.hint("rebalance", *partition_cols)
        if layout.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *layout.sort_by)
        indexed_cols = [*layout.primary_key, *layout.indexed]
        options = {
            f"parquet.bloom.filter.enabled#{col_name}": "true"
            for col_name in indexed_cols
        }
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        output_dir = self.folder.new_data_folder()
        with overridden(
            rows.sparkSession,
            PARTITIONED_WRITE_SETTINGS if partition_cols else WRITE_SETTINGS,
        ):
            rows.write.options(**options).partitionBy(*partition_cols).parquet(
                self.folder.child(output_dir)
            )
        if not partition_cols:
            return [Part(output_dir, None)]
        entries = self.folder.entries(output_dir)
        return [
            Part(f"{output_dir}/{entry}", entry.partition("=")[2]) for entry in entries
        ]

    def _swap(
        self,
        removed: Sequence[Part],
        added: Sequence[Part],
        layout: Layout,
        retained: Sequence[Part] = (),
    ) -> None:
        """Replace ``removed`` with ``added`` in one commit, keeping the files listed in ``retained``."""
        snapshot = self.snapshot()
        removed_set = set(removed)
        if not removed_set <= set(snapshot.parts):
            raise ConcurrentWriteError(
                f"{self.folder.path} was rewritten in the meantime"
            )
        first_version = min(
            (part.first_version for part in removed), default=snapshot.version + 1
        )
        last_version = max(
            (part.last_version for part in removed), default=snapshot.version + 1
        )
        added = [
            replace(part, first_version=first_version, last_version=last_version)
            for part in added
        ]
        unchanged = [part for part in snapshot.parts if part not in removed_set]
        self._commit(
            Snapshot(
                snapshot.version + 1,
                layout,
                [*unchanged, *retained, *added],
                snapshot.last_loads,
            )
        )

        retained_files = {part.folder for part in retained}
        retained_dirs = {path.rpartition("/")[0] for path in retained_files}
        for part in removed:
            paths = (
                self._files_of(part.folder)
                if part.folder in retained_dirs
                else [part.folder]
            )
            self._superseded += [path for path in paths if path not in retained_files]

    def _commit(self, snapshot: Snapshot) -> None:
        metadata = {
            "layout": snapshot.layout.to_json(),
            "parts": [asdict(part) for part in snapshot.parts],
            "last_loads": snapshot.last_loads,
        }
        self.folder.commit(snapshot.version, metadata)


def partition_name(value: object) -> str:
    """Return the folder name for a partition value.

    Strings are hex-encoded, or hashed if long, because folder names cannot distinguish empty strings
    from null and may be case-insensitive. The original value is stored in the data files.
    """
    if value is None:
        return NULL_PARTITION
    if isinstance(value, str):
        encoded = value.encode()
        is_short = len(encoded) <= MAX_NAME_BYTES
        return (
            f"x{encoded.hex().upper()}"
            if is_short
            else hashlib.sha256(encoded).hexdigest()
        )
    return str(value)


def _partition_name_expr(layout: Layout) -> Column:
    """Build the column expression equivalent to :func:`partition_name`."""
    value = col(layout.partition_by)
    data_type = layout.schema[layout.partition_by].dataType
    if isinstance(data_type, StringType):
        is_short = octet_length(value) <= MAX_NAME_BYTES
        value = when(is_short, concat(lit("x"), F.hex(value))).otherwise(
            sha2(value, 256)
        )
    elif not isinstance(data_type, (IntegralType, DateType)):
        raise ValueError(
            f"Cannot partition by a column of type {data_type.simpleString()}"
        )
    return coalesce(value.cast("string"), lit(NULL_PARTITION))


def _raise_missing_merge_rule(rows: DataFrame, keys: Sequence[str]) -> NoReturn:
    raise ValueError(
        "To merge this table's rows, open it with the layout that has its merge rule"
    )


def _get_parts_to_merge(parts: Sequence[Part]) -> list[Part]:
    """Return the parts of every partition that has multiple parts or an unmerged part."""
    part_counts = Counter(part.partition for part in parts)
    return [
        part for part in parts if part_counts[part.partition] > 1 or not part.is_merged
    ]
