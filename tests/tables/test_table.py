from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as parquet
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import LongType, StringType, StructType

from tests.support.compare import assert_rows
from tests.support.rows import frame
from tidetable.functions.columns import column
from tidetable.functions.measures import Measures, count
from tidetable.operators.reconcile import keep_latest, sum_by_key
from tidetable.session import overridden
from tidetable.tables import maintenance
from tidetable.tables.attached import IS_BACKFILLED, AttachedView
from tidetable.tables.folders import CommitFolder, ConcurrentWriteError
from tidetable.tables.loading import load_in_order
from tidetable.tables.maintenance import delete_where, move_where, update_where
from tidetable.tables.shards import ShardedTable
from tidetable.tables.table import PARTS_PER_LEVEL, Layout, Load, ReadOnlyError, Table
from tidetable.tables.views import named_view

SCHEMA = "place string, id bigint, seq bigint, salary bigint"
KEEP_LATEST_LAYOUT = Layout(
    partition_by="place", sort_by=["id"], merge=partial(keep_latest, order="seq")
)
FIRST_LOAD = [("east", 2, 1, 100), ("east", 1, 2, 200), ("west", 1, 3, 300)]
SECOND_LOAD = [("east", 1, 4, 500), ("west", 1, 5, 600)]


def files(directory):
    """Map each Parquet file under a directory to its rows."""
    return {
        path: parquet.ParquetFile(path).read().to_pylist()
        for path in Path(directory).rglob("*.parquet")
    }


def stop(*_):
    raise InterruptedError


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), KEEP_LATEST_LAYOUT)
    for rows in (FIRST_LOAD, SECOND_LOAD):
        table.append(frame(spark, SCHEMA, rows))
    return table


def test_merge_on_read_is_opt_in_and_scoped_to_partitions(table):
    assert_rows(table.read(), FIRST_LOAD + SECOND_LOAD)
    assert_rows(table.read_merged(), FIRST_LOAD[:1] + SECOND_LOAD)


def test_compaction_raises_when_table_is_opened_without_merge_rule(spark, table):
    with pytest.raises(ValueError, match="merge rule"):
        Table(spark, table.folder.path).compact()


def test_append_writes_sorted_files_and_preserves_existing_files(
    spark, table, tmp_path
):
    files_before = files(tmp_path)
    table.append(
        frame(
            spark, SCHEMA, [(str(seq % 2), seq * 37 % 50, seq, 1) for seq in range(99)]
        )
    )
    files_after = files(tmp_path)
    assert files_before.items() < files_after.items()
    for rows in files_after.values():
        assert len({row["place"] for row in rows}) == 1
        assert [row["id"] for row in rows] == sorted(row["id"] for row in rows)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(200_000).selectExpr(
        "'hot' AS place", "xxhash64(id) AS id", "id AS seq"
    )
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k"}):
        Table(spark, str(tmp_path), KEEP_LATEST_LAYOUT).append(df.repartition(8))
    assert len(files(tmp_path)) > 2


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "string",
            [None, "", "null", "a", "A", "a ", "007", "a/b=c", "上海", "long" * 100],
        ),
        ("int", [None, -1, 202403]),
        ("date", [None, date(1969, 12, 31), date(2024, 3, 1)]),
    ],
)
def test_read_filters_by_partition_value(spark, tmp_path, kind, values):
    table = Table(spark, str(tmp_path), Layout(partition_by="value"))
    table.append(frame(spark, f"value {kind}", zip(values)))
    for value in values:
        assert_rows(table.read([value]), [(value,)])


def test_compacting_one_partition_leaves_other_partitions_unchanged(table, tmp_path):
    west_files = {
        path: rows
        for path, rows in files(tmp_path).items()
        if rows[0]["place"] == "west"
    }
    table.compact(["east"])
    table.purge()
    files_after = files(tmp_path)
    assert (
        west_files.items() < files_after.items()
        and len(files_after) == len(west_files) + 1
    )
    assert_rows(table.read(), [FIRST_LOAD[0], FIRST_LOAD[2], *SECOND_LOAD])
    table.compact(["east"])
    assert files(tmp_path) == files_after


@pytest.mark.parametrize(
    "change",
    [
        Table.compact,
        lambda table: delete_where(table, col("id") == 1),
        lambda table: update_where(table, col("id") == 1, {"salary": lit(0)}),
    ],
)
def test_failure_before_commit_leaves_table_unchanged(table, monkeypatch, change):
    monkeypatch.setattr(CommitFolder, "commit", stop)
    with pytest.raises(InterruptedError):
        change(table)
    table.purge()
    assert_rows(table.read(), FIRST_LOAD + SECOND_LOAD)


def test_failed_append_is_not_visible_to_readers(spark, table):
    df = frame(spark, SCHEMA, FIRST_LOAD).repartition(3)
    with pytest.raises(PySparkException):
        table.append(
            df.withColumn("salary", expr("IF(seq = 3, raise_error('lost'), salary)"))
        )
    assert_rows(table.read(), FIRST_LOAD + SECOND_LOAD)


def test_reload_appends_only_new_rows(spark, tmp_path):
    layout = replace(KEEP_LATEST_LAYOUT, merge=partial(sum_by_key, order="seq"))
    for rows in (FIRST_LOAD, FIRST_LOAD, FIRST_LOAD + SECOND_LOAD):
        table = Table(spark, str(tmp_path), layout)
        load_in_order(table, frame(spark, SCHEMA, rows), "seq", n_loads=2)
        table.compact()
    assert_rows(
        table.read(), [("east", 2, 1, 100), ("east", 1, 2, 700), ("west", 1, 3, 900)]
    )


def test_loads_out_of_order_rows_exactly_once_after_interruption(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    df = spark.range(40)
    transforms = iter([lambda batch_df: batch_df, stop])
    with pytest.raises(InterruptedError):
        load_in_order(
            table,
            df.filter("id >= 20"),
            "id",
            2,
            lambda batch_df: next(transforms)(batch_df),
        )
    assert_rows(table.read(), df.filter("id BETWEEN 20 AND 29"))
    for predicate in ("id % 2 = 0", "id % 3 = 0", "true", "true"):
        load_in_order(table, df.filter(predicate), "id")
    assert_rows(table.read(), df)


def test_fully_loaded_files_are_not_rescanned(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    source_path = str(tmp_path / "input")
    for start_id in (10, 0):
        spark.range(start_id, start_id + 10).write.parquet(source_path, mode="append")
        guarded_df = spark.read.parquet(source_path).filter(
            f"assert_true(id < {start_id + 10}) IS NULL"
        )
        load_in_order(table, guarded_df, "id", whole_files=True)
    assert_rows(table.read(), spark.range(20))


def test_delete_rewrites_only_files_with_matching_rows(spark, tmp_path):
    Table(spark, str(tmp_path)).append(spark.range(40, numPartitions=4))
    table = Table(spark, str(tmp_path))
    files_before = set(table.read().inputFiles())
    for deleted_id in (5, 35):
        delete_where(table, col("id") == deleted_id)
    assert_rows(table.read(), spark.range(40).filter("id NOT IN (5, 35)"))
    superseded = files_before - set(table.read().inputFiles())
    assert len(superseded) == 2 and {Path(p).name for p in table.unused_paths()} == {
        Path(p).name for p in superseded
    }


def test_attached_view_counts_rows_exactly_once_across_restarts_and_inserts(
    spark, table, tmp_path
):
    def open_view():
        measures = Measures(n_old=count(col(IS_BACKFILLED)), n_rows=count())
        return AttachedView(table, str(tmp_path / "view"), ["id"], measures)

    open_view().fill(max_steps=1)
    for seq in (6, 7):
        table.append(frame(spark, SCHEMA, [("west", 1, seq, 0), ("north", 3, -seq, 0)]))
        for step in (AttachedView.catch_up, AttachedView.fill) * 2:
            step(open_view())
    assert_rows(open_view().read(), [(1, 4, 6), (2, 1, 1), (3, 0, 2)])

    table.append(frame(spark, SCHEMA, SECOND_LOAD))
    table.compact()
    with pytest.raises(ConcurrentWriteError, match="caught up"):
        open_view().catch_up()


def test_small_parts_are_compacted_incrementally(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        Layout(sort_by=["id"], merge=partial(sum_by_key, order="seq")),
    )
    for load_id in [*range(2 * PARTS_PER_LEVEL + 1), 3]:
        table.append(
            frame(spark, SCHEMA, [("east", 1, load_id, 1)]), Load("writer", load_id)
        )
        table.compact_small_parts()
    assert len(table.parts()) == 3
    assert_rows(table.read_merged(), [("east", 1, 0, 2 * PARTS_PER_LEVEL + 1)])


def test_delete_purges_rows_from_storage_including_entire_partitions(table, tmp_path):
    untouched_files = {
        path for path, rows in files(tmp_path).items() if rows[0]["seq"] == 4
    }
    delete_where(table, expr("place = 'west' OR nullif(salary, 500) < 150"))
    assert sorted(row["seq"] for rows in files(tmp_path).values() for row in rows) == [
        2,
        4,
    ]
    assert untouched_files <= set(files(tmp_path))
    assert table.unused_paths() == []


def test_unused_files_from_another_run_are_listed_but_not_deleted(
    spark, table, tmp_path
):
    files_before = set(files(tmp_path))
    reopened = Table(spark, table.folder.path)
    delete_where(reopened, col("place") == "west")
    assert_rows(reopened.read().select("seq"), [(1,), (2,), (4,)])
    assert files_before <= set(files(tmp_path))
    assert len(reopened.unused_paths()) == 2


def test_update_uses_original_values_and_can_change_partition(table):
    assignments = {"place": lit("north"), "id": col("salary"), "salary": col("id")}
    update_where(table, col("seq") == 1, assignments)
    assert_rows(table.read(["north"]), [("north", 100, 1, 2)])
    assert table.read().count() == 5


def test_interrupted_move_resumes_without_duplicates(
    spark, table, tmp_path, monkeypatch
):
    archive = Table(spark, str(tmp_path / "archive"), KEEP_LATEST_LAYOUT)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maintenance, "delete_where", stop)
        move_where(table, archive, col("seq") <= 2, "seq")
    move_where(table, archive, col("seq") <= 3, "seq")
    assert_rows(archive.read(), FIRST_LOAD)
    assert_rows(table.read(), SECOND_LOAD)


def test_replacing_stale_parts_raises_concurrent_write_error(table):
    parts = table.parts()
    table.compact()
    with pytest.raises(ConcurrentWriteError):
        table.replace_parts(parts, table.read_parts(parts))


def test_schema_and_layout_are_persisted_with_table(spark, tmp_path):
    schema = StructType(
        [
            column("x", LongType(), "A number", default="7"),
            column("twice", LongType(), on_write="coalesce(x, 0) * 2"),
            column("label", StringType(), on_read="concat('#', x)"),
        ]
    )
    Table(spark, str(tmp_path), Layout(schema, append_only=True)).append(
        frame(spark, "x int", [(1,)])
    )
    reopened = Table(spark, str(tmp_path))
    reopened.append(frame(spark, "x int, twice int", [(None, 99)]))
    assert_rows(reopened.read(), [(1, 2, "#1"), (7, 14, "#7")])
    assert reopened.read().schema["x"].metadata["comment"] == "A number"
    assert all(
        list(row) == ["x", "twice"] for rows in files(tmp_path).values() for row in rows
    )
    with pytest.raises(ReadOnlyError):
        delete_where(reopened, lit(False))
    with pytest.raises(ReadOnlyError):
        update_where(reopened, lit(True), {"x": lit(1)})
    with pytest.raises(ValueError, match="different layout"):
        Table(spark, str(tmp_path), Layout(schema, sort_by=["x"])).read()


def test_primary_key_must_be_prefix_of_sort_key():
    Layout(sort_by=["id", "name"], primary_key=["id"])
    with pytest.raises(ValueError, match="prefix"):
        Layout(sort_by=["id", "name"], primary_key=["name"])


def test_shards_are_independent_tables(spark, tmp_path):
    shards = [
        Table(spark, str(tmp_path / str(shard_id)), Layout(sort_by=["id"]))
        for shard_id in range(3)
    ]
    sharded = ShardedTable(shards, "id")
    schema = "id int, name string"
    shards[0].append(frame(spark, schema, [(1, "direct")]))
    sharded.append(frame(spark, schema, [(3, "a"), (4, "b"), (-1, None)]))
    assert_rows(
        sharded.read(), [(1, "direct", 0), (3, "a", 0), (4, "b", 1), (-1, None, 2)]
    )
    assert_rows(shards[1].read(), [(4, "b")])

    mismatched_shard = Table(spark, str(tmp_path / "stranger"))
    mismatched_shard.append(frame(spark, "id bigint, name string", []))
    with pytest.raises(ValueError, match="differs in schema"):
        ShardedTable([*shards, mismatched_shard], "id").read()


def test_cached_view_is_dropped_and_unpersisted_on_exit(spark):
    df = spark.range(5)
    with named_view("numbers", df, in_memory=True):
        assert spark.catalog.isCached("numbers")
        assert_rows(spark.sql("SELECT sum(id) FROM numbers"), [(10,)])
    assert not spark.catalog.tableExists("numbers")
    assert not df.storageLevel.useMemory
