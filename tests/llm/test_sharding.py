"""Tests that shards are balanced in size and preserve the overall source distribution."""

from collections import Counter

import pyarrow.parquet as pq

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    with_edge_case_ids,
)
from tests.support.compare import assert_rows, collect_rows
from tests.support.rows import group_by_key
from tidetable.llm.sharding import assign_shards, write_shards
from tidetable.session import overridden

SOURCE_SIZES = {"hot": 700, "mid": 210, None: 77, "": 15, "rare": 1}
ROWS = [(n, "", source) for n, source in enumerate(Counter(SOURCE_SIZES).elements())]


def collect_shard_assignments(docs, n_shards, **options):
    return collect_rows(
        assign_shards(docs, n_shards, **options).select(
            "shard", "slot", "source", "doc_id"
        )
    )


def assert_balanced(rows, n_shards):
    shards = group_by_key(rows)
    assert set(shards) <= set(range(n_shards))
    sizes = [len(shards[shard_id]) for shard_id in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(
        sorted(row[1] for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )


def test_shards_are_stratified_by_source(spark):
    rows = collect_shard_assignments(documents(spark, ROWS), 7)
    assert sorted(row[3] for row in rows) == list(range(len(ROWS)))
    assert_balanced(rows, 7)
    counts = Counter((shard, source) for shard, _, source, _ in rows)
    assert all(
        abs(counts[shard, source] - size / 7) <= 2
        for shard in range(7)
        for source, size in SOURCE_SIZES.items()
    )


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, ROWS)
    baseline = collect_shard_assignments(docs, 4)
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(collect_shard_assignments(docs.repartition(5), 4), baseline)
    assert sorted(collect_shard_assignments(docs, 4, seed=1)) != sorted(baseline)


def test_assignment_of_duplicate_and_null_ids_is_independent_of_input_order(spark):
    rows = [(None if n % 2 else 7, f"text {n}") for n in range(200)]
    forward_df, reversed_df = (
        assign_shards(documents(spark, input_rows), 4)
        for input_rows in (rows, rows[::-1])
    )
    assert_rows(forward_df, reversed_df)


def test_text_column_is_scanned_once(spark, tmp_path, capsys):
    documents(spark, ROWS).select("doc_id", "text", "source").write.parquet(
        str(tmp_path / "docs")
    )
    assign_shards(spark.read.parquet(str(tmp_path / "docs")), 4).explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert sum("text:" in scan for scan in scans) == 1


def test_preserves_input_columns_on_edge_cases(spark):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    docs = documents(spark, rows).withColumnRenamed("lang", "slot")
    assert_balanced(collect_shard_assignments(docs, 20), 20)
    passthrough_df = assign_shards(docs, 20).select(
        "doc_id", "text", *CONFLICTING_COLUMNS
    )
    assert_rows(
        passthrough_df, [(*row, *"x" * len(CONFLICTING_COLUMNS)) for row in rows]
    )
    assert collect_shard_assignments(documents(spark, []), 3) == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(documents(spark, ROWS), 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(501))
