"""Find the root of every node in a forest of child-parent edges using pointer jumping.

Each node tracks its highest known ancestor (``top``), its distance from that ancestor (``depth``)
and that ancestor's parent (``next``). Each iteration merges in the state of ``next``, doubling the
distance covered, so a chain of a million edges takes at most twenty iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import pyarrow as pa
import pyarrow.compute as arrow
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tidetable.plans.pieces import WindowFrame, RangePartitioner, RunningAggregate
from tidetable.session import new_work_folder
from tidetable.tables.table import Table


def resolve_trees(
    edges_df: DataFrame, node_col: str, parent_col: str, near: Sequence[str] = ()
) -> DataFrame:
    """Return the ``root``, ``depth`` and ``tree_size`` for each distinct node.

    A node whose parent is null or unknown is a root. All three values are null for a node that
    is part of a cycle or leads into one.

    Args:
        near: sort columns that place most nodes close to their parents. Only reduces iterations.
    """
    initial_df = (
        edges_df.select(
            *near, col(node_col).alias("node"), col(parent_col).alias("next")
        )
        .distinct()
        .sort(*near, "node")
        .selectExpr("node", "node AS top", "0L AS depth", "next")
    )
    state_table = Table(edges_df.sparkSession, new_work_folder(edges_df.sparkSession))
    state_table.append(
        initial_df.mapInArrow(_resolve_within_batches, initial_df.schema).withColumn(
            "step", lit(0)
        )
    )
    for iteration in count(1):
        observation = Observation()
        updated_df = _advance_to_ancestors(state_table, iteration)
        state_table.append(
            updated_df.observe(
                observation, expr("count_if(next IS NULL) AS n_finished")
            )
        )
        # Each unresolved chain with a root resolves at least one node per iteration.
        if not observation.get.get("n_finished"):
            break

    nodes_df = state_table.read()
    resolved_df = nodes_df.filter("next IS NULL").selectExpr(
        "node", "top AS root", "depth"
    )
    tree_size = RunningAggregate(F.sum, lit(1), WindowFrame.WHOLE)
    with_size_df = RangePartitioner.find(resolved_df, ["root"], "node").scan(
        resolved_df, tree_size=tree_size
    )
    unresolved_df = nodes_df.filter(col("step") == iteration).select("node")
    return with_size_df.unionByName(
        unresolved_df, allowMissingColumns=True
    ).withColumnRenamed("node", node_col)


def _advance_to_ancestors(state_table: Table, iteration: int) -> DataFrame:
    """Apply one pointer jump to the nodes left unresolved by the previous iteration."""
    unresolved_df = (
        state_table.read_parts(state_table.parts()[-1:])
        .filter("next IS NOT NULL")
        .drop("step")
    )
    current_df = (
        state_table.read()
        .filter(f"next IS NULL OR step = {iteration - 1}")
        .drop("step")
    )
    return unresolved_df.join(
        current_df.toDF("next", "its_top", "its_depth", "its_next"), "next", "left"
    ).selectExpr(
        "node",
        "coalesce(its_top, top) AS top",
        "depth + coalesce(its_depth + 1, 0) AS depth",
        "its_next AS next",
        f"{iteration} AS step",
    )


def _resolve_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve ancestors within each Arrow batch, as a first pass that needs no shuffle."""
    for batch in batches:
        node, ancestor, depth, next_node = batch.columns
        for _ in range(batch.num_rows.bit_length()):
            next_index = arrow.index_in(next_node, value_set=node)
            ancestor = arrow.coalesce(ancestor.take(next_index), ancestor)
            depth = arrow.add(depth, arrow.add(depth.take(next_index), 1).fill_null(0))
            next_node = arrow.if_else(
                next_index.is_valid(), next_node.take(next_index), next_node
            )
        yield pa.record_batch([node, ancestor, depth, next_node], schema=batch.schema)
