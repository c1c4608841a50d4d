"""Incrementally build trees from parent links, emitting a changelog as they grow and merge.

A node belongs to the tree of each ancestor for one *root interval* (``stint`` in column names): from
when the path to that ancestor is complete until the ancestor's parent arrives. The intervals of
consecutive paths compose, so pointer jumping computes them for all arrival batches at once, in
O(log depth) iterations.

Between micro-batches, a root stores the aggregates of its whole tree and every other node stores only
a pointer to its root. A micro-batch reads only the ancestors and orphaned children of its own nodes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import coalesce, col, count_if, expr, lead, lit, struct, when

from tidetable.functions.measures import Measures, maximum, total
from tidetable.functions.time import END_OF_TIME_MS, START_OF_TIME_MS
from tidetable.operators.reconcile import keep_latest
from tidetable.plans.pieces import WindowFrame
from tidetable.streaming.arrivals import BATCH_MS
from tidetable.streaming.state import HistoryTable, State

NODES = HistoryTable(
    "nodes", ["node"], shrink=partial(keep_latest, keys=["node"], order="_revision")
)
ORPHANS = HistoryTable("orphans", ["parent"])

# A path runs from ``node`` up to ``top``, whose parent ``next`` is ``distance`` edges higher.
PATH_COLUMNS = [
    "node",
    "since",
    "top",
    "depth",
    "next",
    "distance",
    "complete",
    "stints",
]
EMPTY_ROOT_INTERVALS_SQL = "CAST(array() AS array<struct<root: bigint, depth: bigint, since: bigint, until: bigint>>)"
COMPOSE_ROOT_INTERVALS_SQL = """
    concat(
        stints,
        transform(
            filter(
                concat(
                    array(named_struct('root', top, 'depth', -distance, 'since', complete, 'until', its.since)),
                    coalesce(its.stints, array())),
                s -> s.until > complete),
            s -> named_struct(
                'root', s.root, 'depth', depth + distance + s.depth,
                'since', greatest(s.since, complete), 'until', s.until)))
"""


def emit_tree_changes(
    state: State,
    batched_df: DataFrame,
    node_col: str,
    parent_col: str,
    sums: Mapping[str, Column],
) -> DataFrame:
    """For each arrival batch, retract superseded trees with ``sign`` -1 and emit new ones with +1.

    Each tree has its ``root``, ``tree_size``, ``max_depth`` and the integer ``sums`` over its nodes. Each
    node must appear only once. A node whose parent has not arrived is a root, and a node whose path
    enters a cycle belongs to no tree.
    """
    value_cols = [
        coalesce(value, lit(0)).cast("long").alias(name) for name, value in sums.items()
    ]
    edge_exprs = (
        f"bigint({node_col}) AS node",
        f"bigint({parent_col}) AS parent",
        "1L AS distance",
        f"{BATCH_MS} AS since",
    )
    new_nodes_df = batched_df.select(
        *map(expr, [*edge_exprs, "1L AS tree_size", "0L AS max_depth"]), *value_cols
    )
    nodes_df = _with_related_stored_nodes(state, state.store(new_nodes_df))
    paths_df = (
        _resolve_root_paths(state, nodes_df)
        .drop("since", "distance")
        .join(nodes_df, "node")
    )

    open_interval_sql = f"named_struct('root', top, 'depth', depth, 'since', complete, 'until', {END_OF_TIME_MS})"
    root_interval = expr(
        f"explode(if(next IS NULL, array_append(stints, {open_interval_sql}), stints))"
    )
    members_df = paths_df.filter("tree_size > 0").withColumn("stint", root_interval)
    measures = Measures(
        tree_size=total("tree_size"),
        max_depth=maximum(expr("stint.depth + max_depth")),
        **{name: total(name) for name in sums},
    )
    increments_df = measures.start(
        members_df, ["stint.root", "stint.since", "stint.until"]
    )
    valid_until = coalesce(
        lead("since").over(Window.partitionBy("root").orderBy("since")), "until"
    )
    running_aggs = measures.finished_over(WindowFrame.THROUGH.window(["root"], "since"))
    versions_df = state.shared(
        increments_df.select("root", "since", valid_until.alias("until"), *running_aggs)
    )
    _save_tree_state(
        state,
        paths_df,
        versions_df.filter(col("until") == END_OF_TIME_MS),
        measures.names,
    )

    changes = expr(f"stack(2, since, 1, until, -1) AS ({BATCH_MS}, sign)")
    is_arrival_batch = (col(BATCH_MS) > START_OF_TIME_MS) & (
        col(BATCH_MS) < END_OF_TIME_MS
    )
    return versions_df.select("root", *measures.names, changes).filter(is_arrival_batch)


def _with_related_stored_nodes(state: State, new_nodes_df: DataFrame) -> DataFrame:
    """Union the new nodes with their stored orphaned children and their stored ancestors."""
    nodes_df = new_nodes_df
    frontier_df = new_nodes_df.selectExpr("parent AS node")
    if (
        orphans_df := state.recall(ORPHANS, new_nodes_df.selectExpr("node AS parent"))
    ) is not None:
        frontier_df = frontier_df.union(orphans_df.select("node"))
    while (
        stored_df := state.recall(
            NODES, frontier_df.dropna().join(nodes_df, "node", "left_anti")
        )
    ) is not None:
        if stored_df.isEmpty():
            break
        stored_df = state.store(
            stored_df.withColumn("since", lit(START_OF_TIME_MS)).select(
                new_nodes_df.columns
            )
        )
        nodes_df = nodes_df.union(stored_df)
        frontier_df = stored_df.selectExpr("parent AS node")
    return nodes_df


def _resolve_root_paths(state: State, nodes_df: DataFrame) -> DataFrame:
    """Resolve each node's path to its root (``next`` is null), or once around the cycle that it enters."""
    initial_df = nodes_df.selectExpr(
        "node",
        "since",
        "node",
        "0L",
        "parent",
        "distance",
        "since",
        EMPTY_ROOT_INTERVALS_SQL,
    ).toDF(*PATH_COLUMNS)
    resolved_df = initial_df.filter("next IS NULL")
    pending_df = initial_df.filter("next IS NOT NULL")
    while True:
        ancestors_df = resolved_df.union(pending_df).select(
            col("node").alias("next"), struct(*PATH_COLUMNS).alias("its")
        )
        extended_df = pending_df.join(ancestors_df, "next", "left").selectExpr(
            "node",
            "since",
            "coalesce(its.top, top)",
            "depth + coalesce(distance + its.depth, 0)",
            "its.next",
            "its.distance",
            "greatest(complete, its.complete)",
            COMPOSE_ROOT_INTERVALS_SQL,
            "its.next IS NULL OR its.complete > complete",
        )
        observation = Observation()
        observed_df = extended_df.toDF(*PATH_COLUMNS, "has_changed").observe(
            observation, count_if("has_changed").alias("n_changed")
        )
        paths_df = state.store(observed_df.select(PATH_COLUMNS))
        resolved_df = resolved_df.union(paths_df.filter("next IS NULL"))
        pending_df = paths_df.filter("next IS NOT NULL")
        if not observation.get.get("n_changed"):
            return resolved_df.union(pending_df)


def _save_tree_state(
    state: State, paths_df: DataFrame, trees_df: DataFrame, measure_names: list[str]
) -> None:
    """Save roots with their tree aggregates and other nodes as root pointers. Rootless nodes point to themselves."""
    is_root = expr("next IS NULL AND top = node")
    pointers_df = paths_df.select(
        "node",
        when(is_root, col("parent"))
        .otherwise(expr("if(next IS NULL, top, node)"))
        .alias("parent"),
        expr("if(next IS NULL, greatest(depth, 1), 1) AS distance"),
        lit(state.batch_id).cast("long").alias("_revision"),
    )
    state.remember(
        NODES,
        pointers_df.join(
            trees_df.select(col("root").alias("node"), *measure_names), "node", "left"
        ),
    )
    is_new_orphan = (
        is_root & col("parent").isNotNull() & (col("since") > START_OF_TIME_MS)
    )
    state.remember(ORPHANS, paths_df.filter(is_new_orphan).select("parent", "node"))
