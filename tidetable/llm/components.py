"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col

from tidetable.llm.plans import TempTables, fits_broadcast, salted_lookup_join


def find_component_roots(edges: DataFrame, temp_tables: TempTables) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has endpoint columns ``a`` and ``b``. Each iteration hooks nodes to their smallest
    neighbour, flattens the trees by pointer jumping, and contracts the graph to the much smaller
    set of edges between different trees.
    """
    roots = None
    while True:
        directed = edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
        parents = _compress_paths(
            temp_tables.store(
                directed.groupBy("node").agg(F.min("root").alias("root"))
            ),
            temp_tables,
        )
        roots = parents if roots is None else temp_tables.store(merged(roots, parents))
        contracted = replace_with_roots(
            replace_with_roots(edges, "a", parents, spread_by="b"),
            "b",
            parents,
            spread_by="a",
        )
        edges = temp_tables.store(contracted.filter("a != b"))
        if not edges.count():
            return roots


def merged(roots: DataFrame, new_roots: DataFrame) -> DataFrame:
    """Merge two node-to-root mappings, resolving existing roots through ``new_roots``."""
    return replace_with_roots(roots, "root", new_roots, spread_by="node").unionByName(
        new_roots
    )


def replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its stored root, leaving unmatched nodes unchanged."""
    lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    if fits_broadcast(roots):
        joined = df.join(broadcast(lookup), column, "left")
    else:
        joined = salted_lookup_join(df, lookup, [column], spread_by, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(df.columns)


def _compress_paths(parents: DataFrame, temp_tables: TempTables) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    while True:
        updated = replace_with_roots(
            parents.withColumn("parent", col("root")), "root", parents, spread_by="node"
        )
        if not updated.filter("root != parent").count():
            return parents
        parents = temp_tables.store(updated.drop("parent"))
