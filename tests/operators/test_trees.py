import random

from tests.support.compare import assert_rows
from tests.support.rows import frame
from tidetable.operators.trees import resolve_trees
from tidetable.session import overridden


def test_resolve_trees_handles_long_shuffled_chains_stars_and_cycles(spark, hot_groups):
    chain = random.Random(0).sample(range(1_000, 9_000), 700)
    star_leaves = range(10, 200)
    edges = [
        (chain[0], -1),
        *zip(chain[1:], chain),
        (9, None),
        *[(leaf, 9) for leaf in star_leaves],
    ]
    cyclic_edges = [(1, 1), (2, 3), (3, 4), (4, 2), (5, 4)]
    expected = [(node, chain[0], depth, 700) for depth, node in enumerate(chain)]
    expected += [(9, 9, 0, 191), *[(leaf, 9, 1, 191) for leaf in star_leaves]]
    expected += [(node, None, None, None) for node, _ in cyclic_edges]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        trees_df = resolve_trees(
            frame(spark, "id bigint, parent bigint", edges * 2 + cyclic_edges),
            "id",
            "parent",
        )
        assert_rows(trees_df, expected)
