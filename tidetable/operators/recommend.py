"""Cluster-based item recommendations.

Users are assigned to a fixed number of clusters by item preference, and each user is recommended
their cluster's top items that they have not seen. Every step is linear in the number of
interactions: there are no pairwise comparisons of users or items.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    nullif,
    posexplode,
    row_number,
    sequence,
)

from tidetable.operators.joins import lookup_join
from tidetable.plans.materialize import materialize
from tidetable.plans.pieces import RangePartitioner, RunningAggregate
from tidetable.plans.salting import HotKeys

# Additive smoothing for per-cluster item counts, limiting one user's influence on a rare item.
SMOOTHING = 0.5
# Weight of an item's user count within a cluster relative to its average count across clusters.
GROUP_WEIGHT = 4


@dataclass(frozen=True)
class GroupRecommender:
    """A deterministic cluster-based recommender and its hyperparameters."""

    n_groups: int = 24
    n_iterations: int = 2

    def __post_init__(self) -> None:
        if self.n_groups < 1 or self.n_iterations < 1:
            raise ValueError("There must be at least one group and one iteration")

    def recommend(
        self, interactions_df: DataFrame, user_col: str, item_col: str, n_items: int
    ) -> DataFrame:
        """Return each user's top ``n_items`` unseen items by ``rank_no``, or all if fewer exist."""
        pairs_df = interactions_df.select(
            col(user_col).alias("user"), col(item_col).alias("item")
        )
        seen_df = materialize(pairs_df.distinct())
        hot_keys = HotKeys.find(seen_df, "item")
        assignments_df = self._seed(seen_df)
        for _ in range(self.n_iterations):
            assignments_df = self._regroup(
                seen_df, materialize(assignments_df), hot_keys
            )
        assignments_df = materialize(assignments_df)
        top_items_df = _top_unseen_items(
            assignments_df, self._rank_items(seen_df, assignments_df), seen_df, n_items
        )
        return top_items_df.toDF(user_col, "rank_no", item_col)

    def _seed(self, seen_df: DataFrame) -> DataFrame:
        """Seed clusters with the top items and assign each user to the least popular seed they saw."""
        seed_items = (
            seen_df.groupBy("item")
            .count()
            .orderBy(desc("count"), "item")
            .take(self.n_groups)
        )
        seed_rank = array_position(
            array(*[lit(row["item"]) for row in seed_items]), col("item")
        )
        return seen_df.groupBy("user").agg(
            F.max(nullif(seed_rank, lit(0))).alias("taste"),
            count("item").alias("n_seen"),
        )

    def _audiences(self, clustered_df: DataFrame) -> DataFrame:
        """Count each item's users per cluster, as an array, and in total."""
        counts_sql = ", ".join(
            f"count_if(taste = {cluster_id})"
            for cluster_id in range(1, self.n_groups + 1)
        )
        return clustered_df.groupBy("item").agg(
            expr(f"array({counts_sql})").alias("audience"),
            count("taste").alias("n_users"),
        )

    def _regroup(
        self, seen_df: DataFrame, assignments_df: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Reassign each user to the cluster with the highest leave-one-out log lift for their items."""
        cluster_sizes = dict(
            assignments_df.filter("taste IS NOT NULL")
            .groupBy("taste")
            .sum("n_seen")
            .collect()
        )

        def build_score_sql(cluster_id: int) -> str:
            share = cluster_sizes.get(cluster_id, 0) / max(
                sum(cluster_sizes.values()), 1
            )
            observed = f"audience[{cluster_id - 1}] - int(taste <=> {cluster_id}) + {SMOOTHING}D"
            expected = f"(n_users - int(taste IS NOT NULL)) * {share}D + {SMOOTHING}D"
            # Sum integers so that the result does not depend on summation order.
            return f"sum(bigint(1000 * ln(({observed}) / ({expected}))))"

        clustered_df = seen_df.join(assignments_df.drop("n_seen"), "user")
        scores_sql = ", ".join(
            build_score_sql(cluster_id) for cluster_id in range(1, self.n_groups + 1)
        )
        return (
            lookup_join(
                clustered_df, self._audiences(clustered_df), hot_keys, "has_audience"
            )
            .groupBy("user")
            .agg(
                expr(f"array({scores_sql})").alias("scores"),
                count("item").alias("n_seen"),
            )
            .selectExpr(
                "user", "array_position(scores, array_max(scores)) AS taste", "n_seen"
            )
        )

    def _rank_items(self, seen_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
        """Rank all items by score within each cluster, returning the rank as ``position``."""
        user_counts_df = materialize(
            self._audiences(seen_df.join(assignments_df, "user"))
        )
        score_sql = f"col * {GROUP_WEIGHT * self.n_groups} + n_users"
        scored_df = user_counts_df.select(
            "item", "n_users", posexplode("audience")
        ).selectExpr(
            "bigint(pos + 1) AS taste",
            f"struct(-({score_sql}) AS score, item) AS preference",
        )
        partitioner = RangePartitioner.find(scored_df, ["taste"], "preference")
        ranked_df = partitioner.scan(
            scored_df, position=RunningAggregate(F.sum, lit(1))
        )
        return ranked_df.select("taste", "position", "preference.item")


def _top_unseen_items(
    assignments_df: DataFrame, ranked_df: DataFrame, seen_df: DataFrame, n_items: int
) -> DataFrame:
    """Return each user's top ``n_items`` unseen items, which always rank within ``n_seen + n_items``."""
    positions = explode(sequence(lit(1), col("n_seen") + n_items))
    rank_no = row_number().over(Window.partitionBy("user").orderBy("position"))
    return (
        assignments_df.withColumn("position", positions)
        .join(ranked_df, ["taste", "position"])
        .join(seen_df, ["user", "item"], "left_anti")
        .select("user", rank_no.alias("rank_no"), "item")
        .filter(col("rank_no") <= n_items)
    )
