"""An exact Jaccard self-join on word shingles, with near duplicates grouped into connected components.

Two documents are a candidate pair if both appear in the posting list of a shingle that could be their
first common shingle. Their full texts are compared only if their adaptive prefixes also have the
required number of matches. Identical shingle sets are deduplicated up front.

Grouping never generates pairs that are already in the same component, as they cannot change the result.
Each document is first compared with the leaders (representative documents) of its longest posting lists,
which merges a large cluster in linear time. All remaining candidates across components are then
verified, so no connection is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tidetable.llm.arrays import map_chunks
from tidetable.llm.components import merged, replace_with_roots, find_component_roots
from tidetable.llm.corpus import select_unique_documents
from tidetable.llm.plans import (
    TempTables,
    join_by_id,
    salted_lookup_join,
    get_small_batch_settings,
    with_group_aggregates,
)
from tidetable.llm.prefixes import (
    SimilaritySettings,
    build_adaptive_prefixes,
    fingerprint_shingle_sets,
)
from tidetable.plans.materialize import materialize
from tidetable.session import overridden

# Long posting lists are split into hash buckets (cells) of about this many documents.
CELL_POSTINGS = 500

# Run another round of leader comparisons while the remaining pairs exceed this many comparisons per posting.
COMPARISONS_PER_POSTING = 2
LEADERS_PER_ATTEMPT = 2

POSTING_COLUMNS = ["doc_id", "component", "size", "position"]
PAIR_COLUMNS = ["a_id", "b_id", "a", "b"]
"""The two document ids of a pair, followed by their current component ids."""


def find_similar_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its near-duplicate component.

    A text shorter than one shingle is treated as a single shingle. A null text, or one without words,
    has no shingles and matches nothing. Long texts are not truncated, and the similarity threshold is
    inclusive. Rows are deduplicated by id, keeping the maximum text, and rows with a null id are
    dropped. Empty input gives empty output. Shingles are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    with overridden(spark, get_small_batch_settings(spark)), TempTables(
        spark
    ) as temp_tables:
        join = _SelfJoin(select_unique_documents(docs), similarity, temp_tables)
        grouped = replace_with_roots(
            join.members, "component", join.roots(), spread_by="doc_id"
        )
        return materialize(grouped.toDF("doc_id", "n_shingles", "component_id"))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the members of each class of identical shingle sets, and all similarity edges between classes.

    Members have ``doc_id``, ``n_shingles`` and ``class_id``, which is the smallest id in their class.
    Edges have the class ids ``a`` and ``b``, with ``a < b``, and their ``jaccard`` similarity. The edge
    count is quadratic in the size of a near-duplicate cluster, so use :func:`find_similar_groups` for
    deduplication. See that function for how edge cases in the input are handled.
    """
    spark = docs.sparkSession
    with overridden(spark, get_small_batch_settings(spark)), TempTables(
        spark
    ) as temp_tables:
        join = _SelfJoin(select_unique_documents(docs), similarity, temp_tables)
        edges = join.all_links().selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "jaccard"
        )
        return materialize(
            join.members.toDF("doc_id", "n_shingles", "class_id")
        ), materialize(edges)


class _SelfJoin:
    """A self-join over the materialized prefixes of distinct shingle sets and their corresponding texts."""

    def __init__(
        self, texts: DataFrame, similarity: SimilaritySettings, temp_tables: TempTables
    ) -> None:
        self._similarity = similarity
        self._scratch = temp_tables
        fingerprints = temp_tables.store(fingerprint_shingle_sets(texts, similarity))
        grouped = with_group_aggregates(
            fingerprints, ["fingerprint"], "doc_id", first=F.min("doc_id")
        )
        self.members = temp_tables.store(
            grouped.selectExpr(
                "doc_id", "size", "if(size > 0, first, doc_id) AS component"
            )
        )

        deduplicated = join_by_id(
            texts,
            self.members.filter("doc_id != component").select("doc_id"),
            "left_anti",
        )
        sizes = self.members.filter("doc_id = component")
        self._prefixes = temp_tables.store(
            build_adaptive_prefixes(deduplicated, sizes, similarity)
        )
        self._texts = temp_tables.store(
            join_by_id(texts, self._prefixes.select("doc_id"), "left_semi")
        )

        # Tokens in a prefix extension can be additional matches but never the first, so they are not indexed.
        base_prefix = "posexplode(slice(arrays_zip(tokens, frequencies), 1, size(tokens) - int(matches) + 1))"
        self._postings = self._prefixes.selectExpr(
            "doc_id", "size", "unshared", base_prefix
        ).selectExpr(
            "col.tokens AS token",
            f"ceil(col.frequencies / {CELL_POSTINGS}) AS n_cells",
            "doc_id",
            "doc_id AS component",
            "size",
            "unshared + pos AS position",
        )

    def all_links(self) -> DataFrame:
        """Return every similar pair of distinct shingle sets."""
        return self._links(
            self._remaining_pairs(self._scratch.store(self._contested(self._postings)))
        )

    def roots(self) -> DataFrame:
        """Map each non-root shingle set to its root, the smallest id in its connected component."""
        store = self._scratch.store
        roots = None
        postings = self._postings
        budget = COMPARISONS_PER_POSTING * postings.count()
        active = self._contested(postings)
        while True:
            new_roots = self._connected(self._leader_pairs(active))
            roots = new_roots if roots is None else store(merged(roots, new_roots))
            postings = active = store(
                self._contested(
                    replace_with_roots(
                        postings, "component", new_roots, spread_by="doc_id"
                    )
                )
            )
            comparisons = (
                active.filter("component != leader.component")
                .agg(F.sum("n_postings"))
                .first()[0]
            )
            if not comparisons:
                return roots
            if comparisons <= budget or not new_roots.count():
                return store(
                    merged(roots, self._connected(self._remaining_pairs(active)))
                )

    def _connected(self, pairs: DataFrame) -> DataFrame:
        return find_component_roots(self._links(pairs).select("a", "b"), self._scratch)

    def _contested(self, postings: DataFrame) -> DataFrame:
        """Return the postings that could still connect two components, with their ``cell`` and list ``leader``.

        The leader has the lowest fraction of rarer shingles, so it is the most representative of its posting list.
        """
        postings = postings.select("token", "n_cells", *POSTING_COLUMNS)
        list_stats = postings.groupBy("token", "n_cells").agg(
            F.min(struct(expr("position / size AS rarity"), *POSTING_COLUMNS)).alias(
                "leader"
            ),
            count("*").alias("n_postings"),
            F.min("size").alias("smallest"),
            (F.min("component") != F.max("component")).alias("is_mixed"),
        )
        cells = (
            list_stats.filter("is_mixed")
            .withColumn("cell", _explode_cells())
            .drop("n_cells", "is_mixed")
        )
        salted = postings.withColumn("cell", pmod(xxhash64("doc_id"), "n_cells")).join(
            cells, ["token", "cell"]
        )
        max_position = col("size") - self._overlap(col("size"), col("smallest"))
        return salted.filter(col("position") <= max_position).drop("smallest")

    def _leader_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each document with the leaders from other components whose posting lists cost the most to probe."""
        matches = postings.select(
            struct(*POSTING_COLUMNS).alias("one"),
            col("leader").alias("other"),
            "n_postings",
        )
        pairs = (
            self._first_meetings(matches)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.sum("n_postings").alias("n_postings"))
        )
        rank = row_number().over(
            Window.partitionBy("a_id").orderBy(desc("n_postings"), "b_id")
        )
        return (
            pairs.withColumn("rank", rank)
            .filter(col("rank") <= LEADERS_PER_ATTEMPT)
            .select(*PAIR_COLUMNS)
        )

    def _remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs. Only documents outside the leader's component need to probe a posting list."""
        posting = struct(*POSTING_COLUMNS)
        is_probe = col("component") != col("leader.component")
        probes = postings.filter(is_probe).select(
            "token", _explode_cells().alias("cell"), posting.alias("one")
        )
        index = postings.select(
            "token", "cell", posting.alias("other"), is_probe.alias("searches")
        )
        matches = probes.join(index, ["token", "cell"]).filter(
            "NOT searches OR one.doc_id < other.doc_id"
        )
        sides = [expr(f"struct({side}_id AS id, {side} AS group)") for side in "ab"]
        ordered = self._first_meetings(matches).select(
            least(*sides).alias("low"), greatest(*sides).alias("high")
        )
        return (
            ordered.select("low.id", "high.id", "low.group", "high.group")
            .toDF(*PAIR_COLUMNS)
            .distinct()
        )

    def _first_meetings(self, matches: DataFrame) -> DataFrame:
        """Apply the positional filter: keep cross-component matches early enough to be the first common shingle."""
        left, right = col("one"), col("other")
        max_overlap = least(
            left["size"] - left["position"], right["size"] - right["position"]
        )
        is_candidate = (left["component"] != right["component"]) & (
            max_overlap >= self._overlap(left["size"], right["size"])
        )
        pair = left["doc_id"], right["doc_id"], left["component"], right["component"]
        return matches.filter(is_candidate).withColumns(dict(zip(PAIR_COLUMNS, pair)))

    def _with_enough_matches(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs whose prefixes share at least as many tokens as the shorter prefix extension requires."""
        prefixes = self._prefixes.select(
            "doc_id", struct("size", "unshared", "matches", "tokens").alias("value")
        )
        sides = col("one"), col("other")
        overlap = self._overlap(*[side["size"] for side in sides])
        required = least("one.matches", "other.matches")
        left, right = (
            F.slice(
                side["tokens"],
                1,
                (side["size"] - overlap + required - side["unshared"]).cast("int"),
            )
            for side in sides
        )
        n_matches = F.size(left) - F.size(array_except(left, right))
        return (
            self._with_both(pairs, prefixes)
            .filter(n_matches >= required)
            .select(*PAIR_COLUMNS)
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return components ``a`` and ``b`` and the ``jaccard`` similarity of candidates that meet the threshold."""
        similarity = self._similarity

        def verify_chunk(chunk: pa.RecordBatch) -> list:
            sides = [similarity.sets(chunk[name]) for name in ("one", "other")]
            set_pairs = zip(
                *[np.split(hashes, bounds[1:-1]) for hashes, bounds in sides]
            )
            intersection = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs]
            )
            union = sum(np.diff(bounds) for _, bounds in sides) - intersection
            scored = chunk.select(["a", "b"]).append_column(
                "jaccard", pa.array(intersection / union)
            )
            return scored.filter(
                100 * intersection >= similarity.percent * union
            ).columns

        texts = self._with_both(
            self._with_enough_matches(pairs), self._texts.toDF("doc_id", "value")
        )
        return self._scratch.store(
            map_chunks(
                texts, verify_chunk, "a long, b long, jaccard double", column="one"
            )
        )

    def _with_both(self, pairs: DataFrame, lookup: DataFrame) -> DataFrame:
        """Look up ``value`` for both documents of each pair and add them as ``one`` and ``other``, in either order."""
        exploded = self._scratch.store(pairs).withColumn(
            "doc_id", explode(array("a_id", "b_id"))
        )
        filtered_lookup = join_by_id(lookup, exploded.select("doc_id"), "left_semi")
        joined = salted_lookup_join(
            exploded, filtered_lookup, ["doc_id"], struct("a_id", "b_id")
        )
        return joined.groupBy(*PAIR_COLUMNS).agg(
            F.max("value").alias("one"), F.min("value").alias("other")
        )

    def _overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap that two sets of these sizes need to meet the similarity threshold."""
        percent = self._similarity.percent
        return ceil((size + other_size) * percent / (100 + percent))


def _explode_cells() -> Column:
    return explode(sequence(lit(0), col("n_cells") - 1))
