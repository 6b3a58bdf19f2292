"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split into words on ASCII whitespace, with A to Z lowercased. A document's shingle set holds
its distinct sequences of `width` consecutive words, or a single shingle if it has fewer words. Two
documents match if the Jaccard similarity of their sets is at least `threshold`. Shingles are
compared by 64-bit hash. The number of candidate pairs is never capped.

For all three operators:

- A null, empty or blank text has an empty set and matches nothing, not even another blank text.
- Each row is treated separately. Repeated rows are duplicates of each other, but sharing a `doc_id`
  does not make rows match. Rows with a null id can match, but nulls sort last for the minimum id.
- The threshold is inclusive.
- Texts are never truncated, and empty input produces empty output.
- Columns other than `doc_id` and `text` do not affect matching, regardless of their names.
"""

from fractions import Fraction
from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count_if,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from payledger.graph.components import connected_components
from payledger.llm.frames import document_key, with_join_key, anti_join, materialise
from payledger.llm.prefix_filter import (
    cross_component_postings,
    pivot_pairs,
    prefix_postings,
    meets_jaccard_threshold,
    cross_component_pairs,
)
from payledger.llm.shingles import shingle_profiles
from payledger.operators.joins import lookup_join, union_by_name
from payledger.operators.ordering import first_per_group
from payledger.sources.scratch import WriteResult, materialize

SHINGLE_WORDS = 5
SIMILARITY = Fraction(4, 5)
# At or below this average number of candidates per posting, comparing all pairs is cheaper than
# running more pivot rounds.
FEW_PARTNERS = 16

_PAIR = ["node_a", "node_b"]


class _ShingleSets:
    """A corpus deduplicated by shingle set, so exact duplicates add no comparison cost."""

    def __init__(self, docs: DataFrame, width: int, threshold: Fraction) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self.spark = docs.sparkSession
        self.threshold = threshold
        self.rows = materialise(
            self.spark, lambda: shingle_profiles(docs, width, threshold)
        ).rows
        self.sets = materialise(self.spark, self._distinct_sets).rows
        self.postings = materialize(prefix_postings(self.sets, threshold))

    def _distinct_sets(self) -> DataFrame:
        """Return the sets that may have matches, each with a `node` id and its `first` document."""
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
        non_empty_shared = when(size("shared") > 0, col("shared"))
        return (
            self.rows.filter(isnotnull("digest"))
            .groupBy("digest", "size")
            .agg(
                F.min(sort_key).alias("first"),
                first(non_empty_shared, ignorenulls=True).alias("shared"),
            )
            .withColumn("node", monotonically_increasing_id())
        )

    def side(self, name: str, *columns: str) -> DataFrame:
        """Select `node` and `columns` from the sets, suffixed with `name` for one side of a pair."""
        return self.sets.select(
            *(col(c).alias(f"{c}_{name}") for c in ("node", *columns))
        )

    def verify(self, pairs_df: DataFrame) -> WriteResult:
        """Compute each pair's exact `similarity` and set `linked` if it meets the threshold."""
        joined_df = pairs_df
        for side in "ab":
            joined_df = lookup_join(
                joined_df, self.side(side, "size", "shared"), f"node_{side}"
            )
        overlap = col("overlap")
        total_size = col("size_a") + col("size_b")
        intersection_size = size(array_intersect("shared_a", "shared_b")).cast("bigint")
        scored_df = joined_df.withColumn("overlap", intersection_size).select(
            *pairs_df.columns,
            (overlap / (total_size - overlap)).alias("similarity"),
            meets_jaccard_threshold(overlap, total_size, self.threshold).alias(
                "linked"
            ),
        )
        return materialise(self.spark, lambda: scored_df, links=count_if("linked"))


class _ComponentSearch:
    """Finds the connected components of the similarity graph without enumerating every edge.

    A group of m near-duplicates has O(m * m) edges, but about m are enough to connect it. Postings
    are therefore first compared with one pivot per shingle, and matching components are merged.
    Once pivot rounds stop helping, all remaining cross-component candidates are compared so that
    no match is missed.
    """

    def __init__(self, sets: _ShingleSets) -> None:
        self._sets, self._postings = sets, sets.postings
        self._verified: list[DataFrame] = []
        self._labels = sets.sets.select(
            "digest", "first", col("node").alias("component")
        )

    def run(self) -> DataFrame:
        """Return the `digest`, `first` document and `component` of every set."""
        spark = self._sets.spark
        threshold = self._sets.threshold
        # Pivot on the set with the fewest rarer shingles: it is closest to the group's shared content.
        self._merge(pivot_pairs(self._postings, col("size") - col("rest"), threshold))
        prev_comparisons = inf
        for iteration in count():
            remaining = materialise(
                spark,
                lambda: cross_component_postings(self._postings),
                meetings=F.sum(col("outsiders") * 1.0),
            )
            if not remaining.count:
                break
            self._postings, comparisons = remaining.rows, remaining.measures["meetings"]
            if (
                comparisons <= FEW_PARTNERS * remaining.count
                or comparisons > prev_comparisons / 2
            ):
                self._merge(cross_component_pairs(remaining.rows, threshold))
                break
            pivot_order = struct(~col("outside"), xxhash64("node", lit(iteration)))
            self._merge(pivot_pairs(remaining.rows, pivot_order, threshold))
            prev_comparisons = comparisons
        return materialize(self._labels)

    def _merge(self, pairs_df: DataFrame) -> None:
        """Verify the pairs not yet checked and merge the components of those that match."""
        if self._verified:
            pairs_df = pairs_df.join(union_by_name(*self._verified), _PAIR, "anti")
        candidates = materialise(self._sets.spark, lambda: pairs_df)
        if not candidates.count:
            return
        verified = self._sets.verify(candidates.rows)
        self._verified.append(verified.rows.filter(~col("linked")).select(*_PAIR))
        if not verified.measures["links"]:
            return
        edges_df = verified.rows.filter("linked").selectExpr(
            "component_a AS a", "component_b AS b"
        )
        component_map_df = connected_components(edges_df).selectExpr(
            "node AS component", "group"
        )

        def relabel_components(df: DataFrame) -> DataFrame:
            joined_df = lookup_join(df, component_map_df, "component", "left")
            return joined_df.withColumn(
                "component", coalesce("group", "component")
            ).drop("group")

        self._labels, self._postings = relabel_components(
            self._labels
        ), relabel_components(self._postings)


def _assign_duplicate_groups(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each row's profile with its set's `first` document and its group's `leader`."""
    sets = _ShingleSets(docs, width, threshold)
    labels_df = _ComponentSearch(sets).run()
    leaders_df = labels_df.groupBy("component").agg(F.min("first").alias("leader"))
    groups_df = lookup_join(labels_df, leaders_df, "component")
    # Null digests would skew the join into one task. Use the row's key, which also matches no digest.
    profiles_df = sets.rows.select(
        "doc_id", "key", "size", coalesce("digest", "key").alias("digest")
    )
    return lookup_join(profiles_df, groups_df, "digest", "left")


def near_duplicate_groups(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: Fraction = SIMILARITY
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for every row.

    `component_id` is the minimum id in the row's connected component, and `class_id` is the minimum
    id among rows with an identical shingle set. Both include the row's own id.
    """
    columns = [
        col("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        coalesce("first.doc_id", "doc_id").alias("class_id"),
    ]
    return materialise(
        docs.sparkSession,
        lambda: _assign_duplicate_groups(docs, width, threshold).select(*columns),
    ).rows


def similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: Fraction = SIMILARITY
) -> DataFrame:
    """Return `class_a`, `class_b` and `similarity` once for each matching pair of distinct sets.

    Sets are identified by the `class_id` from `near_duplicate_groups`, smaller id first. The result
    has one row per edge of the similarity graph. To find groups, use that function instead, as it
    avoids enumerating every edge.
    """

    def get_class_id(first_doc: Column, alias: str) -> Column:
        return first_doc["doc_id"].alias(alias)

    def build_pairs() -> DataFrame:
        sets = _ShingleSets(docs, width, threshold)
        candidates_df = materialize(
            cross_component_pairs(cross_component_postings(sets.postings), threshold)
        )
        matches_df = sets.verify(candidates_df).rows.filter("linked")
        for side in "ab":
            matches_df = lookup_join(
                matches_df, sets.side(side, "first"), f"node_{side}"
            )
        return matches_df.select(
            get_class_id(least("first_a", "first_b"), "class_a"),
            get_class_id(greatest("first_a", "first_b"), "class_b"),
            "similarity",
        )

    return materialise(docs.sparkSession, build_pairs).rows


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: Fraction = SIMILARITY
) -> DataFrame:
    """Keep the row with the minimum `doc_id`, unchanged, from each group of near-duplicates.

    Ties are broken by a hash of the text, then by a hash of the other columns.
    """

    def find_duplicate_keys() -> DataFrame:
        groups_df = _assign_duplicate_groups(docs, width, threshold).filter(
            col("size") > 0
        )
        # A document with no near-duplicates has no leader, but may still have repeated rows.
        is_leader = col("key") == coalesce("leader.key", "key")
        key_counts_df = groups_df.groupBy("key", is_leader.alias("leads")).count()
        return key_counts_df.filter(~col("leads") | (col("count") > 1))

    duplicates = materialise(
        docs.sparkSession, find_duplicate_keys, repeated_leaders=count_if("leads")
    )
    unique_df = anti_join(docs, document_key(), duplicates.rows)
    if not duplicates.measures["repeated_leaders"]:
        return unique_df
    repeated_df = lookup_join(
        with_join_key(docs, document_key()),
        duplicates.rows.filter("leads"),
        "key",
        "semi",
    )
    deduplicated_df = first_per_group(
        repeated_df, "key", [xxhash64(struct("*").cast("string"))]
    )
    return unique_df.union(deduplicated_df.drop("key"))
