"""Exact Jaccard self-join on word shingles using vertical partitioning, and the connected components of its matches.

The shingles of the corpus are sorted globally by ascending frequency, and that ordering is split into fragments
(:mod:`rubric_spark.llm.shingle_order`). The overlap of two documents is counted separately in each fragment, and the
partial counts are summed per pair (:mod:`rubric_spark.llm.overlaps`; Rong et al., "Fast and scalable distributed set
similarity joins", 2017).

Candidate pairs are pruned to those that can still change the components, without losing any edge between components:

* Identical sets are deduplicated to one representative.
* Two similar sets must share a shingle early in the ordering, with enough shingles remaining in both (the prefix and
  positional filters of Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
* The sets containing a shingle are first compared with a pivot, the most representative one among them. This connects
  a group of near-duplicates at linear cost. Each set is then compared with the blocks in which it may match a set
  from another component.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rubric_spark import runtime
from rubric_spark.llm.batches import sanitize_text_column
from rubric_spark.llm.overlaps import links_in_tiles, assign_blocks
from rubric_spark.llm.shingle_order import build_ordered_shingle_sets
from rubric_spark.llm.stars import estimate_partition_count, find_star_components
from rubric_spark.operators.columns import (
    named,
    require_columns,
    make_unique_column_name,
)
from rubric_spark.operators.joins import broadcast_if_small, salted_join

# Each step is materialized before the next begins, so its shuffle files can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity join settings. ``fragments`` and ``block_bytes`` affect performance but never the result."""

    shingle_words: int = 5
    threshold: float = 0.75
    fragments: int = 8
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.fragments, self.block_bytes) < 1:
            raise ValueError(
                "shingle_words, fragments and block_bytes must be at least 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def find_similar_groups(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set contains its distinct shingles, or its
    whole word sequence if that is shorter than one shingle. Sets match at or above the threshold. Shingles are
    compared by 57-bit hashes, so collisions only matter between shingles of the same pair of documents.

    A null or blank text has the empty set, matches nothing and forms its own component. Rows with duplicate ids are
    each evaluated on their own text. A null id matches like any other, but is the ``component_id`` only if all ids in
    the component are null. Long texts are not truncated, empty input yields no groups, and other columns are ignored
    regardless of their names.
    """
    members = _assign_groups(docs, config, id_col, text_col)
    return members.select(
        F.col("row_key.id").alias(id_col),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of distinct sets that match as in :func:`find_similar_groups`, and the row-to-set mapping.

    The first DataFrame has ``class_a``, ``class_b``, their ``overlap`` and their ``jaccard`` similarity. The second has
    each row's id, ``n_shingles`` and ``class_id``, the smallest id with the same set. Exact duplicates are therefore
    not expanded into pairs, but ``n`` distinct near-duplicates still produce about ``n * n / 2`` pairs. Computing only
    the groups avoids that cost.
    """
    with runtime.session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        index = _JoinIndex.of(docs, config, id_col, text_col)
        singleton_postings = index.postings.drop("other").withColumn(
            "component", F.col("node")
        )
        edges = links_in_tiles(
            _find_cross_component_blocks(singleton_postings, config.ratio),
            index.distinct,
            config.ratio,
            every_link=True,
        )
    members = index.members(index.distinct.withColumnRenamed("node", "leader"))
    endpoint_cols = F.least("a", "b")["id"].alias("class_a"), F.greatest("a", "b")[
        "id"
    ].alias("class_b")
    return (
        edges.select(*endpoint_cols, "overlap", "jaccard"),
        members.select(
            F.col("row_key.id").alias(id_col),
            "n_shingles",
            F.col("leader.id").alias("class_id"),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_similar_groups` group, preserving all columns.

    Rows with identical id and text are deduplicated to one. Blank texts form no groups, so they are kept. Once the
    groups are computed, the texts are shuffled once, or not at all if few rows are dropped.
    """
    key_col = make_unique_column_name("row_key", docs)
    members = _assign_groups(docs, config, id_col, text_col)
    key_counts = members.groupBy(
        F.col("row_key").alias(key_col),
        (F.col("row_key") == F.col("leader")).alias("leads"),
    ).count()
    duplicate_keys = runtime.materialize(
        key_counts.filter("not leads or count > 1"), "duplicates"
    )
    keyed_docs = docs.withColumn(key_col, _row_key(id_col, text_col))
    repeated_leader_keys = duplicate_keys.filter("leads").select(key_col)
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    if not repeated_leader_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                broadcast_if_small(repeated_leader_keys), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids by their text, and sorts by id with nulls last."""
    row_id = named(id_col)
    return F.struct(
        row_id.isNull().alias("no_id"),
        row_id.alias("id"),
        F.xxhash64(named(text_col)).alias("text_hash"),
    )


@dataclass(frozen=True)
class _JoinIndex:
    """Materialized join state: each row's set, the ``distinct`` sets that may match, and their shared ``postings``.

    A distinct set is identified by its ``node``, the smallest row key with that set.
    """

    sets: DataFrame
    distinct: DataFrame
    postings: DataFrame
    parts: int

    @classmethod
    def of(
        cls, docs: DataFrame, config: JaccardConfig, id_col: str, text_col: str
    ) -> _JoinIndex:
        require_columns(docs, id_col, text_col)
        texts = docs.select(
            _row_key(id_col, text_col).alias("row_key"),
            sanitize_text_column(docs, text_col).alias("text"),
        )
        sets = build_ordered_shingle_sets(
            texts,
            config.shingle_words,
            config.ratio,
            config.fragments,
            config.block_bytes,
        )
        sets = runtime.materialize(sets, "shingle-sets")
        candidate_sets = sets.filter(F.col("fingerprint").isNotNull())
        num_partitions = estimate_partition_count(
            sets, candidate_sets.agg(F.sum(F.size("prefix"))).first()[0] or 0
        )
        set_aggs = [
            F.min_by(name, "row_key").alias(name)
            for name in ("n_shingles", "n_shared", "prefix", "segments")
        ]
        distinct_sets = candidate_sets.groupBy("fingerprint").agg(
            F.min("row_key").alias("node"), *set_aggs
        )
        # Sets with the same most frequent shingle are likely to be similar.
        distinct_sets = distinct_sets.withColumn(
            "family", F.array_max(F.flatten("segments"))
        )
        distinct_sets = runtime.materialize(
            distinct_sets.coalesce(num_partitions), "distinct-sets"
        )
        postings = _build_shared_postings(
            assign_blocks(distinct_sets, config.block_bytes), config.ratio
        )
        postings = runtime.materialize(postings.coalesce(num_partitions), "postings")
        return cls(sets, distinct_sets, postings, num_partitions)

    def members(self, leaders: DataFrame) -> DataFrame:
        """Return each row's ``row_key``, ``n_shingles`` and ``leader``. A row with no fingerprint is its own leader."""
        has_fingerprint = F.col("fingerprint").isNotNull()
        columns = ("row_key", "n_shingles", "leader")
        leaders = leaders.select("fingerprint", "leader")
        with_leader = salted_join(
            self.sets.filter(has_fingerprint), leaders, ["fingerprint"], "row_key"
        )
        singletons = self.sets.filter(~has_fingerprint).withColumn(
            "leader", F.col("row_key")
        )
        return with_leader.select(*columns).union(singletons.select(*columns))


def _assign_groups(
    docs: DataFrame, config: JaccardConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return the indexed rows with ``leader`` set to the smallest row key in their group."""
    with runtime.session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        index = _JoinIndex.of(docs, config, id_col, text_col)
        components = _find_components(index, config.ratio)
    return index.members(
        _with_component(index.distinct, components).withColumnRenamed(
            "component", "leader"
        )
    )


def _find_components(index: _JoinIndex, ratio: Fraction) -> DataFrame:
    """Return the ``node`` of each distinct set that has a match, and the smallest node in its ``component``."""
    pivot_candidates = index.postings.filter(
        (F.col("node") != F.col("other.node"))
        & _passes_positional_filter(F.col("other"), ratio)
    )
    forward = F.struct("node", "block", F.col("other.block").alias("visited"))
    reverse = F.struct("other.node", "other.block", F.col("block").alias("visited"))
    candidate_blocks = runtime.materialize(
        pivot_candidates.select(F.inline(F.array(forward, reverse))).distinct(),
        "visits",
    )
    initial_components = find_star_components(
        links_in_tiles(candidate_blocks, index.distinct, ratio, every_link=False)
    )
    labelled_postings = _with_component(
        index.postings.drop("other"), initial_components
    ).coalesce(index.parts)
    candidate_blocks = _find_cross_component_blocks(
        runtime.materialize(labelled_postings, "postings"), ratio
    )
    if candidate_blocks.isEmpty():
        return initial_components
    return find_star_components(
        links_in_tiles(candidate_blocks, index.distinct, ratio, every_link=False).union(
            initial_components
        )
    )


def _build_shared_postings(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one posting per set and prefix shingle that may yield a candidate pair, joined to the shingle's pivot set.

    ``rest`` counts the set's shingles from this position onward. The pivot, ``other``, is the set with the largest
    fraction remaining. It has the least unique content, so among edited copies it is the one closest to the original.
    """
    postings = sets.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).selectExpr(
        "shingle", "node", "block", "n_shingles AS size", "n_shared - place AS rest"
    )
    pivot_candidate = F.struct(
        (F.col("rest") / F.col("size")).alias("share"), "node", "block", "size", "rest"
    )
    pivots = (
        postings.groupBy("shingle")
        .agg(F.max(pivot_candidate).alias("other"), F.count("*").alias("holders"))
        .filter(
            (F.col("holders") > 1)
            & _in_index_prefix(F.col("other.rest"), F.col("other.size"), ratio)
        )
        .drop("holders")
    )
    return salted_join(postings, pivots, ["shingle"], "node")


def _find_cross_component_blocks(postings: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each set's candidate blocks (``visited``): those in which it may match a set from another component.

    For each shingle, blocks whose postings all belong to the same component share a bucket (``party``), and each mixed
    block gets its own. Postings are joined to buckets first and only then expanded to blocks, which avoids enumerating
    all pairs within a component or block.
    """
    bound_aggs = F.min("size").alias("size"), F.max("rest").alias("rest")
    single_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("sole")
    bucket_key = F.struct(
        "sole", F.when(F.col("sole").isNull(), F.col("block")).alias("mixed")
    )
    blocks = (
        postings.groupBy("shingle", "block")
        .agg(single_component, *bound_aggs)
        .withColumn("party", bucket_key)
    )
    buckets = blocks.groupBy("shingle", "party").agg(
        F.struct(*bound_aggs).alias("best_case")
    )
    candidates = salted_join(postings, buckets, ["shingle"], "node").filter(
        ~F.col("party.sole").eqNullSafe(F.col("component"))
        & _passes_positional_filter(F.col("best_case"), ratio)
    )
    # A mixed bucket identifies its block regardless of shingle, so null out the shingle to deduplicate its candidates.
    shingle = F.when(F.col("party.mixed").isNull(), F.col("shingle")).alias("shingle")
    candidates = runtime.materialize(
        candidates.select("node", "block", "party", shingle).distinct(), "meetings"
    )
    mixed_candidates = candidates.filter("shingle is null").select(
        "node", "block", F.col("party.mixed").alias("visited")
    )
    bucket_blocks = blocks.filter("sole is not null").select(
        "shingle", "party", F.col("block").alias("visited")
    )
    expanded_candidates = salted_join(
        candidates.filter("shingle is not null"),
        bucket_blocks,
        ["shingle", "party"],
        "node",
    )
    return runtime.materialize(
        mixed_candidates.union(
            expanded_candidates.select(mixed_candidates.columns)
        ).distinct(),
        "visits",
    )


def _meets_threshold(overlap: Column, size_sum: Column, ratio: Fraction) -> Column:
    return ratio.denominator * overlap >= ratio.numerator * (size_sum - overlap)


def _passes_positional_filter(other: Column, ratio: Fraction) -> Column:
    """Check whether two sets could match, assuming this is their first shared shingle and the rest overlap fully."""
    return _meets_threshold(
        F.least("rest", other["rest"]), F.col("size") + other["size"], ratio
    )


def _in_index_prefix(remaining: Column, size: Column, ratio: Fraction) -> Column:
    """Check whether enough shingles remain for a set to match one of equal or greater size."""
    return _meets_threshold(remaining, 2 * size, ratio)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
