"""An exact Jaccard self-join on word n-grams by vertical partitioning (Rong et al., 2017).

The global n-gram ordering is partitioned into fragments, and each set is split into one segment per
fragment. A pair's overlap is counted per fragment, and the partial overlaps are then summed.

Four steps reduce the number of candidate pairs without introducing false negatives:

1. Exact deduplication: identical texts share one set.
2. Prefiltering: the leading fragments alone show that most sets have too many unique n-grams to
   match any other set.
3. Prefix, positional and bitmap filtering: two remaining sets can only match if they share one of
   their rarest n-grams, early enough in both, and their parity bitmaps are close. A frequently
   quoted passage therefore generates no candidates on its own.
4. For connected components, sets containing such an n-gram are first compared with the most typical
   one, and then with each other only if they are still in different components. A large cluster of
   near-duplicates thus costs a few comparisons per member rather than one per pair.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.shingles import (
    NUM_HASH_RANGES,
    hash_range_index,
    symmetric_difference_lower_bound,
    shingle_set,
)
from erario.operators.components import connected_components
from erario.operators.reuse import materialize, with_column_computed_once
from erario.operators.skew import broadcast_if_small, lookup_join, salted_join

# The leading fragments cover this multiple of a matching set's maximum fraction of unique n-grams.
_PREFILTER_MARGIN = 1.6
_DOCS_PER_SALT_BUCKET = 200
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _materialize_with_shuffle_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` and immediately clean up its large intermediate shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _row_keys() -> dict[str, Column]:
    """Return non-null join keys that match only for rows with the same id and text."""
    return {
        "id_hash": F.xxhash64("doc_id"),
        "digest": F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)),
    }


def _order_pair(*cols: str) -> tuple[Column, Column]:
    return F.least(*cols).alias("a"), F.greatest(*cols).alias("b")


class JaccardJoin:
    """Finds documents whose `width`-word shingle sets have at least `percent` Jaccard similarity.

    `docs` must have `doc_id` and `text`; other columns do not affect matching. Full texts are
    compared, the threshold is inclusive, and shingles are identified by 64-bit hashes. Text that is
    null or has no words never matches. Rows are compared by text only, so duplicate or null ids are
    allowed. Empty input gives empty results.

    The constructor eagerly runs steps 1 to 3 and materializes their results in the shared folder.
    """

    def __init__(self, docs: DataFrame, width: int = 5, percent: int = 80):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "width must be positive, and percent above 0 and at most 100"
            )
        self._docs = docs
        self._width = width
        self._percent = percent
        self._rows = materialize(self._profile_rows(), "shingle-profiles")
        self._texts = materialize(self._distinct_texts(), "texts")
        candidates = _materialize_with_shuffle_cleanup(self._screen(), "suspects")
        self._sets = _materialize_with_shuffle_cleanup(
            self._whole_sets(candidates), "shingle-sets"
        )
        prefixes = _materialize_with_shuffle_cleanup(
            self._rarest_shingles(), "prefixes"
        )
        self._holders = materialize(self._holder_lists(prefixes), "holders")

    def copies(self) -> DataFrame:
        """Map each row's `doc_id` to its `representative`, the smallest id with identical text."""
        representatives = self._texts.filter(F.col("rows") > 1).select(
            "digest", "representative"
        )
        rows = lookup_join(
            self._rows.select("doc_id", "digest"), representatives, ["digest"], "left"
        )
        return rows.select(
            "doc_id", F.coalesce("representative", "doc_id").alias("representative")
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct texts with their `jaccard` similarity.

        `doc_a` and `doc_b` are the texts' representative ids, with `doc_a` <= `doc_b`.
        """
        edges = self._verify(
            self._pairs_apart(self._holders.withColumn("component", F.col("set")))
        )
        for side in ("a", "b"):
            ids = self._texts.select("set", "representative").toDF(side, f"id_{side}")
            edges = lookup_join(edges, ids, [side])
        return edges.select(*_order_pair("id_a", "id_b"), "jaccard").toDF(
            "doc_a", "doc_b", "jaccard"
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`.

        `component_id` is the smallest id in the row's connected component.
        """
        rows = self._rows.select("doc_id", "size", "digest")
        groups = self._groups().select("digest", "component_id")
        return lookup_join(rows, groups, ["digest"], "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest `doc_id` in each component, with all its columns.

        Ties between texts go to the smaller digest. Among rows with the same id and text, an
        arbitrary one is kept. Rows without words are always kept.
        """
        join_keys = list(_row_keys())
        is_representative = F.col("is_first") & F.col("doc_id").eqNullSafe(
            F.col("component_id")
        )
        group_members = lookup_join(
            self._rows.select("doc_id", *join_keys), self._groups(), ["digest"]
        )
        duplicates = group_members.groupBy(
            *join_keys, is_representative.alias("stays")
        ).count()
        duplicates = materialize(
            duplicates.filter(~F.col("stays") | (F.col("count") > 1)), "duplicates"
        )

        key_cols = (key.alias(name) for name, key in _row_keys().items())
        docs = self._docs.select(F.struct("*").alias("row"), *key_cols)
        deduped = docs.join(broadcast_if_small(duplicates), join_keys, "anti")
        if not (representative_keys := duplicates.filter("stays")).isEmpty():
            representatives = docs.join(
                broadcast_if_small(representative_keys), join_keys, "semi"
            ).dropDuplicates(join_keys)
            deduped = deduped.unionByName(representatives)
        return deduped.select("row.*")

    def _keyed_texts(self) -> DataFrame:
        return self._docs.select("doc_id", "text").withColumns(_row_keys())

    def _profile_rows(self) -> DataFrame:
        """Compute each row's unique number, join keys, shingle count and leading fragments."""
        num_fragments = math.ceil(
            NUM_HASH_RANGES * _PREFILTER_MARGIN * (100 - self._percent) / 100
        )
        profile = shingle_set(
            self._docs.sparkSession, "text", self._width, max(num_fragments, 1)
        )
        row_no = F.monotonically_increasing_id().alias("row_no")
        return with_column_computed_once(
            self._keyed_texts(), "profile", profile
        ).select(row_no, "doc_id", *_row_keys(), "profile.size", "profile.shingles")

    def _distinct_texts(self) -> DataFrame:
        """Deduplicate texts that have words, using the smallest id's row number as the `set` id."""
        first_row = F.min(
            F.struct(F.isnull("doc_id"), "doc_id", "id_hash", "row_no")
        ).alias("first")
        return (
            self._rows.filter(F.col("size") > 0)
            .groupBy("digest", "size")
            .agg(first_row, F.count("*").alias("rows"))
            .select(
                "digest",
                "size",
                "rows",
                "first.doc_id",
                "first.id_hash",
                "first.row_no",
            )
            .withColumnsRenamed({"doc_id": "representative", "row_no": "set"})
        )

    def _screen(self) -> DataFrame:
        """Keep sets that can still meet the threshold without their unique leading shingles."""
        unique_counts = (
            self._rows.select("row_no", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("row_no").alias("set"), F.max("row_no").alias("last"))
            .filter(F.col("set") == F.col("last"))
            .groupBy("set")
            .count()
        )
        max_overlap = F.col("size") - F.coalesce("count", F.lit(0))
        return (
            self._texts.join(unique_counts, "set", "left")
            .filter(100 * max_overlap >= self._percent * F.col("size"))
            .select("set", *_row_keys())
        )

    def _whole_sets(self, candidates: DataFrame) -> DataFrame:
        texts = self._keyed_texts().join(
            broadcast_if_small(candidates), list(_row_keys())
        )
        full_set = shingle_set(self._docs.sparkSession, "text", self._width)
        distinct_texts = texts.select("set", "text").distinct()
        return with_column_computed_once(distinct_texts, "whole", full_set).select(
            "set", "whole.*"
        )

    def _rarest_shingles(self) -> DataFrame:
        """Return each set's prefix: the shingles that could be the rarest it shares with a match.

        `reach` counts the set's shingles from this one onward in rarest-first order, so it is an
        upper bound on the overlap. `typical` is higher for sets whose shingles are widely shared.
        """
        postings = self._sets.select(
            "set", "size", F.explode("shingles").alias("shingle")
        )
        counts = postings.groupBy("shingle").count()
        shared_counts = _materialize_with_shuffle_cleanup(
            counts.filter(F.col("count") > 1), "shared-shingles"
        )
        frequency_window = Window.partitionBy("set").orderBy(F.desc("count"), "shingle")
        set_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        max_overlap = F.row_number().over(frequency_window).cast("long")
        typicality = F.sum(1 - 1 / F.col("count")).over(set_window) / F.col("size")
        return (
            salted_join(postings, shared_counts, ["shingle"], left_counts=shared_counts)
            .select(
                "shingle",
                "set",
                "size",
                max_overlap.alias("reach"),
                typicality.alias("typical"),
            )
            .filter(100 * F.col("reach") >= self._percent * F.col("size"))
        )

    def _holder_lists(self, prefixes: DataFrame) -> DataFrame:
        """Build each shingle's posting list of candidate sets, with the most typical as `leader`.

        Among shingles with identical posting lists, only the rarest is kept because it gives the
        most permissive overlap bound.
        """
        fingerprint = F.struct(
            F.count("*").alias("n"), F.min("set"), F.bit_xor(F.xxhash64("set"))
        )
        stats = F.struct(
            F.sum("reach").alias("rarity"),
            "shingle",
            F.max(F.struct("typical", "set"))["set"].alias("leader"),
            F.min("size").alias("smallest"),
        )
        shingle_stats = (
            prefixes.groupBy("shingle")
            .agg(fingerprint.alias("holders"), stats.alias("facts"))
            .filter(F.col("holders.n") > 1)
            .groupBy("holders")
            .agg(F.max("facts").alias("facts"))
            .select("facts.*")
        )
        return (
            lookup_join(prefixes, materialize(shingle_stats, "lists"), ["shingle"])
            .filter(self._is_enough(F.col("reach"), F.col("size") + F.col("smallest")))
            .select("shingle", "set", "size", "reach", "leader")
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= self._percent * (total_size - overlap)

    def _pairs_apart(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs (`a`, `b`) whose sets are in different components.

        At least one set in such a pair is outside the most common component for its shingle.
        """
        parities = self._sets.select("set", "parity")
        postings = materialize(postings.drop("leader").join(parities, "set"), "holders")
        top_components = (
            postings.groupBy("shingle", "component").count().groupBy("shingle")
        )
        top_components = top_components.agg(
            F.max(F.struct("count", "component"))["component"].alias("component")
        )
        minority_postings = lookup_join(
            postings,
            materialize(top_components, "main"),
            top_components.columns,
            "anti",
        ).select("shingle", F.struct("*").alias("other"))
        total_size = F.col("size") + F.col("other.size")
        parity_bound = (
            total_size
            - symmetric_difference_lower_bound(F.col("parity"), F.col("other.parity"))
        ) / 2
        return (
            salted_join(postings, minority_postings, ["shingle"], _DOCS_PER_SALT_BUCKET)
            .filter(F.col("component") != F.col("other.component"))
            .filter(self._is_enough(F.least("reach", "other.reach"), total_size))
            .filter(self._is_enough(parity_bound, total_size))
            .select(*_order_pair("set", "other.set"))
            .distinct()
        )

    def _segments(self, pairs: DataFrame, side: str) -> DataFrame:
        """Explode the sets on one side of the pairs into one row per fragment."""
        sets = self._sets.drop("parity").toDF(side, f"size_{side}", "shingles")
        candidate_sets = sets.join(
            broadcast_if_small(pairs.select(side).distinct()), side, "semi"
        )
        segments = F.transform(
            F.sequence(F.lit(0), F.lit(NUM_HASH_RANGES - 1)),
            lambda fragment: F.filter(
                "shingles", lambda shingle: hash_range_index(shingle) == fragment
            ),
        )
        exploded_segments = F.posexplode(segments).alias("fragment", f"of_{side}")
        return candidate_sets.select(side, f"size_{side}", exploded_segments)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps and keep the pairs that meet the Jaccard threshold."""
        pairs = materialize(pairs, "candidates")
        overlap = F.col("overlap")
        total_size = F.col("size_a") + F.col("size_b")
        edges = (
            salted_join(pairs, self._segments(pairs, "a"), ["a"], _DOCS_PER_SALT_BUCKET)
            .join(self._segments(pairs, "b").hint("merge"), ["b", "fragment"])
            .groupBy("a", "b", "size_a", "size_b")
            .agg(F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("overlap"))
            .filter(self._is_enough(overlap, total_size))
            .select("a", "b", (overlap / (total_size - overlap)).alias("jaccard"))
        )
        return _materialize_with_shuffle_cleanup(edges, "links")

    def _connect(self) -> DataFrame:
        """Compute the connected `component` of every `set` with at least one match."""
        non_leaders = self._holders.filter(F.col("set") != F.col("leader"))
        leader_pairs = non_leaders.select("leader", "set").toDF("a", "b").distinct()
        labels = connected_components(self._verify(leader_pairs).select("a", "b"))
        postings = lookup_join(
            self._holders, labels.toDF("set", "component"), ["set"], "left"
        )
        postings = postings.withColumn("component", F.coalesce("component", "set"))
        cross_edges = self._verify(self._pairs_apart(postings)).select("a", "b")
        return (
            labels
            if cross_edges.isEmpty()
            else connected_components(labels.union(cross_edges))
        )

    def _groups(self) -> DataFrame:
        """Return the `component_id` of each text that has exact or near duplicates.

        `is_first` flags the text that represents its component.
        """
        labels = self._connect()
        labeled_texts = self._texts.join(labels.toDF("set", "component"), "set", "left")
        texts = labeled_texts.filter(
            F.col("component").isNotNull() | (F.col("rows") > 1)
        ).select(
            "digest",
            "representative",
            F.coalesce("component", "set").alias("component"),
        )
        first_text = F.min(
            F.struct(F.isnull("representative"), "representative", "digest")
        )
        representatives = materialize(
            texts.groupBy("component").agg(first_text.alias("first")), "firsts"
        )
        groups = lookup_join(texts, representatives, ["component"]).select(
            "digest",
            F.col("first.representative").alias("component_id"),
            (F.col("digest") == F.col("first.digest")).alias("is_first"),
        )
        return materialize(groups, "groups")
